"""Jobs that run the operators with production settings on the full tables in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text). Where an operator's output is large or
sensitive, its job reports counts, offsets and checksums instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from clickstrata.llm import credentials, personal_data
from clickstrata.llm.chat import render_per_participant
from clickstrata.llm.decontamination import find_contamination
from clickstrata.llm.line_frequency import remove_frequent_lines
from clickstrata.llm.main_text import extract_main_text
from clickstrata.llm.packing import SequenceLimits, pack
from clickstrata.llm.quality import score_quality
from clickstrata.llm.sanitization import sanitize
from clickstrata.llm.simhash import near_duplicate_groups
from clickstrata.llm.text_statistics import with_text_statistics
from clickstrata.llm.tokens import tokenizer_file
from clickstrata.llm.toxicity import score_toxicity
from clickstrata.sources.datasets import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=64, loss_tokens=2048)
MAX_PADDING = 8

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3

# For each label, the number of folds that document ids are hashed into, and the fold held out from training.
_FOLDS = {"toxic": (4, 2), "quality": (5, 0)}


def _is_held_out(label: str) -> Column:
    num_folds, holdout_fold = _FOLDS[label]
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(holdout_fold)


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return `doc_id` and the given `label`, excluding the documents held out to evaluate its classifier."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label)).select(
        "doc_id", col(label).alias("label")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack plain documents with loss on all tokens. Each piece gets an `ids_crc32` checksum for verifying copies."""
    pieces = pack(
        docs,
        tokenizer_file(TOKENIZER),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LIMITS,
        max_padding=MAX_PADDING,
    )
    metadata = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pieces.select(*metadata, "ids")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's span count per base kind, a digest of those spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    counts = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds
    ]
    digest = sha2(serialize(filter_spans(*base_kinds)), 256)
    return findings.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        serialize(col("spans")).alias("spans"),
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets and associated credential parts in each document."""
    findings = credentials.find_credentials(read_table(spark, data_dir, "documents"))
    return _span_report(findings, credentials.STRONG_KINDS)


def _select_predictions(scored: DataFrame, label: str) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the held-out fold."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir, "toxic"),
    )
    return _select_predictions(scored, "toxic")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and flag those in the held-out fold."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir, "quality"),
    )
    return _select_predictions(scored, "quality")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII in each document, and of the terms that could disclose it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_report(sanitize(docs, spans="spans"), personal_data.KINDS)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with its loss spans."""
    return render_per_participant(read_table(spark, data_dir, "conversations"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality rules on each document's text statistics and on the text left after removing host boilerplate."""
    evaluated = remove_frequent_lines(
        with_text_statistics(read_table(spark, data_dir, "documents"))
    )
    counts = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    passes_rules = ~col("base_failed") & ~col("depleted")
    return evaluated.select(
        "doc_id",
        *counts,
        "base_failed",
        passes_rules.alias("kept"),
        "n_removed_lines",
        "depleted",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matched items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_count = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap.select(
        "doc_id", "n_words", "n_hit", item_count, digest, "contaminated"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
