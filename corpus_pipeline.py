"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the data directory
containing `labels` and `benchmark`. Every stage but the last preserves its input columns. See each stage's operator
for how it handles nulls, empty or duplicate rows, and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickstrata.llm.cli import main
from clickstrata.llm.decontamination import drop_contaminated
from clickstrata.llm.quality import drop_low_quality
from clickstrata.llm.queries import DECISION_THRESHOLD, pack_documents, training_labels
from clickstrata.llm.sanitization import sanitize
from clickstrata.llm.simhash import drop_near_duplicates
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import IterationCheckpointer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return drop_low_quality(
        docs, training_labels(spark, sf_dir, "quality"), DECISION_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and terms that could reveal it, keeping all rows and recomputing `n_chars` if present."""
    sanitized = sanitize(docs)
    return (
        sanitized.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else sanitized
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, and return their chunks with token ids and positions in the packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main([run])
