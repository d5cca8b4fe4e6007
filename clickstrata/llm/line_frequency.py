"""Removing the lines that a host repeats across its documents, with built-in functions alone.

Menus, disclaimers and signatures show in many documents of one site. Lines are compared by a hash of their normal
form: lower case, every number as 0, and without white space and punctuation. Only hashes and line numbers are counted
and joined; the texts take part in one join at the end, and not even there if only the verdict is selected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickstrata.llm.batches import text_or_empty, unique_column_name
from clickstrata.llm.text_statistics import WORD_CHARACTER
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.scratch import materialize


@dataclass(frozen=True)
class LineThresholds:
    """When a line is boilerplate, and when too little of a document is left.

    A line goes if more than `max_documents` of a host's documents hold it. It also goes if more than `max_host_share`
    of them do and these are at least `min_documents`, which catches the template of a small host. A document that
    loses lines is depleted if it keeps less than `min_kept_share` of its characters or fewer than `min_kept_chars`.
    """

    max_documents: int = 200
    max_host_share: float = 0.01
    min_documents: int = 5
    min_kept_share: float = 0.25
    min_kept_chars: int = 100


def normalize_line(line: Column) -> Column:
    """What is compared of a line."""
    return regexp_replace(
        regexp_replace(replace(lower(line), lit(" ")), r"[\s\p{P}]+", ""), "[0-9]+", "0"
    )


def _document_key(host: str) -> Column:
    """Tells documents apart. As a struct it matches in joins even where its fields are null."""
    return struct(
        col(host).alias("host"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """Per distinct document its `key` and `lines`: the `number`, `chars` and `line_hash` of each line with a word."""

    def described(line: Column, number: Column) -> Column:
        fields = (
            number.alias("number"),
            length(line).alias("chars"),
            xxhash64(normalize_line(line)).alias("line_hash"),
        )
        return when(line.rlike(WORD_CHARACTER), struct(*fields))

    lines = array_compact(transform(split(text_or_empty(), "\n"), described))
    return materialize(
        docs.select(
            _document_key(host).alias("key"), lines.alias("lines")
        ).dropDuplicates(["key"])
    )


def _find_frequent_lines(hashed: DataFrame, limits: LineThresholds) -> DataFrame:
    """The `site` and `line_hash` of the lines above the limits."""
    sites = hashed.groupBy("site").agg(count("*").alias("site_documents"))
    held = hashed.select(
        "site", explode(array_distinct("lines.line_hash")).alias("line_hash")
    )
    documents = col("documents")
    counts = held.groupBy("site", "line_hash").agg(count("*").alias("documents"))
    repeated = materialize(
        counts.filter(
            (documents >= limits.min_documents) | (documents > limits.max_documents)
        )
    )
    is_frequent = (documents > limits.max_documents) | (
        documents > limits.max_host_share * col("site_documents")
    )
    return materialize(
        lookup_join(repeated, sites, ["site"])
        .filter(is_frequent)
        .select("site", "line_hash")
    )


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Add to every row `clean_text`, `n_removed_lines` and `depleted`, replacing columns of the same names.

    A document counts once for a line, however often it holds the line and however often its row is repeated. Rows
    that share an id, or have none, are told apart by their text. Rows without a host form one host. Blank lines are
    neither counted nor removed. A null text stays null and, like an empty one, is not depleted. No rows give no rows.
    """
    hashed = _hash_lines(docs, host).withColumn("site", xxhash64("key.host"))
    all_chars = aggregate(
        "lines.chars", lit(0).cast("long"), lambda total, chars: total + chars
    )
    lines = hashed.withColumn("all_chars", all_chars).select(
        "key", "site", "all_chars", inline("lines")
    )
    removed = lookup_join(
        lines, _find_frequent_lines(hashed, limits), ["site", "line_hash"], "left_semi"
    )
    kept_chars = col("all_chars") - F.sum("chars")
    depleted = (kept_chars < limits.min_kept_chars) | (
        kept_chars < limits.min_kept_share * col("all_chars")
    )
    key, numbers, verdict = (
        unique_column_name(docs, name) for name in ("_key", "_numbers", "_verdict")
    )
    losses = removed.groupBy("key", "all_chars").agg(
        collect_list("number").alias(numbers), depleted.alias(verdict)
    )

    keyed = docs.withColumn(key, _document_key(host))
    joined = lookup_join(
        keyed, losses.select(col("key").alias(key), numbers, verdict), [key], "left"
    )
    gone = coalesce(numbers, array())

    def without_removed(all_lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(all_lines) - 1), gone)
        return array_join(transform(kept, lambda number: all_lines[number]), "\n")

    clean_text = transform(array(split("text", "\n")), without_removed)[0]
    outcome = {
        "clean_text": when(col(numbers).isNull(), col("text")).otherwise(clean_text),
        "n_removed_lines": size(gone).cast("long"),
        "depleted": coalesce(verdict, lit(False)),
    }
    return joined.withColumns(outcome).drop(key, numbers, verdict)
