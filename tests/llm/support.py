"""Helpers for building small test corpora. All texts, names, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

VOCABULARY = [
    onset + vowel + coda
    for onset in "bdkmst"
    for vowel in ("a", "e", "ö", "ou")
    for coda in "lnrsx"
]

# Null and blank texts, a duplicate row, a duplicate ID with different texts, null IDs, and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "Twice the same row"),
    (9004, "Twice the same row"),
    (9005, "One id with a text"),
    (9005, "The same id with another"),
    (None, "No id"),
    (None, None),
    (9006, "İstanbul ǅ \U0001f600 x y é \x00 Ünï-cödé ß"),
    (9007, "x" * 100_000),
]

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "row key score spans parts text_hash text_key fingerprint lines item_ids _fields _key _found _score"


def generate_text(seed: int, num_words: int, vocabulary: list[str] = VOCABULARY) -> str:
    """Generate reproducible text by sampling words from the vocabulary."""
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    """Create a three-partition DataFrame with the given Arrow column types."""
    schema = pa.schema(
        {
            name: pa.type_for_alias(type_alias)
            for name, type_alias in column_types.items()
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    ).repartition(3)


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a corpus DataFrame from (doc_id, text) pairs."""
    return table(spark, rows, doc_id="int64", text="string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus an unsortable, unhashable map column whose name needs quoting."""
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES.split()}
    return df.withColumns({**extra_columns, "a.b c": create_map(lit("k"), lit(1))})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
