"""Heavy hitter detection using a fixed-size frequent-items sketch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, inline

from clickstrata.functions.text import quoted
from clickstrata.sources.datasets import read_table

KEY_COLUMNS = ("event_id", "user_id", "session_id", "product_id")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Return, per string column, every value found in at least `min_share` of rows and none found in under half that.

    A sketch with m counters has an error of at most 3.5 / m of the row count. With 32 / min_share counters this is
    under min_share / 8, so a threshold of 0.75 * min_share separates the two cases. All columns share one scan.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(32 / min_share)
    sketched = df.agg(
        count("*").alias("total_rows"),
        *[
            expr(f"approx_top_k({quoted(name)}, {top_k}, {num_counters})").alias(name)
            for name in columns
        ],
    )
    items = sketched.unpivot("total_rows", list(columns), "column_name", "top").select(
        "*", inline("top")
    )
    heavy_hitters = items.filter(
        col("item").isNotNull() & (col("count") >= 0.75 * min_share * col("total_rows"))
    )
    return heavy_hitters.select(
        "column_name",
        col("item").alias("key_value"),
        col("count").alias("approx_rows"),
        "total_rows",
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among bronze's user, product, session and event ids."""
    return find_heavy_hitters(read_table(spark, data_dir, "bronze_events"))
