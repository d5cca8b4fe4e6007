"""Cluster bronze by product so that queries filtering on a few products can skip most files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from clickstrata.bronze.schema import BRONZE_TABLE
from clickstrata.operators.running import sum_before, with_running_aggregates
from clickstrata.plans.sizes import estimated_bytes
from clickstrata.sources.layout import TARGET_FILE_BYTES, Layout
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse

CLUSTER_KEYS = ("product_id", "event_type")


def count_keys_by_file(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per file and key. `df` must be read directly from files so that `_metadata` is available."""
    with_file_metadata = df.select(
        "_metadata.file_path", col("_metadata.file_size").alias("size_bytes"), *keys
    )
    return with_file_metadata.groupBy("file_path", "size_bytes", *keys).agg(
        count("*").alias("row_count")
    )


def file_bounds(key_counts: DataFrame, key: Column) -> DataFrame:
    """Return each file's row count, size in bytes and min/max `key`, given the output of `count_keys_by_file`."""
    return key_counts.groupBy("file_path", "size_bytes").agg(
        F.sum("row_count").alias("row_count"),
        F.min(key).alias("least_key"),
        F.max(key).alias("greatest_key"),
    )


def recluster(
    table: Table, keys: Sequence[str] = CLUSTER_KEYS, file_count: int | None = None
) -> DataFrame:
    """Rewrite a table into similarly sized files sorted by `keys` and return the file range for each key.

    The default file count keeps files near TARGET_FILE_BYTES while using every core. Per-file key bounds are
    written to the companion table `files`. Readers see the old layout until the rewrite is committed.
    """
    df = table.read()
    file_count_by_size = math.ceil(estimated_bytes(df) / TARGET_FILE_BYTES)
    file_count = file_count or max(
        file_count_by_size, table.spark.sparkContext.defaultParallelism
    )
    commit = table.with_layout(Layout(keys)).replace(
        df, "OPTIMIZE", file_count=file_count
    )

    key_counts = materialize(count_keys_by_file(table.read(commit.version), keys))
    bounds = file_bounds(key_counts, struct(*keys))
    ordered_files = with_running_aggregates(
        bounds,
        [],
        ["least_key", "greatest_key", "file_path"],
        earlier=sum_before(lit(1)),
    )
    numbered_files = ordered_files.withColumn(
        "file_number", (zeroifnull("earlier") + 1).cast("int")
    ).drop("earlier")
    file_index = table.companion("files")
    file_index.replace(numbered_files, notes={"describes_version": commit.version})
    return (
        key_counts.join(
            file_index.read().select("file_path", "file_number"), "file_path"
        )
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("file_number").alias("first_file"),
            F.max("file_number").alias("last_file"),
        )
    )


def bronze_clustered_rewrite(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Recluster bronze by product and event type and report the file range for each pair."""
    return recluster(
        Warehouse(spark, warehouse).seeded("bronze", BRONZE_TABLE, data_dir)
    )
