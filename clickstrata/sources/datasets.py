"""Batch and streaming readers for job input tables.

A data directory stores each table as `<name>.parquet`, either a file or a directory. A warehouse can also be used
as a data directory, so every report and stream can run on the tables maintained by the medallion pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse

# A stream with a backlog catches up in micro-batches of about this size.
MAX_BYTES_PER_TRIGGER = 256 * 2**30

# Warehouse schema for each input table.
_SCHEMAS = {
    "bronze_events": "bronze",
    "dim_users": "bronze",
    "user_changes": "bronze",
    "silver_events": "silver",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of an input table."""
    return read_with_progress(spark, data_dir, name)[0]


def read_with_progress(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return an input table's rows and, for warehouse tables, a commit note telling streams which version was read."""
    if table := _find_stored_table(spark, data_dir, name):
        latest_commit = table.commit()
        return table.read(latest_commit.version), {
            latest_commit.progress_note: latest_commit.version
        }
    return spark.read.parquet(f"{data_dir}/{name}.parquet"), {}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    delivery_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame | Table:
    """Return an input table as a streaming source. If `delivery_bytes` is None, a micro-batch reads all new files."""
    if table := _find_stored_table(spark, data_dir, name):
        return table
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if delivery_bytes:
        reader = reader.option("maxBytesPerTrigger", delivery_bytes)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _find_stored_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    table = (
        Warehouse(spark, data_dir).table(_SCHEMAS[name], name)
        if name in _SCHEMAS
        else None
    )
    return table if table and table.exists() else None
