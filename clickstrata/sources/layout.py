"""Parquet partitioning and clustering for efficient data skipping."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, spark_partition_id, xxhash64

from clickstrata.functions.text import quoted
from clickstrata.operators.days import day_of
from clickstrata.operators.rules import RuleValidator
from clickstrata.sources import files

TARGET_FILE_BYTES = 128 * 2**20

# Partition column holding the day or the bucket number.
PARTITION = "_day"
# Spark's directory name for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering settings for a table.

    `day_of` names a date or timestamp column to partition by UTC day, so each day can be read and overwritten
    independently. A table updated by key can instead be hash-partitioned on `bucket_of` into `buckets` partitions.
    `cluster_by` sorts rows across and within files, so that filters on these columns skip most data.
    """

    cluster_by: Sequence[str] = ()
    day_of: str | None = None
    bucket_of: str | None = None
    buckets: int = 1

    def fits(self, rows: DataFrame) -> bool:
        """Return whether `rows` has every column the layout requires."""
        return {*self.cluster_by, self.day_of, self.bucket_of} - {None} <= set(
            rows.columns
        )

    def partition(self, rows: DataFrame) -> Column | None:
        """Return the day or bucket partition expression, or None if the layout is unpartitioned."""
        if self.bucket_of:
            return pmod(xxhash64(quoted(self.bucket_of)), self.buckets)
        return day_of(rows, self.day_of) if self.day_of else None

    def write(
        self,
        rows: DataFrame,
        path: str,
        validator: RuleValidator,
        file_count: int | None = None,
        distributed: bool = False,
    ) -> dict[str, str | None]:
        """Write the rows that pass `validator` to a new folder and return a map of path suffix to partition value.

        Set `distributed` if the caller has already repartitioned the rows; they are then only sorted within partitions.
        """
        partition_cols = (
            [] if (partition_expr := self.partition(rows)) is None else [PARTITION]
        )
        rows = rows.withColumn(PARTITION, partition_expr) if partition_cols else rows
        sort_cols = [*partition_cols, *self.cluster_by]
        rows = validator.enforce(
            rows if distributed else self._distribute(rows, sort_cols, file_count)
        )
        with _timestamps_with_statistics(rows.sparkSession):
            (
                rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
            ).write.partitionBy(*partition_cols).parquet(path)
        if not partition_cols:
            return {"": None}
        folder_names = files.names_matching(rows.sparkSession, f"{path}/{PARTITION}=*")
        return {f"/{name}": name.partition("=")[2] for name in folder_names}

    def _distribute(
        self, rows: DataFrame, sort_cols: Sequence[str], file_count: int | None
    ) -> DataFrame:
        if self.cluster_by:
            # Salt the range key so that a hot value, and even identical rows, can be split across files.
            salt = xxhash64(spark_partition_id(), *map(quoted, rows.columns))
            return rows.repartitionByRange(
                *([file_count] if file_count else []), *sort_cols, salt
            )
        return rows.hint("rebalance", PARTITION) if sort_cols else rows


@contextmanager
def _timestamps_with_statistics(spark: SparkSession) -> Iterator[None]:
    """Use TIMESTAMP_MICROS instead of Spark's default INT96, which has no min/max statistics for data skipping."""
    if spark.conf.get(_TIMESTAMP_SETTING) != "INT96":
        yield
        return
    spark.conf.set(_TIMESTAMP_SETTING, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(_TIMESTAMP_SETTING, "INT96")
