"""Size estimates from optimizer statistics, available without running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate based on input file sizes, or a very large value if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within spark.sql.autoBroadcastJoinThreshold, so that Spark broadcasts them."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
