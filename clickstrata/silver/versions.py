"""Silver as a versioned table: monthly loads, rollback and version history."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    from_json,
    lit,
    timestamp_micros,
)

from clickstrata.functions.times import epoch_micros, utc
from clickstrata.silver.table import PROCESSING_TIMESTAMP
from clickstrata.sources.backfill import split_into_periods
from clickstrata.sources.datasets import read_table
from clickstrata.sources.literals import create_literal_df
from clickstrata.sources.tables import Commit, Table
from clickstrata.sources.warehouse import Warehouse

# Commit metric that records the latest processing timestamp among the commit's rows.
DATA_AS_OF = "data_as_of_micros"
ROLLBACK_TIME = utc(2025, 1, 1)


def load_by_month(events: DataFrame, table: Table) -> None:
    """Append one version per UTC month of processing time, earliest first, resuming after the high-water mark."""
    high_water_mark = max(
        (commit.figures[DATA_AS_OF] for commit in table.commits()), default=None
    )
    for month in split_into_periods(
        events, PROCESSING_TIMESTAMP, "month", high_water_mark
    ):
        table.append(month.rows, figures={DATA_AS_OF: month.last_micros})


def roll_back_to_data_time(table: Table, as_of: datetime) -> Commit | None:
    """Restore the latest version whose rows were all processed by `as_of`; do nothing if there is none."""
    eligible = [
        commit
        for commit in table.commits()
        if commit.figures[DATA_AS_OF] <= epoch_micros(as_of)
    ]
    if not eligible:
        return None
    return table.roll_back(
        eligible[-1].version, figures={DATA_AS_OF: eligible[-1].figures[DATA_AS_OF]}
    )


def describe_versions(table: Table) -> DataFrame:
    """Return the table's row count, total quantity and distinct users at each version, reading shared data once."""
    partials = [
        create_literal_df(
            table.spark,
            [],
            "user_id string, rows bigint, units bigint, commit_version bigint",
        )
    ]
    for versions, df in table.read_shared().items():
        totals = df.groupBy("user_id").agg(count("*"), F.sum("quantity"))
        partials.append(
            totals.withColumn("commit_version", explode(lit(list(versions))))
        )
    by_version = reduce(DataFrame.union, partials).groupBy("commit_version")
    version_stats = by_version.agg(
        F.sum("rows").alias("row_count"),
        F.sum("units").alias("total_quantity"),
        count_distinct("user_id").alias("unique_users"),
    )
    metrics = from_json("figures", f"{DATA_AS_OF} bigint, restored_version bigint")
    history = table.history().select(
        col("version").alias("commit_version"),
        col("operation").alias("operation_name"),
        timestamp_micros(metrics[DATA_AS_OF]).alias("data_as_of"),
        metrics["restored_version"].alias("restored_version"),
    )
    return history.join(version_stats, "commit_version")


def silver_versioned_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    to_time: datetime = ROLLBACK_TIME,
) -> DataFrame:
    """Load silver into a versioned table, run a point-in-time rollback and summarize every version."""
    table = Warehouse(spark, warehouse).table("silver", "versioned_events")
    load_by_month(read_table(spark, data_dir, "silver_events"), table)
    roll_back_to_data_time(table, to_time)
    return describe_versions(table)
