"""Compaction of silver's daily partitions that have accumulated files from many small runs."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, lit

from clickstrata.functions.events import event_date
from clickstrata.functions.text import quoted
from clickstrata.operators.running import sum_before, with_running_aggregates
from clickstrata.silver.table import PROCESSING_TIMESTAMP, SILVER_LAYOUT
from clickstrata.sources.layout import TARGET_FILE_BYTES
from clickstrata.sources.literals import create_literal_df
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Table

MIN_RUNS = 5

# Each day's run count at its last compaction. Only later runs count toward its next compaction.
_COMPACTED_RUNS_NOTE = "compacted_runs"


def _files_by_day(df: DataFrame) -> DataFrame:
    files = df.select(
        event_date(), "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files.groupBy("event_date").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _repartition_by_file_size(
    df: DataFrame, stats_by_day: Mapping[str, Row], target_bytes: int
) -> DataFrame:
    """Split each day, in clustering order, into enough equal partitions to meet the target file size.

    Range partitioning across all days would be cheaper, but its arbitrary boundaries can split small days in two.
    """
    file_counts = [
        math.ceil(stats.bytes / target_bytes) for stats in stats_by_day.values()
    ]
    records = [
        {"_date": date, "_rows": stats.rows, "_files": count, "_first_file": offset}
        for (date, stats), count, offset in zip(
            stats_by_day.items(), file_counts, accumulate(file_counts, initial=0)
        )
    ]
    plan = create_literal_df(
        df.sparkSession,
        records,
        "_date date, _rows bigint, _files int, _first_file int",
    )
    dated = df.withColumn("_date", event_date())
    ranked = with_running_aggregates(
        dated, ["_date"], SILVER_LAYOUT.cluster_by, _rank=sum_before(lit(1))
    )
    partition_id = expr("int(_first_file + zeroifnull(_rank) * _files DIV _rows)")
    # The plan has only one row per day, so it is safe to broadcast.
    return (
        ranked.join(broadcast(plan), "_date")
        .repartitionById(sum(file_counts), partition_id)
        .select(*map(quoted, df.columns))
    )


def compact_days(
    silver: Table, min_runs: int = MIN_RUNS, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact days with at least `min_runs` uncompacted runs and return before/after statistics for all days.

    A run is the set of rows sharing a processing timestamp. Compaction commits a single version that preserves every
    row. Streams and backups don't treat it as new data, and the files of other days are left untouched.
    """
    silver_df = silver.read()
    compacted_runs = silver.note(_COMPACTED_RUNS_NOTE, {})
    by_day = silver_df.groupBy(event_date(), event_date().cast("string").alias("day"))
    run_counts = by_day.agg(
        count_distinct(PROCESSING_TIMESTAMP).alias("runs"), F.count("*").alias("rows")
    )
    stats_before = materialize(run_counts.join(_files_by_day(silver_df), "event_date"))
    day_stats = stats_before.drop("event_date").collect()
    eligible_days = {
        row.day: row
        for row in day_stats
        if row.runs - compacted_runs.get(row.day, 0) >= min_runs
    }
    if eligible_days:
        repartitioned = _repartition_by_file_size(
            silver.read(days=eligible_days), eligible_days, target_bytes
        )
        notes = {
            _COMPACTED_RUNS_NOTE: compacted_runs
            | {day: row.runs for day, row in eligible_days.items()}
        }
        silver.with_layout(SILVER_LAYOUT).replace_days(
            repartitioned, eligible_days, "OPTIMIZE", notes=notes, distributed=True
        )

    compacted = silver.read()
    totals = compacted.groupBy(event_date()).agg(
        F.count("*").alias("row_count"),
        count_distinct("event_id").alias("unique_events"),
        F.sum("quantity").alias("total_quantity"),
    )
    stats_after = (
        _files_by_day(compacted)
        .toDF("event_date", "files_after", "bytes_after")
        .join(totals, "event_date")
    )
    return stats_before.join(stats_after, "event_date").select(
        "event_date",
        col("runs").alias("run_count"),
        col("day").isin(*eligible_days).alias("is_compacted"),
        col("files").alias("files_before"),
        "files_after",
        col("bytes").alias("bytes_before"),
        "bytes_after",
        *totals.columns[1:],
    )
