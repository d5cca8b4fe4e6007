"""Version history, rollback plans and retention plans for stored tables.

These jobs are read-only. They never modify or delete data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from clickstrata.catalog.records import CatalogRecords
from clickstrata.functions.convert import to_instant
from clickstrata.functions.times import DAY, add_duration
from clickstrata.operators.running import sum_before, with_running_aggregates
from clickstrata.sources.tables import (
    DELETED_FILE_RETENTION_DAYS,
    HISTORY_RETENTION_DAYS,
)

_SIZE_METRICS = ("files", "rows", "bytes")


def _sum_where(condition: Column, metric: str) -> Column:
    return zeroifnull(F.sum(when(condition, col(metric))))


def _is_live_at(version_col: str) -> Column:
    is_removed = coalesce(col("removed_version") <= col(version_col), lit(False))
    return (col("added_version") <= col(version_col)) & ~is_removed


def version_history(records: CatalogRecords) -> DataFrame:
    """Return each commit with its added and removed file counts and the resulting table size.

    Sizes are running totals of per-commit deltas, which avoids joining each file to every version it was live in.
    """
    was_live = _is_live_at("added_version").cast("int")

    def build_delta(version_col: str, sign: int) -> Column:
        size_deltas = [
            (col(metric) * was_live * sign).alias(f"live_{metric}")
            for metric in _SIZE_METRICS
        ]
        return struct(
            col(version_col).alias("commit_version"),
            lit(sign).alias("sign"),
            "files",
            *size_deltas,
        )

    deltas_df = records.file_spans().select(
        "table_id",
        inline(
            array(build_delta("added_version", 1), build_delta("removed_version", -1))
        ),
    )
    combined_df = deltas_df.filter(col("commit_version").isNotNull()).unionByName(
        records.history, allowMissingColumns=True
    )
    commit_deltas_df = combined_df.groupBy("table_id", "commit_version").agg(
        F.max("committed_at").alias("committed_at"),
        F.max("operation_name").alias("operation_name"),
        _sum_where(col("sign") > 0, "files").alias("files_added"),
        _sum_where(col("sign") < 0, "files").alias("files_removed"),
        *[
            zeroifnull(F.sum(f"live_{metric}")).alias(metric)
            for metric in _SIZE_METRICS
        ],
    )
    prior_totals = {
        f"earlier_{metric}": sum_before(col(metric)) for metric in _SIZE_METRICS
    }
    totals_df = with_running_aggregates(
        commit_deltas_df,
        ["table_id"],
        ["commit_version"],
        records.history,
        **prior_totals,
    )
    commits_df = totals_df.filter(col("committed_at").isNotNull()).join(
        records.full_names(), "table_id", "left"
    )
    return commits_df.select(
        "table_id",
        "commit_version",
        "full_table_name",
        "committed_at",
        "operation_name",
        "files_added",
        "files_removed",
        *[
            (zeroifnull(f"earlier_{metric}") + col(metric)).alias(f"live_{metric}")
            for metric in _SIZE_METRICS
        ],
    )


def plan_rollbacks(records: CatalogRecords, version: int, timestamp: str) -> DataFrame:
    """Plan each table's rollback to `version` and to `timestamp`: restored and dropped counts, and the RESTORE SQL."""
    commit_version = col("commit_version")
    versions_df = records.history.groupBy("table_id").agg(
        F.max(commit_version).alias("current_version"),
        F.max(when(commit_version == version, commit_version)).alias("by_version"),
        F.max(
            when(col("committed_at") <= to_instant(lit(timestamp)), commit_version)
        ).alias("by_timestamp"),
    )

    def build_target(kind: str, value: str) -> Column:
        clause = lit(f"TO {kind.upper()} AS OF {value}")
        return struct(
            lit(kind).alias("target_kind"),
            col(f"by_{kind}").alias("target_version"),
            concat_ws(" ", lit("RESTORE TABLE"), "full_table_name", clause).alias(
                "restore_statement"
            ),
        )

    exploded_targets = inline(
        array(
            build_target("version", str(version)),
            build_target("timestamp", f"'{timestamp}'"),
        )
    )
    targets_df = (
        records.full_names()
        .join(versions_df, "table_id", "left")
        .select("table_id", "current_version", exploded_targets)
    )
    in_target = _is_live_at("target_version")
    in_current = _is_live_at("current_version")
    aggregates = {
        f"{metric}_{outcome}": when(
            col("target_version").isNotNull(), _sum_where(condition, metric)
        )
        for metric in ("files", "rows")
        for outcome, condition in (
            ("restored", in_target & ~in_current),
            ("dropped", in_current & ~in_target),
        )
    }
    group_keys = ("table_id", "target_kind", "target_version")
    return (
        targets_df.join(records.file_spans(), "table_id", "left")
        .groupBy(*group_keys, "restore_statement")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(*group_keys, *aggregates, "restore_statement")
    )


def plan_retention(
    records: CatalogRecords,
    history_days: int = HISTORY_RETENTION_DAYS,
    deleted_file_days: int = DELETED_FILE_RETENTION_DAYS,
) -> DataFrame:
    """Summarize each table's expired commits and the removed files that can be purged or must be retained.

    Age is relative to the store's latest commit, so the plan depends only on the metadata. A table's
    latest version never expires, and a file is retained if the commit that removed it is unknown.
    """
    reference_time = records.history.agg(F.max("committed_at")).scalar()
    commits_df = records.history.select(
        "table_id",
        "commit_version",
        (add_duration("committed_at", history_days * DAY) < reference_time).alias(
            "is_old"
        ),
        (add_duration("committed_at", deleted_file_days * DAY) < reference_time).alias(
            "frees_files"
        ),
    )
    latest_commit = F.max(struct("commit_version", "is_old"))
    oldest_unexpired_version = F.min(when(~col("is_old"), col("commit_version")))
    expiry_df = commits_df.groupBy("table_id").agg(
        (count_if("is_old") - latest_commit["is_old"].cast("int")).alias(
            "expired_commits"
        ),
        coalesce(oldest_unexpired_version, latest_commit["commit_version"]).alias(
            "oldest_kept_version"
        ),
    )

    removed_df = (
        records.file_spans()
        .withColumnRenamed("removed_version", "commit_version")
        .dropna()
    )
    is_purgeable = col("frees_files").eqNullSafe(True)
    aggregates = {
        f"{status}_{metric}": _sum_where(condition, metric)
        for status, condition in (("purgeable", is_purgeable), ("held", ~is_purgeable))
        for metric in ("files", "bytes")
    }
    by_table = removed_df.join(
        commits_df, ["table_id", "commit_version"], "left"
    ).groupBy("table_id")
    purge_stats_df = by_table.agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    plan_df = (
        records.tables.select("table_id")
        .join(expiry_df, "table_id", "left")
        .join(purge_stats_df, "table_id", "left")
    )
    return plan_df.fillna(0, ["expired_commits", *aggregates])


def table_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table's versions so that an operator can choose a rollback target."""
    return version_history(CatalogRecords.read(spark, data_dir))


def rollback_plan(
    spark: SparkSession, data_dir: str, version: int = 0, time: str = "2025-01-01"
) -> DataFrame:
    """Preview each table's rollback to a version and to a timestamp, without executing either."""
    return plan_rollbacks(CatalogRecords.read(spark, data_dir), version, time)


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the commits and deleted files that are past their retention period."""
    return plan_retention(CatalogRecords.read(spark, data_dir))
