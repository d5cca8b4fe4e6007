"""Assess the customer impact of failing over to the current silver backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from clickstrata.backup.jobs import get_or_seed_backups
from clickstrata.functions.events import purchase_revenue
from clickstrata.functions.masks import apply_masks
from clickstrata.functions.money import sum_or_zero
from clickstrata.silver.table import SILVER_TABLE
from clickstrata.sources.datasets import read_table
from clickstrata.sources.warehouse import Warehouse

_SIDES = ("live", "backup")
_METRICS = ("events", "last_event_time", "spend")


def users_hit_by_failover(
    live: DataFrame, backup: DataFrame, users: DataFrame
) -> DataFrame:
    """Return users whose event count, latest event time or purchase spend differs between live and backup."""

    def select_with_prefix(events: DataFrame, side: str) -> DataFrame:
        event_time = col("event_timestamp")
        spend = purchase_revenue()
        return events.select(
            "user_id", event_time.alias(f"{side}_time"), spend.alias(f"{side}_paid")
        )

    combined = select_with_prefix(live, "live").unionByName(
        select_with_prefix(backup, "backup"), allowMissingColumns=True
    )
    user_totals = combined.groupBy("user_id").agg(
        *[count(f"{side}_time").alias(f"{side}_events") for side in _SIDES],
        *[F.max(f"{side}_time").alias(f"{side}_last_event_time") for side in _SIDES],
        *[sum_or_zero(col(f"{side}_paid")).alias(f"{side}_spend") for side in _SIDES],
    )
    live_metrics, backup_metrics = (
        struct(*[f"{side}_{metric}" for metric in _METRICS]) for side in _SIDES
    )
    masked_emails = apply_masks(users).select("user_id", "email")
    return masked_emails.join(
        user_totals.filter(live_metrics != backup_metrics), "user_id", "right"
    )


def failover_impact(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List the users whose activity or spend would change on failover to the silver backup, with masked emails."""
    backup = get_or_seed_backups(Warehouse(spark, warehouse), data_dir).backups[
        SILVER_TABLE
    ]
    return users_hit_by_failover(
        backup.source.read(), backup.rows(), read_table(spark, data_dir, "dim_users")
    )
