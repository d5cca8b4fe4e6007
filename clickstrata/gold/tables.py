"""Gold user and product metrics tables, with full refresh and incremental upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros, when

from clickstrata.functions.events import event_date
from clickstrata.functions.times import timestamp_from_micros, utc
from clickstrata.gold.metrics import daily_user_metrics, product_daily_metrics
from clickstrata.operators.days import collect_distinct_days, filter_by_days
from clickstrata.operators.rules import Rule
from clickstrata.operators.skew import lookup_join
from clickstrata.silver.table import PROCESSING_TIMESTAMP
from clickstrata.sources.datasets import read_table
from clickstrata.sources.layout import Layout
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Commit, Table
from clickstrata.sources.warehouse import Warehouse

PROCESSED_AT = "processed_at"
PROCESSED_UNTIL_KEY = "processed_until_micros"


@dataclass(frozen=True)
class GoldDefinition:
    """Definition of a gold table whose `metrics` are aggregated by event_date and the `subject` column."""

    name: str
    comment: str
    subject: str
    metrics: Callable[[DataFrame], DataFrame]
    rules: Sequence[Rule]

    @property
    def key(self) -> list[str]:
        """Primary key columns, also used for clustering."""
        return ["event_date", self.subject]

    @property
    def layout(self) -> Layout:
        """Storage layout, partitioned by day so a refresh can skip unaffected partitions."""
        return Layout(cluster_by=self.key, day_of="event_date")


USER_METRICS = GoldDefinition(
    "gold_daily_user_metrics",
    "Daily aggregated user metrics with revenue and activity analysis",
    "user_id",
    daily_user_metrics,
    (
        Rule("valid_event_date", "event_date IS NOT NULL"),
        Rule("valid_user_id", "user_id IS NOT NULL"),
        Rule("reasonable_revenue", "total_revenue >= 0", drops=False),
    ),
)
PRODUCT_METRICS = GoldDefinition(
    "gold_product_daily_metrics",
    "Daily product performance metrics",
    "product_id",
    product_daily_metrics,
    (Rule("valid_product_date", "event_date IS NOT NULL AND product_id IS NOT NULL"),),
)
GOLD_DEFINITIONS = (USER_METRICS, PRODUCT_METRICS)


class GoldTable:
    """A persisted gold table that supports full and incremental refreshes."""

    def __init__(
        self, definition: GoldDefinition, warehouse: Warehouse, schema: str = "gold"
    ):
        self.definition = definition
        self.table = warehouse.table(schema, definition.name, definition.layout)

    def metrics(self) -> DataFrame:
        """Read the table without its processed_at column."""
        return self.table.read().drop(PROCESSED_AT)

    def recompute(
        self, silver: DataFrame, commit_metadata: Mapping[str, Any] | None = None
    ) -> Commit:
        """Recompute all metrics and overwrite the table."""
        return self.table.replace(
            self._compute(silver), rules=self.definition.rules, notes=commit_metadata
        )

    def refresh(self, silver: DataFrame) -> None:
        """Refresh incrementally from silver rows whose processing_timestamp is after the stored high watermark."""
        processing_time = col(PROCESSING_TIMESTAMP)
        watermark = self.table.note(PROCESSED_UNTIL_KEY)
        new_events = (
            silver
            if watermark is None
            else silver.filter(processing_time > timestamp_from_micros(watermark))
        )
        new_watermark = new_events.agg(unix_micros(F.max(processing_time))).first()[0]
        commit_metadata = {PROCESSED_UNTIL_KEY: new_watermark}
        if watermark is None:
            self.recompute(silver, commit_metadata)
        elif new_watermark is not None:
            self._upsert(new_events, silver, commit_metadata)

    def follow(self, silver: Table) -> None:
        """Sync with a silver table by recomputing every daily partition that has changed since the last sync."""
        latest = silver.commit()
        synced_version = self.table.note(latest.progress_note)
        commit_metadata = {latest.progress_note: latest.version}
        if synced_version == latest.version:
            return
        changed_days = (
            None
            if synced_version is None
            else latest.days_changed_since(silver.commit(synced_version))
        )
        if changed_days is None:
            self.recompute(silver.read(latest.version), commit_metadata)
        elif changed_days:
            metrics = self._compute(silver.read(latest.version, changed_days))
            self.table.replace_days(
                metrics,
                changed_days,
                rules=self.definition.rules,
                notes=commit_metadata,
            )

    def changes_since(self, version: int) -> DataFrame:
        """Return the current rows, with `refresh_action` marking each as kept, updated or inserted since `version`."""
        previous = self.table.read(version).select(
            *self.definition.key, col(PROCESSED_AT).alias("earlier")
        )
        action = (
            when(col("earlier").isNull(), "inserted")
            .when(col("earlier") == col(PROCESSED_AT), "kept")
            .otherwise("updated")
        )
        joined = self.table.read().join(previous, self.definition.key, "left")
        return joined.withColumn("refresh_action", action).drop("earlier", PROCESSED_AT)

    def _compute(self, silver: DataFrame) -> DataFrame:
        return self.definition.metrics(silver).withColumn(
            PROCESSED_AT, current_timestamp()
        )

    def _upsert(
        self,
        new_events: DataFrame,
        silver: DataFrame,
        commit_metadata: Mapping[str, Any],
    ) -> Commit:
        """Recompute the affected keys from all their events, since distinct counts are not additive."""
        join_keys = self.definition.key
        affected_keys = materialize(
            new_events.select(event_date(), self.definition.subject).distinct()
        )
        days = collect_distinct_days(affected_keys, "event_date")
        candidate_events = filter_by_days(silver, "event_timestamp", days).withColumn(
            "event_date", event_date()
        )
        events = lookup_join(candidate_events, affected_keys, join_keys, "left_semi")
        merged = (
            self.table.read(days=days)
            .join(affected_keys, join_keys, "left_anti")
            .unionByName(self._compute(events))
        )
        return self.table.replace_days(
            merged, days, rules=self.definition.rules, notes=commit_metadata
        )


def _recompute_metrics(
    definition: GoldDefinition,
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
) -> DataFrame:
    gold = GoldTable(definition, Warehouse(spark, warehouse))
    gold.recompute(read_table(spark, data_dir, "silver_events"))
    return gold.metrics()


def gold_daily_user_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Recompute and overwrite the daily activity, revenue and conversion metrics for each user."""
    return _recompute_metrics(USER_METRICS, spark, data_dir, warehouse)


def gold_product_daily_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Recompute and overwrite the daily traffic, revenue, reach and funnel conversion rates for each product."""
    return _recompute_metrics(PRODUCT_METRICS, spark, data_dir, warehouse)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    initial_load_cutoff: datetime = utc(2025, 1, 6),
) -> DataFrame:
    """Upsert the product metrics affected by newly processed events and return every row with its refresh action.

    If the table does not exist, it is first loaded from the events processed before `initial_load_cutoff`.
    """
    silver = read_table(spark, data_dir, "silver_events")
    gold = GoldTable(PRODUCT_METRICS, Warehouse(spark, warehouse))
    if not gold.table.exists():
        gold.refresh(silver.filter(col(PROCESSING_TIMESTAMP) < initial_load_cutoff))
    previous_version = gold.table.version()
    gold.refresh(silver)
    return gold.changes_since(previous_version)
