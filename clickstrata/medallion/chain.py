"""Incremental ingest, cleanse and gold pipeline that can be rerun on any schedule.

Stages communicate only through persisted tables, and each tracks its progress through its upstream table. A failing
stage raises, which stops the downstream stages; the next run resumes any unfinished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstrata.bronze.ingest import ensure_bronze, ingest_by_day, ingest_lines
from clickstrata.bronze.schema import BRONZE_TABLE
from clickstrata.catalog.views import create_schema, publish_table
from clickstrata.gold.channels import CHANNEL_LAYOUT, CHANNEL_TABLE, channel_metrics
from clickstrata.gold.tables import PRODUCT_METRICS, USER_METRICS, GoldTable
from clickstrata.plans.parallel import run_concurrently
from clickstrata.silver.cleanse import cleanse
from clickstrata.silver.table import silver_table
from clickstrata.sources.datasets import read_table, stream_table
from clickstrata.sources.landing import stream_landing_folder
from clickstrata.sources.warehouse import Warehouse

_SILVER_DETAILS = {
    "comment": "Cleaned silver layer with enriched clickstream events",
    "properties": {"quality": "silver"},
}
_GOLD_PROPERTIES = {"quality": "gold", "layer": "analytics"}


class Medallion:
    """A pipeline over a warehouse's bronze, silver and gold tables, in the given schemas.

    If `publishes` is set, each run ends by registering the latest version of each table in the Spark catalog.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        bronze: str = "bronze",
        silver: str = "silver",
        gold: str = "gold",
        publishes: bool = False,
    ):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._publishes = publishes
        self.bronze = warehouse.table(bronze, BRONZE_TABLE)
        self.silver = silver_table(warehouse, silver)
        self.user_days = GoldTable(USER_METRICS, warehouse, gold)
        self.product_days = GoldTable(PRODUCT_METRICS, warehouse, gold)
        self._publications = {
            (bronze, "bronze_clickstream_events"): (self.bronze, {"masked": True}),
            (bronze, "dim_users"): (
                warehouse.table(bronze, "dim_users"),
                {"masked": True},
            ),
            (silver, "silver_clickstream"): (self.silver, _SILVER_DETAILS),
        }
        for table in (self.user_days, self.product_days):
            options = {
                "comment": table.definition.comment,
                "properties": _GOLD_PROPERTIES,
            }
            self._publications[gold, table.definition.name] = table.table, options

    def run(self, landing_folder: str, users: DataFrame) -> None:
        """Process new files in a landing folder through to gold. `users` is the unmasked user dimension."""
        self.run_on_lines(stream_landing_folder(self.spark, landing_folder), users)

    def run_on_lines(self, lines: DataFrame, users: DataFrame) -> None:
        """Run the pipeline on any stream with source_file and raw_line columns."""
        ingest_lines(lines, self.bronze)
        self.catch_up(users)

    def run_by_day(self, lines: DataFrame, users: DataFrame) -> None:
        """Backfill the unprocessed lines of an archive, with one run per UTC day of landed_at."""
        ingest_by_day(lines, self.bronze, after_each=lambda: self.catch_up(users))
        ensure_bronze(self.bronze)
        self.catch_up(users)

    def catch_up(self, users: DataFrame) -> None:
        """Incrementally update silver from bronze, then both gold tables from silver."""
        self.cleanse(users)
        self.refresh_gold()

    def cleanse(self, users: DataFrame) -> None:
        """Incrementally update silver from bronze."""
        cleanse(self.bronze, users, self.silver)

    def refresh_gold(self) -> None:
        """Incrementally update both gold tables from silver."""
        run_concurrently(
            self.spark,
            lambda table: table.follow(self.silver),
            [self.user_days, self.product_days],
        )
        if self._publishes:
            self.publish()

    def publish(self) -> None:
        """Register existing tables in the catalog with their comments and properties. Bronze tables are masked."""
        for (schema, name), (table, options) in self._publications.items():
            if table.exists():
                create_schema(self._warehouse, schema)
                publish_table(table, schema, name, **options)

    def published_names(self) -> list[str]:
        """Return the qualified names (schema.table) that `publish` registers."""
        return [
            ".".join(name)
            for name, (table, _) in self._publications.items()
            if table.exists()
        ]


def medallion_first_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the pipeline once over all landed lines and return the stored daily user metrics."""
    pipeline = Medallion(Warehouse(spark, warehouse))
    lines = stream_table(spark, data_dir, "landing_lines")
    pipeline.run_on_lines(lines, read_table(spark, data_dir, "dim_users"))
    return pipeline.user_days.metrics()


def medallion_daily_runs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the pipeline once per landing date and return the stored daily product metrics."""
    pipeline = Medallion(Warehouse(spark, warehouse))
    pipeline.run_by_day(
        read_table(spark, data_dir, "landing_lines"),
        read_table(spark, data_dir, "dim_users"),
    )
    return pipeline.product_days.metrics()


def gold_channel_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the landed lines into silver, then write daily traffic and purchases per device, campaign and tag."""
    store = Warehouse(spark, warehouse)
    pipeline = Medallion(store)
    channel_table = store.table("gold", CHANNEL_TABLE, CHANNEL_LAYOUT)
    ingest_lines(stream_table(spark, data_dir, "landing_lines"), pipeline.bronze)
    pipeline.cleanse(read_table(spark, data_dir, "dim_users"))
    channel_table.replace(
        channel_metrics(pipeline.silver.read(), pipeline.bronze.read())
    )
    return channel_table.read()
