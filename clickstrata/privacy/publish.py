"""Masked tables, views and exports for consumers who must not see personal data."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clickstrata.backup.ledger import read_backup_rows
from clickstrata.catalog.views import create_schema
from clickstrata.columns import RESCUED_DATA
from clickstrata.functions.events import event_date
from clickstrata.functions.masks import apply_masks, masked_columns_sql, register_masks
from clickstrata.functions.text import quoted
from clickstrata.silver.table import (
    ENRICHED_EVENT_COLUMNS,
    PROCESSING_TIMESTAMP,
    with_masked_attributes,
)
from clickstrata.sources import files
from clickstrata.sources.datasets import read_table
from clickstrata.sources.warehouse import Warehouse

EXPORT_SCHEMA = """
    event_date date, event_id string, user_id string, session_id string, product_id string, event_type string,
    quantity int, unit_price double, event_timestamp timestamp,
    full_name string, email string, credit_card_num string, ip_address string
"""
# The default format would truncate timestamps to milliseconds.
_EXPORT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def publish_users(
    users: DataFrame, warehouse: Warehouse, schema: str = "published"
) -> DataFrame:
    """Overwrite `<schema>.dim_users` with the masked dimension and register the masks as SQL functions.

    The values are masked before they are stored, so reading the files directly reveals no more than the view.
    """
    spark = warehouse.spark
    table = warehouse.table(schema, "dim_users")
    (folder,) = table.replace(apply_masks(users)).folders
    view = f"{quoted(schema)}.dim_users"
    location = files.qualify_path(spark, table.locate(folder))
    create_schema(warehouse, schema)
    register_masks(spark, schema)
    register_masks(spark)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{quoted(location)}"
    )
    return spark.table(view)


def register_reader_views(
    warehouse: Warehouse, unmasked_schema: str = "bronze"
) -> list[str]:
    """Register every table as a temporary view prefixed with its schema name and return the view names.

    Only `unmasked_schema` and the raw rows classified by silver's quality rules contain unmasked user attributes.
    Their views mask them, including in rescued data. A backup's view shows the rows that a restore would produce.
    """
    views = []
    for schema, name in warehouse.table_names():
        df = read_backup_rows(warehouse.table(schema, name))
        if schema == unmasked_schema or (
            RESCUED_DATA in df.columns and PROCESSING_TIMESTAMP not in df.columns
        ):
            df = df.selectExpr(*masked_columns_sql(df.columns))
        views.append(name if name.startswith(f"{schema}_") else f"{schema}_{name}")
        df.createOrReplaceTempView(quoted(views[-1]))
    return views


def export_events(silver: DataFrame, users: DataFrame, export_dir: str) -> None:
    """Apply all five masks and write the events as JSON Lines to `<export_dir>/export_<number>`, partitioned by date.

    The highest-numbered export is the current one. Each export is staged and then published with a single rename, so
    readers never see a partial export and a published export never moves.
    """
    spark = silver.sparkSession
    staging_dir = f"{export_dir}/incoming/{uuid4().hex}"
    masked = apply_masks(
        with_masked_attributes(silver, users), {"user_id": "mask_user_id"}
    )
    df = masked.select(event_date(), *ENRICHED_EVENT_COLUMNS).hint(
        "rebalance", "event_date"
    )
    df.write.options(**_EXPORT_OPTIONS).partitionBy("event_date").json(staging_dir)
    files.move(
        spark,
        staging_dir,
        f"{export_dir}/export_{_latest_export_number(spark, export_dir) + 1:06d}",
    )


def _latest_export_number(spark: SparkSession, export_dir: str) -> int:
    names = files.names_matching(spark, f"{export_dir}/export_*")
    return max((int(name.removeprefix("export_")) for name in names), default=0)


def current_export_path(spark: SparkSession, export_dir: str) -> str:
    """Return the directory of the latest export."""
    return f"{export_dir}/export_{_latest_export_number(spark, export_dir):06d}"


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export as an external consumer would."""
    df = spark.read.json(
        current_export_path(spark, export_dir), EXPORT_SCHEMA, mode="FAILFAST"
    )
    return df.select("event_date", *ENRICHED_EVENT_COLUMNS)


def users_mask_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    schema: str = "published",
) -> DataFrame:
    """Publish the user dimension with its attributes masked for all consumers."""
    return publish_users(
        read_table(spark, data_dir, "dim_users"), Warehouse(spark, warehouse), schema
    )


def events_masked_export(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Export silver for external consumers, also masking the user id, and read the files back."""
    export_dir = f"{Warehouse(spark, warehouse).root}/exports/events"
    export_events(
        read_table(spark, data_dir, "silver_events"),
        read_table(spark, data_dir, "dim_users"),
        export_dir,
    )
    return read_export(spark, export_dir)
