"""Table layout, quality rules and user enrichment shared by all jobs that write silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from clickstrata.columns import EVENT_COLUMNS, LINEAGE_COLUMNS, USER_ATTRIBUTES
from clickstrata.functions.convert import typed_events
from clickstrata.functions.masks import apply_masks, mask_rescued_data, masks_for
from clickstrata.operators.rules import Rule
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.layout import Layout
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse

SILVER_TABLE = "silver_events"
SILVER_LAYOUT = Layout(
    cluster_by=("user_id", "event_timestamp"), day_of="event_timestamp"
)
PROCESSING_TIMESTAMP = "processing_timestamp"
ENRICHED_EVENT_COLUMNS = (*EVENT_COLUMNS, *USER_ATTRIBUTES)

# Rules run after deduplication, so if an event's first occurrence is invalid, its later duplicates are lost too.
SILVER_RULES = (
    Rule("valid_quantity", "quantity > 0"),
    Rule("valid_unit_price", "unit_price > 0"),
    Rule("valid_user_id", "user_id IS NOT NULL"),
    Rule("valid_event_id", "event_id IS NOT NULL"),
    Rule("valid_product_id", "product_id IS NOT NULL"),
    Rule("valid_event_timestamp", "event_timestamp IS NOT NULL"),
)


def silver_table(warehouse: Warehouse, schema: str = "silver") -> Table:
    """Return the warehouse's silver table."""
    return warehouse.table(schema, SILVER_TABLE, SILVER_LAYOUT)


def from_bronze(bronze: DataFrame) -> DataFrame:
    """Cast event columns to silver's types and rename client fields that collide with reserved columns.

    Colliding fields get the prefix `sent_`, as do names with a leading underscore, which are reserved for
    temporary columns. A field named after a user attribute also gets that attribute's mask, including in rescued data.
    """
    reserved = (*USER_ATTRIBUTES, PROCESSING_TIMESTAMP)
    client_columns = [name for name in bronze.columns if name not in LINEAGE_COLUMNS]
    collisions = [
        name
        for name in client_columns
        if name.lower() in reserved or name.startswith("_")
    ]
    renamed = apply_masks(bronze, masks_for(client_columns)).withColumnsRenamed(
        {name: f"sent_{name}" for name in collisions}
    )
    return typed_events(mask_rescued_data(renamed))


def with_masked_attributes(
    events: DataFrame, users: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Enrich events with masked user attributes, which are null for users missing from the dimension."""
    masked = apply_masks(users.select("user_id", *USER_ATTRIBUTES))
    return lookup_join(events, masked, ["user_id"], "left", sample_from)


def with_processing_timestamp(df: DataFrame) -> DataFrame:
    """Add a timestamp recording when each row was written to silver."""
    return df.withColumn(PROCESSING_TIMESTAMP, current_timestamp())
