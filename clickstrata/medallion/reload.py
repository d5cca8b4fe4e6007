"""Full reload of the user dimension from a new extract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickstrata.privacy.publish import publish_users
from clickstrata.silver.batch import refresh_user_attributes
from clickstrata.silver.table import silver_table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.users.changes import record_changes


def reload_users(
    extract: DataFrame,
    warehouse: Warehouse,
    bronze: str = "bronze",
    silver: str = "silver",
) -> None:
    """Overwrite the user dimension, then update its change feed, its masked copy and the user attributes in silver.

    An interrupted reload can be completed by rerunning it.
    """
    users_table = warehouse.table(bronze, "dim_users")
    events_table = silver_table(warehouse, silver)
    users_table.replace(extract)
    record_changes(users_table, warehouse.table(bronze, "user_changes"))
    publish_users(users_table.read(), warehouse)
    if events_table.exists():
        refresh_user_attributes(events_table, users_table.read())
