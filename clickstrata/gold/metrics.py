"""Daily user and product metrics.

Revenue, quantity and product metrics include all event types, not just purchases. Some column names suggest
otherwise, but dashboards depend on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_sum

from clickstrata.functions.events import event_date, funnel_counts, revenue
from clickstrata.functions.money import mean_of, rate, to_money

_RATE_TYPE = "decimal(14,4)"


def priced_events(silver: DataFrame) -> DataFrame:
    """Select the input columns for the metrics, deriving each event's date, revenue and price."""
    return silver.select(
        event_date(),
        "user_id",
        "session_id",
        "product_id",
        "event_type",
        "quantity",
        "event_timestamp",
        revenue().alias("revenue"),
        to_money(col("unit_price")).alias("price"),
    )


def mergeable_user_totals() -> list[Column]:
    """Return the aggregates over `priced_events` whose partial results can be merged (excludes distinct counts)."""
    return [
        count("*").alias("total_events"),
        *funnel_counts(),
        try_sum("revenue").alias("revenue_sum"),
        count("revenue").alias("revenue_count"),
        F.max("revenue").alias("max_order_value"),
        F.sum("quantity").alias("total_quantity"),
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
    ]


def user_metric_columns() -> list[Column | str]:
    """Return the user metrics output columns, derived from the mergeable aggregates and the two distinct counts."""
    return [
        "event_date",
        "user_id",
        "total_events",
        "view_count",
        "cart_count",
        "purchase_count",
        to_money(col("revenue_sum")).alias("total_revenue"),
        mean_of(col("revenue_sum"), col("revenue_count")).alias("avg_order_value"),
        "max_order_value",
        "unique_products_viewed",
        "total_quantity",
        "session_count",
        "first_event_time",
        "last_event_time",
        _purchases_per("view_count").alias("conversion_rate"),
    ]


def daily_user_metrics(silver: DataFrame) -> DataFrame:
    """Compute activity, revenue and conversion metrics by UTC date and user.

    Spark shuffles distinct counts by grouping key and value, so even a hot key (such as a user with a third of
    all events) is distributed across many tasks.
    """
    by_user = priced_events(silver).groupBy("event_date", "user_id")
    totals = by_user.agg(
        *mergeable_user_totals(),
        count_distinct("product_id").alias("unique_products_viewed"),
        count_distinct("session_id").alias("session_count"),
    )
    return totals.select(*user_metric_columns())


def product_daily_metrics(silver: DataFrame) -> DataFrame:
    """Compute traffic, revenue, reach and funnel conversion rates by UTC date and product."""
    by_product = priced_events(silver).groupBy("event_date", "product_id")
    totals = by_product.agg(
        *funnel_counts(),
        to_money(try_sum("revenue")).alias("total_revenue"),
        mean_of(try_sum("revenue"), count("revenue")).alias("avg_revenue_per_event"),
        F.sum("quantity").alias("total_quantity_sold"),
        mean_of(try_sum("price"), count("price")).alias("avg_unit_price"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("session_id").alias("unique_sessions"),
    )
    return totals.withColumns(
        {
            "cart_to_purchase_rate": _purchases_per("cart_count"),
            "view_to_purchase_rate": _purchases_per("view_count"),
        }
    )


def _purchases_per(count_col: str) -> Column:
    return rate(col("purchase_count"), col(count_col)).cast(_RATE_TYPE)
