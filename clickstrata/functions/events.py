"""Column expressions for typed events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from clickstrata.functions.money import to_money
from clickstrata.functions.times import utc_day

FUNNEL_STEPS = ("view", "cart", "purchase")


def is_event_type(*event_types: str) -> Column:
    """Check whether event_type exactly matches one of `event_types`; 'View' and ' cart' count as distinct types."""
    return col("event_type").isin(*event_types)


def in_session() -> Column:
    """Check whether the event belongs to a session."""
    return col("session_id").isNotNull()


def event_date() -> Column:
    """Return the event's UTC date, aliased as event_date."""
    return utc_day("event_timestamp").alias("event_date")


def revenue() -> Column:
    """Return quantity times unit price, rounded to cents, or null if the result cannot be represented."""
    return to_money(col("quantity") * col("unit_price"))


def purchase_revenue() -> Column:
    """Return the revenue for purchase events and null for all others."""
    return when(is_event_type("purchase"), revenue())


def funnel_counts() -> list[Column]:
    """Return aggregate expressions for view_count, cart_count and purchase_count."""
    return [
        count_if(is_event_type(step)).alias(f"{step}_count") for step in FUNNEL_STEPS
    ]
