"""Ordered conversion funnel and attribution of purchases to product views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from clickstrata.columns import SESSION_KEY
from clickstrata.functions.events import FUNNEL_STEPS, in_session, is_event_type
from clickstrata.functions.money import rate
from clickstrata.functions.times import add_duration
from clickstrata.operators.groups import merge_totals
from clickstrata.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize

ATTRIBUTION_WINDOW = timedelta(hours=168)
CART_CONVERSION_WINDOW = timedelta(hours=24)
CART_KEY = ("user_id", "product_id", "cart_time")


def funnel_by_product(silver: DataFrame) -> DataFrame:
    """Count sessions per product that reach view, then cart, then purchase. Tied timestamps count as in order.

    A session completes the funnel if a cart event falls between its first view and its last purchase. The first and
    last cart events determine this unless they straddle that interval; only those few sessions check all cart events.
    """
    keys = [*SESSION_KEY, "product_id"]
    event_time = col("event_timestamp")
    funnel_events = silver.filter(in_session() & is_event_type(*FUNNEL_STEPS))
    step_times = funnel_events.groupBy(*keys).agg(
        F.min(when(is_event_type("view"), event_time)).alias("first_view"),
        F.min(when(is_event_type("cart"), event_time)).alias("first_cart"),
        F.max(when(is_event_type("cart"), event_time)).alias("last_cart"),
        F.max(when(is_event_type("purchase"), event_time)).alias("last_purchase"),
    )

    def is_in_order(cart_time_col: str) -> Column:
        return col(cart_time_col).between(col("first_view"), col("last_purchase"))

    is_ambiguous = expr(
        "first_cart < first_view AND first_view <= last_purchase AND last_purchase < last_cart"
    )
    ambiguous_session = when(
        is_ambiguous, struct(*SESSION_KEY, "first_view", "last_purchase")
    ).alias("unsettled")
    by_product = step_times.filter(isnotnull("first_view")).groupBy(
        "product_id", ambiguous_session
    )
    counts = materialize(
        by_product.agg(
            count("*").alias("viewed_sessions"),
            count_if(col("last_cart") >= col("first_view")).alias("carted_sessions"),
            count_if(is_in_order("first_cart") | is_in_order("last_cart")).alias(
                "purchased_sessions"
            ),
        )
    )
    candidate_carts = lookup_join(
        funnel_events.filter(is_event_type("cart")),
        counts.select("product_id", "unsettled.*"),
        keys,
    )
    converted_sessions = (
        candidate_carts.filter(is_in_order("event_timestamp")).select(*keys).distinct()
    )
    extra_counts = converted_sessions.select(
        "product_id", lit(1).alias("purchased_sessions")
    )
    funnel = merge_totals(
        counts.drop("unsettled").unionByName(extra_counts, allowMissingColumns=True),
        ["product_id"],
    )
    return funnel.withColumn(
        "funnel_rate", rate(col("purchased_sessions"), col("viewed_sessions"))
    )


def attribute_purchases(
    silver: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each purchase's touch count, first touch and last touch from the buyer's recent views of the product.

    Uses a sweep line per user and product instead of a range join. Each view opens an interval that closes
    `window` later, and a purchase is attributed to the intervals that are open at its timestamp.
    """
    open_kind, purchase_kind, close_kind = 0, 1, 2
    kind = col("kind")
    kinds = when(is_event_type("view"), lit([open_kind, close_kind])).otherwise(
        lit([purchase_kind])
    )
    keys = ["user_id", "product_id"]
    events = silver.filter(is_event_type("view", "purchase"))
    purchase_keys = materialize(
        silver.filter(is_event_type("purchase")).select(*keys).distinct()
    )
    timeline = lookup_join(events, purchase_keys, keys, "left_semi").withColumn(
        "kind", explode(kinds)
    )
    timeline = timeline.select(
        *keys,
        "kind",
        when(kind == close_kind, add_duration("event_timestamp", window))
        .otherwise(col("event_timestamp"))
        .alias("time"),
        when(kind == purchase_kind, col("event_id")).alias("event_id"),
        when(kind == open_kind, struct("event_timestamp", "session_id")).alias(
            "last_touch"
        ),
    )
    with_touches = with_running_aggregates(
        timeline,
        keys,
        ["time", "kind"],
        sample_from=events,
        open_views=sum_before(when(kind == open_kind, 1).when(kind == close_kind, -1)),
        last_touch=max_before(col("last_touch")),
        next_closing=min_after(when(kind == close_kind, col("time"))),
    )
    has_touch = col("open_views") > 0
    return with_touches.filter(kind == purchase_kind).select(
        "event_id",
        "user_id",
        "product_id",
        col("time").alias("event_timestamp"),
        zeroifnull("open_views").alias("touch_count"),
        when(has_touch, add_duration("next_closing", -window)).alias(
            "first_touch_time"
        ),
        when(has_touch, col("last_touch.event_timestamp")).alias("last_touch_time"),
        when(has_touch, col("last_touch.session_id")).alias("last_touch_session"),
    )


def with_cart_outcome(
    carts: DataFrame, purchases: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add each cart's conversion `deadline` and a `converted` flag, true if the user bought the product by then."""
    purchase_times = purchases.select(
        "user_id", "product_id", col("event_timestamp").alias("cart_time")
    )
    timeline = carts.withColumn("_is_purchase", lit(False)).unionByName(
        purchase_times.withColumn("_is_purchase", lit(True)), allowMissingColumns=True
    )
    next_purchase = min_after(when(col("_is_purchase"), col("cart_time")))
    with_next_purchase = with_running_aggregates(
        timeline,
        ["user_id", "product_id"],
        ["cart_time", "_is_purchase"],
        sample_from,
        _next_purchase=next_purchase,
    )
    deadline = add_duration("cart_time", CART_CONVERSION_WINDOW)
    converted = coalesce(col("_next_purchase") <= deadline, lit(False))
    return with_next_purchase.filter(~col("_is_purchase")).select(
        *carts.columns, deadline.alias("deadline"), converted.alias("converted")
    )


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per product that go from view to cart to purchase, in that order."""
    return funnel_by_product(read_table(spark, data_dir, "silver_events"))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's views of that product in the preceding seven days, across sessions."""
    return attribute_purchases(read_table(spark, data_dir, "silver_events"))
