"""Reports on raw bronze data. Duplicate and invalid rows are included; unparseable values are ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    grouping,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
    zeroifnull,
)

from clickstrata.columns import EVENT_COLUMNS
from clickstrata.functions.convert import to_int, to_price
from clickstrata.functions.events import is_event_type
from clickstrata.functions.exact import split_into_limbs, rounded_quotient
from clickstrata.functions.masks import apply_masks
from clickstrata.sources.datasets import read_table

WATCHED_PRODUCTS = ("PROD_10", "PROD_25", "PROD_50")


_LIMB_TOTALS_SQL = "map_from_entries(collect_list(if(limb_sum IS NULL, NULL, struct(place, limb_sum))))"


def _with_price_limbs(bronze: DataFrame) -> DataFrame:
    """Add `units` and `has_price` for purchases, and explode each price into limbs (`place`, `digits`).

    A price with many digits spans several rows. `is_first` marks exactly one of them so each event is counted once.
    """
    units = when(is_event_type("purchase"), to_int("quantity"))
    has_price = when(is_event_type("purchase"), to_price("unit_price")).isNotNull()
    limbs = when(col("has_price"), expr(split_into_limbs("trim(unit_price)")))
    events = bronze.select(
        *EVENT_COLUMNS, units.alias("units"), has_price.alias("has_price")
    )
    exploded = events.select("*", posexplode_outer(limbs).alias("position", "limb"))
    return exploded.select(
        "*", "limb.*", (zeroifnull("position") == 0).alias("is_first")
    )


def product_purchases(
    bronze: DataFrame, products: Sequence[str] = WATCHED_PRODUCTS
) -> DataFrame:
    """Return distinct sessions, total quantity and exact average unit price for purchases of the given products."""
    group_keys = ["product_id", "event_type"]
    purchases = bronze.filter(
        col("product_id").isin(*products) & is_event_type("purchase")
    )
    by_limb = _with_price_limbs(purchases).groupingSets(
        [[*group_keys, "place"], group_keys], *group_keys, "place"
    )
    is_group_total = grouping("place") == 1
    is_first = col("is_first")
    partial_aggs = by_limb.agg(
        when(is_group_total, count_distinct("session_id")).alias("unique_sessions"),
        when(is_group_total, F.sum(when(is_first, col("units")))).alias("total_qty"),
        when(is_group_total, count_if(is_first & col("has_price"))).alias("prices"),
        when(~is_group_total, F.sum(col("digits").cast("decimal(28,0)"))).alias(
            "limb_sum"
        ),
    )
    group_totals = [
        F.max(name).alias(name) for name in ("unique_sessions", "total_qty", "prices")
    ]
    avg_price_sql = f"if(prices > 0, {rounded_quotient('totals', 'prices')}, NULL) AS avg_unit_price"
    per_product = partial_aggs.groupBy(*group_keys).agg(
        *group_totals, expr(_LIMB_TOTALS_SQL).alias("totals")
    )
    return per_product.selectExpr(
        *group_keys, "unique_sessions", "total_qty", avg_price_sql
    )


def user_spend(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Return the event count, latest event timestamp, exact purchase spend and masked email for each known user.

    Events are aggregated before the join, so both sides have one row per user.
    """
    is_incomplete_purchase = is_event_type("purchase") & (
        ~col("has_price") | isnull("units")
    )
    by_limb = _with_price_limbs(bronze).groupBy(
        "user_id", zeroifnull("place").alias("place")
    )
    partial_aggs = by_limb.agg(
        count_if(col("is_first") & isnotnull("event_id")).alias("events"),
        F.max("event_timestamp").alias("latest"),
        bool_or(~is_incomplete_purchase.eqNullSafe(True)).alias("has_spend"),
        F.sum(
            (col("digits").cast("decimal(12,0)") * col("units")).cast("decimal(28,0)")
        ).alias("limb_sum"),
    )
    per_user = partial_aggs.groupBy("user_id").agg(
        F.sum("events").alias("total_user_events"),
        F.max("latest").alias("latest_event_timestamp"),
        when(bool_or("has_spend"), expr(_LIMB_TOTALS_SQL)).alias("totals"),
    )
    spend = when(isnotnull("totals"), expr(rounded_quotient("totals")))
    matched_users = (
        apply_masks(users).select("user_id", "email").join(per_user, "user_id")
    )
    return matched_users.withColumn("total_spend", spend).drop("totals")


def product_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases of the watched products directly from bronze, without waiting for silver."""
    return product_purchases(read_table(spark, data_dir, "bronze_events"))


def user_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each known user's activity and spend directly from bronze, without waiting for silver."""
    return user_spend(
        read_table(spark, data_dir, "bronze_events"),
        read_table(spark, data_dir, "dim_users"),
    )
