"""Product sales and traffic metrics over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    grouping,
    lit,
    row_number,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from clickstrata.functions.events import event_date, is_event_type, revenue
from clickstrata.functions.money import sum_or_zero
from clickstrata.operators.groups import merge_totals
from clickstrata.operators.running import sum_before, with_running_aggregates
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize

BASELINE_DAYS = 14
SPIKE_DEVIATIONS = 3
MIN_SPIKE_VIEWS = 5


def best_sellers(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` products by purchase revenue, with revenue share and previous-day overall rank."""
    by_product = silver.filter(is_event_type("purchase")).groupBy(
        event_date(), "product_id"
    )
    sales = materialize(
        by_product.agg(sum_or_zero(revenue()).alias("purchase_revenue"))
    )
    product_revenue = col("purchase_revenue")
    with_sort_keys = sales.withColumns(
        {"is_unknown": product_revenue.isNull(), "negated": -product_revenue}
    )
    ranked = with_running_aggregates(
        with_sort_keys,
        ["event_date"],
        ["is_unknown", "negated", "product_id"],
        better=sum_before(lit(1)),
    ).withColumn("revenue_rank", (zeroifnull("better") + 1).cast("int"))

    previous_ranks = ranked.select(
        date_add("event_date", 1).alias("event_date"),
        "product_id",
        col("revenue_rank").alias("previous_rank"),
    )
    daily_totals = sales.groupBy("event_date").agg(
        F.sum(product_revenue).cast("double").alias("day_revenue")
    )
    top_products = ranked.filter(col("revenue_rank") <= top_n).join(
        daily_totals, "event_date"
    )
    return top_products.join(
        previous_ranks, ["event_date", "product_id"], "left"
    ).select(
        "event_date",
        "revenue_rank",
        "product_id",
        "purchase_revenue",
        try_divide(product_revenue.cast("double"), "day_revenue").alias(
            "revenue_share"
        ),
        "previous_rank",
    )


def _week_and_type_subtotals(user_totals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the four grouping sets of week and event type within `keys`.

    Expects one row per user, keys, week and event type. Only a user's first row in each group is flagged, so the
    exact distinct user count is a simple sum. This lets rows be pre-aggregated across users before they expand
    into grouping sets, and each window partition holds at most one row per week and event type.
    """
    week_col, type_col = "week_start", "event_type"
    has_user = col("user_id").isNotNull()

    def flag_first_row(*group_cols: str) -> Column:
        order_by = [name for name in (week_col, type_col) if name not in group_cols]
        user_window = Window.partitionBy("user_id", *keys, *group_cols).orderBy(
            *order_by
        )
        return (has_user & (row_number().over(user_window) == 1)).cast("long")

    user_flags = {
        "users": flag_first_row(),
        "week_users": flag_first_row(week_col),
        "type_users": flag_first_row(type_col),
        "cell_users": has_user.cast("long"),
    }
    cells = merge_totals(
        user_totals.withColumns(user_flags).drop("user_id"), [*keys, week_col, type_col]
    )
    grouped = cells.groupingSets(
        [[*keys, week_col, type_col], [*keys, week_col], [*keys, type_col], [*keys]],
        *keys,
        week_col,
        type_col,
    )
    has_week = grouping(week_col) == 0
    has_type = grouping(type_col) == 0
    grouping_level = (
        4 * grouping(week_col) + (0 if "product_id" in keys else 2) + grouping(type_col)
    )
    unique_users = (
        when(has_week & has_type, F.sum("cell_users"))
        .when(has_week, F.sum("week_users"))
        .when(has_type, F.sum("type_users"))
        .otherwise(F.sum("users"))
    )
    return grouped.agg(
        grouping_level.cast("int").alias("grouping_level"),
        F.sum("events").alias("event_count"),
        F.sum("units").alias("total_quantity"),
        sum_or_zero(col("revenue")).alias("total_revenue"),
        unique_users.alias("unique_users"),
    )


def weekly_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of events, units, revenue and exact distinct users over week, product and event type.

    Grouping sets with and without the product are computed separately to avoid skew from a crawler's many products.
    """
    dimensions = ("week_start", "product_id", "event_type")
    by_user = silver.withColumn("week_start", trunc(event_date(), "week")).groupBy(
        *dimensions, "user_id"
    )
    user_product_totals = by_user.agg(
        count("*").alias("events"),
        F.sum("quantity").alias("units"),
        F.sum(revenue()).alias("revenue"),
    )
    user_totals = merge_totals(
        user_product_totals.drop("product_id"), ["week_start", "event_type", "user_id"]
    )
    cube = _week_and_type_subtotals(user_product_totals, "product_id").unionByName(
        _week_and_type_subtotals(user_totals), allowMissingColumns=True
    )
    return cube.select(
        "grouping_level",
        *dimensions,
        "event_count",
        "total_quantity",
        "total_revenue",
        "unique_users",
    )


def traffic_spikes(silver: DataFrame) -> DataFrame:
    """Find days when a product's views exceed its prior two-week mean by more than three standard deviations.

    The inequality is scaled by the number of days and squared so that it uses only integers, avoiding rounding
    errors on borderline days. Days without views contribute zero to the sums, so no gap filling is needed.
    """
    first_day = silver.select(event_date()).agg(F.min("event_date")).scalar()
    daily_views = (
        silver.filter(is_event_type("view"))
        .groupBy("product_id", event_date())
        .agg(count("*").alias("view_count"))
    )
    views = col("view_count").cast("decimal(16,0)")
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = daily_views.withColumns(
        {
            "total": zeroifnull(F.sum(views).over(baseline_window)),
            "squares": zeroifnull(F.sum(views * views).over(baseline_window)),
        }
    )
    total = col("total")
    scaled_diff = BASELINE_DAYS * views - total
    scaled_variance = BASELINE_DAYS * col("squares") - total * total
    has_full_baseline = datediff("event_date", first_day) >= BASELINE_DAYS
    is_spike = (
        (views >= MIN_SPIKE_VIEWS)
        & (scaled_diff > 0)
        & (scaled_diff * scaled_diff > SPIKE_DEVIATIONS**2 * scaled_variance)
    )
    return with_baseline.filter(has_full_baseline & is_spike).select(
        "product_id",
        "event_date",
        "view_count",
        (total.cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_stddev"),
    )


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten best-selling products."""
    return best_sellers(read_table(spark, data_dir, "silver_events"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subtotals over week, product and event type for dashboards."""
    return weekly_cube(read_table(spark, data_dir, "silver_events"))


def product_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each product's daily views."""
    return traffic_spikes(read_table(spark, data_dir, "silver_events"))
