"""Active users, cohort retention and RFM (recency, frequency, monetary value) scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lit,
    trunc,
    when,
)

from clickstrata.functions.events import event_date, is_event_type, revenue
from clickstrata.functions.money import rate, sum_or_zero
from clickstrata.operators.running import sum_before, with_running_aggregates
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize

ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}
SCORE_LEVELS = 5


def active_users(silver: DataFrame) -> DataFrame:
    """Count new users and exact distinct users over trailing 1-, 7- and 28-day windows for each active day.

    A user counts toward every window that contains an active day, excluding windows already covered by their previous
    active day. This depends only on the gap between the two, so users are aggregated by day and gap before exploding.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    previous_day = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    user_days = silver.select("user_id", event_date()).distinct()
    gap_counts = (
        user_days.withColumn("gap", datediff("event_date", previous_day))
        .groupBy("event_date", "gap")
        .count()
    )
    exploded = gap_counts.withColumn(
        "offset", explode(lit(list(range(max_window_days))))
    )
    offset, gap = col("offset"), col("gap")

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    daily_counts = exploded.groupBy(
        date_add("event_date", offset).alias("event_date")
    ).agg(
        *[
            count_users_if(
                (offset < window_days) & (gap.isNull() | (offset + gap >= window_days))
            ).alias(name)
            for name, window_days in ACTIVITY_WINDOW_DAYS.items()
        ],
        count_users_if((offset == 0) & gap.isNull()).alias("new_users"),
    )
    return daily_counts.filter(col("daily_users") > 0)


def weekly_cohorts(silver: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and count each cohort's active users and buyers per week."""
    by_week = silver.groupBy("user_id", trunc(event_date(), "week").alias("week"))
    user_weeks = by_week.agg(bool_or(is_event_type("purchase")).alias("bought"))
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_number = (datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    weekly_counts = with_cohort.groupBy("cohort_week", week_number).agg(
        count("*").alias("active_users"), count_if("bought").alias("buying_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return weekly_counts.withColumn("cohort_size", cohort_size).select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_users",
        "buying_users",
        rate(col("active_users"), col("cohort_size")).alias("retention_rate"),
    )


def score_buyers(silver: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and spend by the fraction of buyers with a strictly worse value.

    Only distinct values are ranked, which yields the lower threshold of each score (at most fifteen in total).
    Buyers are then compared against these thresholds, so they never need to be sorted.
    """
    last_day = silver.select(event_date()).agg(F.max("event_date")).scalar()
    daily_spend = (
        silver.filter(is_event_type("purchase"))
        .groupBy("user_id", event_date())
        .agg(F.sum(revenue()).alias("spend"))
    )
    user_totals = daily_spend.groupBy("user_id").agg(
        F.max("event_date").alias("last_purchase"),
        count("*").alias("purchase_days"),
        sum_or_zero(col("spend")).alias("total_spend"),
    )
    recency = datediff(last_day, "last_purchase").alias("recency_days")
    buyers = materialize(
        user_totals.select("user_id", recency, "purchase_days", "total_spend")
    )

    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchase_days"),
        "spend_score": col("total_spend"),
    }
    metric_values = (
        buyers.withColumns(metrics).unpivot([], list(metrics), "name", "merit").dropna()
    )
    value_counts = metric_values.groupBy("name", "merit").count()
    ranked = with_running_aggregates(
        value_counts, ["name"], ["merit"], metric_values, worse=sum_before(col("count"))
    )
    level = expr(
        f"1 + {SCORE_LEVELS} * zeroifnull(worse) div {max(buyers.count(), 1)}"
    ).alias("level")
    thresholds = (
        ranked.groupBy("name", level).agg(F.min("merit").alias("merit")).collect()
    )

    def score_metric(name: str) -> Column:
        levels_reached = [
            when(metrics[name] >= row.merit, row.level)
            for row in thresholds
            if row.name == name
        ]
        return array_max(array(lit(1), *levels_reached))

    return buyers.withColumns({name: score_metric(name) for name in metrics})


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users, and new users, for every day."""
    return active_users(read_table(spark, data_dir, "silver_events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first event."""
    return weekly_cohorts(read_table(spark, data_dir, "silver_events"))


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return score_buyers(read_table(spark, data_dir, "silver_events"))
