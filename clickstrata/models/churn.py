"""Predict the probability that a user churns, meaning no activity in the next two weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log, log1p, when

from clickstrata.functions.events import event_date
from clickstrata.models import logistic
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize
from clickstrata.sources.warehouse import Warehouse

HORIZON_DAYS = 14
FEATURES = ("absence", "recent_activity", "visit_rate", "missed_visits")

# Added to rate denominators so that a new user with a single visit doesn't look like a daily visitor.
_SMOOTHING_DAYS = 7


def active_days(silver: DataFrame) -> DataFrame:
    """Count `events` per user and day."""
    return silver.groupBy("user_id", event_date()).agg(count("*").alias("events"))


def build_churn_examples(user_days: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time features for users seen before `as_of`, labeled `churned` over the horizon starting then."""
    age_days = datediff(lit(as_of), "event_date")
    user_stats = user_days.groupBy("user_id").agg(
        F.sum(when(age_days > 0, col("events"))).alias("events_before"),
        (count_if(age_days.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
        F.min(when(age_days > 0, age_days)).alias("days_away"),
        F.max(age_days).alias("days_known"),
        count_if(age_days > 0).alias("days_active"),
        count_if(age_days.between(1, HORIZON_DAYS)).alias("days_active_lately"),
    )
    recency = col("days_away")
    tenure = col("days_known")
    frequency = col("days_active")
    return user_stats.filter(frequency > 0).select(
        "user_id",
        "events_before",
        "churned",
        log1p(recency).alias("absence"),
        log1p("days_active_lately").alias("recent_activity"),
        log(frequency / (tenure + _SMOOTHING_DAYS)).alias("visit_rate"),
        log1p(recency * frequency / (tenure - recency + _SMOOTHING_DAYS)).alias(
            "missed_visits"
        ),
    )


def user_churn_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cut: date = date(2024, 12, 30),
) -> DataFrame:
    """Train on churn in the two weeks before `cut`, save the model, and score users as of `cut`."""
    user_days = materialize(active_days(read_table(spark, data_dir, "silver_events")))
    model_table = Warehouse(spark, warehouse).table("models", "user_churn")
    examples = build_churn_examples(
        user_days.filter(col("event_date") < cut), cut - timedelta(HORIZON_DAYS)
    )
    logistic.train(materialize(examples), FEATURES, "churned", model_table)
    score = logistic.predict_probability(model_table).alias("score")
    return build_churn_examples(user_days, cut).select(
        "user_id", "events_before", "churned", score
    )
