"""Predict the probability that a cart converts to a purchase within a day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, log

from clickstrata.analytics.conversion import CART_KEY, with_cart_outcome
from clickstrata.functions.events import is_event_type
from clickstrata.functions.times import utc
from clickstrata.models import logistic
from clickstrata.operators.running import sum_before, with_running_aggregates
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize
from clickstrata.sources.warehouse import Warehouse

FEATURES = ("units", "is_bulk", "buying_odds", "experience")

# Quantities are capped because larger values add no signal about purchase intent, and some are data errors.
USUAL_MAX_UNITS = 5


def build_cart_examples(silver: DataFrame) -> DataFrame:
    """Build one labeled example per cart, with features from its own rows and its user's strictly earlier events."""
    cart_events = silver.filter(is_event_type("cart")).withColumnRenamed(
        "event_timestamp", "cart_time"
    )
    carts = cart_events.groupBy(*CART_KEY).agg(F.max("quantity").alias("quantity"))
    purchases = silver.filter(is_event_type("purchase"))
    carts_and_purchases = silver.filter(is_event_type("cart", "purchase"))
    labeled_carts = with_cart_outcome(carts, purchases, sample_from=carts_and_purchases)

    # On timestamp ties, carts sort before history rows, so simultaneous events cannot leak into the features.
    history = carts_and_purchases.select(
        "user_id", col("event_timestamp").alias("cart_time"), "event_type"
    )
    timeline = labeled_carts.unionByName(history, allowMissingColumns=True)
    with_prior_counts = with_running_aggregates(
        timeline.withColumn("is_history", isnotnull("event_type")),
        ["user_id"],
        ["cart_time", "is_history"],
        sample_from=carts_and_purchases,
        carts=sum_before(is_event_type("cart").cast("int")),
        purchases=sum_before(is_event_type("purchase").cast("int")),
    ).fillna(0, ["carts", "purchases"])

    units = least(greatest("quantity", lit(1)), lit(USUAL_MAX_UNITS))
    unconverted_carts = greatest(col("carts") - col("purchases"), lit(0))
    return with_prior_counts.filter(~col("is_history")).select(
        *CART_KEY,
        "deadline",
        "converted",
        units.alias("units"),
        (units >= 3).cast("int").alias("is_bulk"),
        log((col("purchases") + 1) / (unconverted_carts + 1)).alias("buying_odds"),
        (col("carts") / (col("carts") + 3)).alias("experience"),
    )


def cart_conversion_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cut: datetime = utc(2024, 12, 30),
) -> DataFrame:
    """Train and save a model on carts with labels final before `cut`, then score later carts with final labels."""
    silver = read_table(spark, data_dir, "silver_events")
    examples = materialize(build_cart_examples(silver))
    model_table = Warehouse(spark, warehouse).table("models", "cart_conversion")
    logistic.train(
        examples.filter(col("deadline") < cut), FEATURES, "converted", model_table
    )
    is_label_final = col("deadline") <= silver.agg(F.max("event_timestamp")).scalar()
    holdout = examples.filter((col("cart_time") >= cut) & is_label_final)
    return holdout.select(
        *CART_KEY, "converted", logistic.predict_probability(model_table).alias("score")
    )
