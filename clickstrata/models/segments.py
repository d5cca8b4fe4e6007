"""K-means segmentation of users by browsing and purchase behavior."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from clickstrata.functions.events import event_date, funnel_counts
from clickstrata.sources.datasets import read_table
from clickstrata.sources.literals import create_literal_df
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Commit, Table
from clickstrata.sources.warehouse import Warehouse

BEHAVIOR_FEATURES = ("view_count", "cart_count", "purchase_count", "active_days")
_MODEL_SCHEMA = (
    "segment int, center array<double>, means array<double>, deviations array<double>"
)


def user_behavior(silver: DataFrame) -> DataFrame:
    """Count each user's views, carts, purchases and active days."""
    events = silver.select("user_id", "event_type", event_date())
    return events.groupBy("user_id").agg(
        *funnel_counts(), count_distinct("event_date").alias("active_days")
    )


def _scale_features(means: Sequence[float], stddevs: Sequence[float]) -> list[Column]:
    """Log-transform and standardize the counts, so outliers such as crawlers stand out without dominating."""
    return [
        (log1p(name) - mean) / stddev if stddev > 0 else lit(0.0)
        for name, mean, stddev in zip(BEHAVIOR_FEATURES, means, stddevs)
    ]


def train_segments(
    behavior: DataFrame, model_table: Table, num_segments: int = 5
) -> Commit:
    """Fit k-means and save each segment's center and scaling parameters, or no rows if all users are identical."""
    means, stddevs = behavior.agg(
        *[
            array(*[agg_func(log1p(name)) for name in BEHAVIOR_FEATURES])
            for agg_func in (avg, stddev_pop)
        ]
    ).first()
    centers = []
    if any(stddevs):
        features = behavior.select(
            array_to_vector(array(*_scale_features(means, stddevs))).alias("features")
        )
        centers = (
            KMeans(k=num_segments, maxIter=50, tol=0.005, seed=1)
            .fit(features)
            .clusterCenters()
        )
    # Number segments from least to most active, so that IDs keep their meaning across training runs.
    records = [
        {
            "segment": segment,
            "center": center.tolist(),
            "means": means,
            "deviations": stddevs,
        }
        for segment, center in enumerate(sorted(centers, key=sum))
    ]
    return model_table.replace(
        create_literal_df(model_table.spark, records, _MODEL_SCHEMA)
    )


def assign_segments(behavior: DataFrame, model_table: Table) -> DataFrame:
    """Assign each user to the saved segment with the nearest center, including users not seen in training."""
    candidates = [struct(lit(float("inf")).alias("distance"), lit(0).alias("segment"))]
    for segment, center, means, stddevs in model_table.read().collect():
        distance = sum(
            (feature - coord) ** 2
            for feature, coord in zip(_scale_features(means, stddevs), center)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    return behavior.withColumn("segment", array_min(array(*candidates))["segment"])


def user_segments(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Train and save a five-segment model, then assign every user to a segment."""
    behavior = materialize(user_behavior(read_table(spark, data_dir, "silver_events")))
    model_table = Warehouse(spark, warehouse).table("models", "user_segments")
    train_segments(behavior, model_table)
    return assign_segments(behavior, model_table)
