"""Product recommendations based on a few dozen user preference clusters.

Each cluster (the `taste` column) is a distribution over products, and every user belongs to one. Training alternates
as in k-means: clusters are computed from their users' interactions, then users are reassigned to the best fit. The
catalog is ranked once per cluster, and users get recommendations from that ranking. Cost scales with the number of
observed user-product pairs, not with the cross product of users and products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from clickstrata.functions.times import utc
from clickstrata.operators.groups import top_n_per_group
from clickstrata.operators.running import sum_before, with_running_aggregates
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize
from clickstrata.sources.warehouse import Warehouse

NUM_CLUSTERS = 32
REFINEMENT_ITERATIONS = 2

# Strength of the prior that smooths cluster scores toward global popularity, as extra weight from average users.
POPULARITY_PRIOR = 10.0

# Candidate ranks are spread across tasks in chunks of this size, to avoid skew from users who saw much of the catalog.
_RANKS_PER_CHUNK = 10_000
_CLUSTER_COLUMNS = [f"taste_{cluster_id}" for cluster_id in range(NUM_CLUSTERS)]


def cluster_users(interactions: DataFrame) -> DataFrame:
    """Return each user's cluster (`taste`) and product count (`products_met`), given `events` per user and product.

    The most popular products seed the clusters. Users start with the seed they interacted with most, or in cluster 0.
    """
    top_products = (
        interactions.groupBy("product_id")
        .count()
        .orderBy(desc("count"), "product_id")
        .limit(NUM_CLUSTERS - 1)
    )
    seed_products = lit([row.product_id for row in top_products.collect()]).cast(
        "array<string>"
    )
    seed_cluster = array_position(seed_products, col("product_id")).cast("int")
    initial_cluster = F.max(
        when(seed_cluster > 0, struct("events", seed_cluster.alias("taste")))
    )["taste"]
    users = interactions.groupBy("user_id").agg(
        count("*").alias("products_met"), zeroifnull(initial_cluster).alias("taste")
    )
    users = materialize(users)
    for _ in range(REFINEMENT_ITERATIONS):
        weights, totals = _compute_cluster_weights(interactions, users)
        affinities = [
            f"sqrt({name} / {total or 1}D) AS {name}"
            for name, total in zip(_CLUSTER_COLUMNS, totals)
        ]
        cluster_scores = array(*map(F.sum, _CLUSTER_COLUMNS))
        best_cluster = (
            array_position(cluster_scores, array_max(cluster_scores)) - 1
        ).cast("int")
        by_user = lookup_join(
            interactions, weights.selectExpr("product_id", *affinities), ["product_id"]
        ).groupBy("user_id")
        users = materialize(
            by_user.agg(count("*").alias("products_met"), best_cluster.alias("taste"))
        )
    return users


def _compute_cluster_weights(
    interactions: DataFrame, users: DataFrame
) -> tuple[DataFrame, list[float]]:
    """Return each product's weight per cluster and the cluster totals. Users with many products are down-weighted."""
    sum_exprs = [
        f"sum(if(taste = {i}, 1 / sqrt(products_met), 0)) AS {name}"
        for i, name in enumerate(_CLUSTER_COLUMNS)
    ]
    weights = materialize(
        lookup_join(interactions, users, ["user_id"])
        .groupBy("product_id")
        .agg(*map(expr, sum_exprs))
    )
    return weights, list(
        weights.selectExpr(
            *[f"zeroifnull(sum({name}))" for name in _CLUSTER_COLUMNS]
        ).first()
    )


def rank_catalog(interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return every product's `score` and rank (`place`) within each cluster."""
    weights, totals = _compute_cluster_weights(interactions, users)
    popularity = expr(" + ".join(_CLUSTER_COLUMNS)) / (sum(totals) or 1)
    unpivoted = weights.select(
        "product_id",
        popularity.alias("popularity"),
        posexplode(array(*_CLUSTER_COLUMNS)).alias("taste", "weight"),
    )
    smoothed_weight = col("weight") + POPULARITY_PRIOR * col("popularity")
    score = smoothed_weight / (lit(totals)[col("taste")] + POPULARITY_PRIOR)
    scored = unpivoted.select(
        "taste", "product_id", score.alias("score"), (-score).alias("negated")
    )
    ranked = with_running_aggregates(
        scored, ["taste"], ["negated", "product_id"], better=sum_before(lit(1))
    )
    return ranked.select(
        "taste", (zeroifnull("better") + 1).alias("place"), "product_id", "score"
    )


def recommend(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each user's `top_n` unseen products, in the order of their cluster's ranking.

    For a user who has seen m products, only the first m + `top_n` ranks need to be considered.
    """
    interactions = materialize(
        events.groupBy("user_id", "product_id").agg(count("*").alias("events"))
    )
    users = cluster_users(interactions)
    max_rank = col("products_met") + top_n
    chunks = users.withColumn(
        "first_place", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK)))
    )
    chunk_ranks = sequence(
        "first_place", least(max_rank, col("first_place") + _RANKS_PER_CHUNK - 1)
    )
    candidate_ranks = chunks.repartition("user_id", "first_place").withColumn(
        "place", explode(chunk_ranks)
    )
    candidates = lookup_join(
        candidate_ranks, rank_catalog(interactions, users), ["taste", "place"]
    )
    unseen = candidates.join(interactions, ["user_id", "product_id"], "left_anti")
    recommendations = top_n_per_group(
        unseen, ["user_id"], ["place"], top_n, "recommendation_rank"
    )
    return recommendations.select(
        "user_id", "recommendation_rank", "product_id", "score"
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cut: datetime = utc(2024, 12, 30),
) -> DataFrame:
    """Cluster users on the events before `cut` and write the top ten unseen products for each user."""
    events = read_table(spark, data_dir, "silver_events").filter(
        col("event_timestamp") < cut
    )
    recommendations_table = Warehouse(spark, warehouse).table("gold", "recommendations")
    recommendations_table.replace(recommend(events))
    return recommendations_table.read()
