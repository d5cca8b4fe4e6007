"""Transitions between consecutive product views, modeled as a graph and as a Markov chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from clickstrata.columns import SESSION_KEY
from clickstrata.functions.events import in_session, is_event_type
from clickstrata.operators.fixed_point import solve_fixed_point
from clickstrata.operators.running import max_before, with_running_aggregates
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize

DAMPING = 0.85


def count_transitions(events: DataFrame) -> DataFrame:
    """Count within-session transitions from a view of product `source` to a view of product `target`.

    Each path starts with a transition from null. If `events` contains purchases, a session's first purchase ends
    its path with a transition to null.
    """
    order_by = ["event_timestamp", "is_purchase", "product_id"]
    steps = (
        events.filter(in_session())
        .withColumn("is_purchase", is_event_type("purchase"))
        .select(*SESSION_KEY, *order_by)
    )
    # Purchases compare greater than views in this struct, so `previous` is a purchase for every row after one.
    previous = max_before(struct("is_purchase", "event_timestamp", "product_id"))
    with_previous = with_running_aggregates(
        steps, SESSION_KEY, order_by, previous=previous
    )
    path_steps = with_previous.filter(~col("previous.is_purchase").eqNullSafe(True))
    target = when(~col("is_purchase"), col("product_id")).alias("target")
    return path_steps.groupBy(col("previous.product_id").alias("source"), target).agg(
        count("*").alias("moves")
    )


def _sum_transitions_by_product(
    transitions: DataFrame, **conditions: Column
) -> DataFrame:
    """Sum transition counts per product for each condition. `leaves` is true for outgoing, false for incoming."""
    endpoints = transitions.selectExpr(
        "*", "stack(2, true, source, false, target) AS (leaves, node)"
    )
    sums = [
        F.sum(when(condition, col("moves")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return endpoints.filter(isnotnull("node")).groupBy("node").agg(*sums)


def rank_products(silver: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the weighted PageRank of every viewed product, along with its weighted in-degree and out-degree.

    Teleportation and dangling nodes add the same constant to every product, so the system is solved with that
    constant set to 1 and the scores are then normalized to sum to 1.
    """
    transitions = materialize(count_transitions(silver.filter(is_event_type("view"))))
    is_edge = col("source") != col("target")
    is_outgoing = col("leaves")
    products = _sum_transitions_by_product(
        transitions, in_weight=is_edge & ~is_outgoing, out_weight=is_edge & is_outgoing
    )

    edges = lookup_join(
        transitions.filter(is_edge),
        products.withColumnRenamed("node", "source"),
        ["source"],
    )
    weighted_edges = edges.select(
        "source", "target", (damping * col("moves") / col("out_weight")).alias("weight")
    )
    solution = solve_fixed_point(
        weighted_edges, products.select("node", lit(1.0).alias("constant"))
    )
    score = col("value") / solution.agg(F.sum("value")).scalar()
    return products.join(solution, "node").select(
        col("node").alias("product_id"),
        "in_weight",
        "out_weight",
        score.alias("rank_score"),
    )


def purchase_probabilities(silver: DataFrame) -> DataFrame:
    """Compute the probability that a random walk over observed transitions from each product ends in a purchase.

    Self-loops only delay absorption, so they are excluded from the equations.
    """
    transitions = materialize(
        count_transitions(silver.filter(is_event_type("view", "purchase")))
    )
    is_outgoing = col("leaves")
    products = _sum_transitions_by_product(
        transitions,
        move_count=~is_outgoing,
        bought_moves=is_outgoing & isnull("target"),
        stays=is_outgoing & (col("source") == col("target")),
    )
    exit_count = col("move_count") - col("stays")

    # A product's probability depends on its successors, so the edges are reversed.
    edges = transitions.filter(col("source") != col("target")).withColumnRenamed(
        "source", "node"
    )
    reversed_edges = lookup_join(edges, products, ["node"]).select(
        "target", "node", col("moves") / exit_count
    )
    constants = products.select(
        "node", (col("bought_moves") / exit_count).alias("constant")
    )
    solution = solve_fixed_point(
        reversed_edges.toDF("source", "target", "weight"), constants
    )
    probability = least(greatest("value", lit(0.0)), lit(1.0))
    return products.join(solution, "node").select(
        col("node").alias("product_id"),
        "move_count",
        "bought_moves",
        probability.alias("purchase_probability"),
    )


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank centrality in the navigation graph."""
    return rank_products(read_table(spark, data_dir, "silver_events"))


def product_conversion_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that viewing each product leads to a purchase, over paths of any length."""
    return purchase_probabilities(read_table(spark, data_dir, "silver_events"))
