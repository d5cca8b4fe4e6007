"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
a path of n nodes takes about log n iterations, and a high-degree node's neighbors are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from clickstrata.operators.skew import lookup_join
from clickstrata.sources.scratch import materialize


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given undirected edges in two columns.

    Root nodes have no row of their own in the result.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize(oriented.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_shortcut_edges(edges))))
    return edges.toDF("node", "root")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbor, if it is smaller."""
    next_hops = _min_neighbors(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, next_hops, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbors(edges), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == 0).alias("is_high")
    )
    return degrees.filter(col("is_high") & (col("links") > 1)).isEmpty()
