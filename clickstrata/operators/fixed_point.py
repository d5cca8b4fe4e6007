"""Solve the fixed-point equation x = c + M x for a sparse matrix M given as a weighted edge list.

Plain fixed-point iteration converges slowly on graphs with long paths. The solver therefore takes the best linear
combination of every few steps, which is restarted GMRES (Saad and Schultz, 1986), and shortens paths by variable
elimination while convergence remains slow. The edges and all vectors stay distributed; only the small Gram matrix
of the steps is collected to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickstrata.operators.skew import SALT, HotKeys, find_hot_keys, lookup_join
from clickstrata.plans.loops import materialize_for_iteration
from clickstrata.sources.scratch import IterationCheckpointer, materialize

STEPS_PER_CYCLE = 8
_ELIMINATIONS_PER_CYCLE = 3

# A cycle is slow if more than this fraction of the residual norm remains.
_SLOW_CONVERGENCE_RATIO = 0.05

# Columns r0 to r8 hold the Krylov vectors: the residual r = c + M x - x, followed by M r, M^2 r and so on.
_RESIDUALS = [f"r{power}" for power in range(STEPS_PER_CYCLE + 1)]


def solve_fixed_point(
    edges: DataFrame, constants: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Solve for the `value` of each `node`: its `constant` plus the weighted sum of its source nodes' values.

    `edges` has source, target and weight columns; `constants` has node and constant, with one row per node. The
    result satisfies each equation to within `tolerance`, which is relative for magnitudes above 1.
    """
    # Add a null-weight self-loop to each node to hold its constant.
    self_loops = constants.select("node", col("node").alias("target"), "constant")
    graph = materialize_for_iteration(
        self_loops.unionByName(
            edges.withColumnRenamed("source", "node"), allowMissingColumns=True
        )
    )
    hot = find_hot_keys(graph, ["node"])
    values = graph.filter(isnull("weight")).select(
        "node", col("constant").alias("value")
    )
    state_checkpointer = IterationCheckpointer()
    graph_checkpointer = IterationCheckpointer()
    can_eliminate = True
    for cycle in count():
        state = state_checkpointer.advance(_with_residuals(values, graph, hot))
        products = _inner_products(state)
        if not np.isfinite(products).all():
            raise ArithmeticError(
                "The values grow without bound, so there is no fixed point."
            )
        step_weights = _best_weights(products)
        residual_weights = np.append(1.0, step_weights) - np.append(step_weights, 0.0)

        value = col("value") + _combine_residuals(step_weights)
        values = state.select("node", value.alias("value"))
        if state.filter(
            F.abs(_combine_residuals(residual_weights))
            > tolerance * greatest(F.abs(value), lit(1.0))
        ).isEmpty():
            return materialize(values, constants.sparkSession)
        is_slow = (
            residual_weights @ products @ residual_weights
            > _SLOW_CONVERGENCE_RATIO**2 * products[0, 0]
        )
        for attempt in range(_ELIMINATIONS_PER_CYCLE * is_slow):
            if can_eliminate := can_eliminate and _has_short_equations(graph):
                graph = graph_checkpointer.advance(
                    _eliminate_short_equations(
                        graph, seed=cycle * _ELIMINATIONS_PER_CYCLE + attempt
                    )
                )
        hot = find_hot_keys(graph, ["node"]) if is_slow else hot


def _with_residuals(values: DataFrame, graph: DataFrame, hot: HotKeys) -> DataFrame:
    """Add one cycle's residual columns to the node values.

    Each node's self-loop carries its earlier columns forward, so a step reads the previous one only once and
    the query plan stays linear instead of branching. The graph is shuffled once for all steps.
    """
    join_keys, graph = (
        (["node", SALT], hot.scatter(graph, ["node"])) if hot else (["node"], graph)
    )

    def propagate(state: DataFrame, agg_expr: str) -> DataFrame:
        source_state = hot.replicate(state, ["node"]) if hot else state
        by_target = graph.join(source_state.hint("shuffle_hash"), join_keys).groupBy(
            col("target").alias("node")
        )
        passthrough_exprs = [
            f"max(if(weight IS NULL, {name}, NULL)) AS {name}"
            for name in state.columns
            if name != "node"
        ]
        return by_target.agg(*map(expr, [*passthrough_exprs, agg_expr]))

    state = propagate(values, "sum(coalesce(weight * value, constant - value)) AS r0")
    for prev_col, next_col in pairwise(_RESIDUALS):
        state = propagate(
            state, f"sum(coalesce(weight * {prev_col}, 0 * constant)) AS {next_col}"
        )
    return state


def _short_equations(graph: DataFrame, seed: int = 0) -> DataFrame:
    """Return `node`, `its_constant` and the elimination flag `is_chosen` for equations with one or two incoming edges.

    A two-edge node is chosen only if its hash is lower than both its sources', so no two such neighbors are chosen.
    """
    equations = graph.groupBy("target").agg(
        F.count("weight").alias("links"),
        F.min(when(isnotnull("weight"), xxhash64(lit(seed), "node"))).alias(
            "lowest_draw"
        ),
        bool_or(isnotnull("weight") & (col("node") == col("target"))).alias("has_loop"),
        F.max("constant").alias("its_constant"),
    )
    is_chosen = (col("links") == 1) | (
        xxhash64(lit(seed), "target") < col("lowest_draw")
    )
    candidates = equations.filter(col("links").between(1, 2) & ~col("has_loop"))
    return candidates.select(
        col("target").alias("node"), "its_constant", is_chosen.alias("is_chosen")
    )


def _has_short_equations(graph: DataFrame) -> bool:
    sources = graph.filter(isnotnull("weight")).select("node").distinct()
    return not sources.join(_short_equations(graph), "node", "left_semi").isEmpty()


def _eliminate_short_equations(graph: DataFrame, seed: int) -> DataFrame:
    """Substitute the chosen equations into all others, shortening one-way paths by half and two-way ones by a third."""
    edges = graph.filter(isnotnull("weight")).drop("constant")
    incoming_edges = edges.select(
        col("target").alias("node"), struct("node", "weight").alias("link")
    )
    chosen_edges = lookup_join(
        incoming_edges, _short_equations(graph, seed).filter("is_chosen"), ["node"]
    )
    equations = chosen_edges.groupBy("node", "its_constant").agg(
        collect_list("link").alias("its_links")
    )
    joined = lookup_join(edges, equations, ["node"], "left")
    terms = (
        joined.selectExpr("*", "posexplode_outer(its_links) AS (nth, link)")
        .selectExpr(
            "coalesce(link.node, node) AS node",
            "target",
            "weight * nvl(link.weight, 1) AS weight",
            "if(nth = 0, weight * its_constant, NULL) AS constant",
        )
        .unionByName(graph.filter(isnull("weight")))
    )

    # Substitution turns a two-node cycle into a weighted self-loop. Solving for the node removes it.
    is_loop = col("node") == col("target")
    diagonal = 1 - zeroifnull(F.sum(when(is_loop, col("weight"))))
    totals = terms.groupBy("target").agg(
        F.sum("constant").alias("constant"), diagonal.alias("leaving")
    )
    merged_edges = (
        terms.filter(~is_loop)
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    edges_with_totals = lookup_join(merged_edges, totals, ["target"], sample_from=edges)
    self_loops = totals.selectExpr(
        "target AS node",
        "target",
        "if(constant = 0, 0, constant / leaving) AS constant",
    )
    return self_loops.unionByName(
        edges_with_totals.selectExpr("node", "target", "weight / leaving AS weight"),
        True,
    )


def _inner_products(state: DataFrame) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(len(_RESIDUALS)), 2))
    sums = state.selectExpr(
        *[f"coalesce(sum({_RESIDUALS[i]} * {_RESIDUALS[j]}), 0)" for i, j in pairs]
    ).first()
    products = np.zeros((len(_RESIDUALS), len(_RESIDUALS)))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total
    return products


def _best_weights(products: np.ndarray) -> np.ndarray:
    """Return the step weights for updating x that minimize the residual norm, given the Gram matrix `products`.

    Adding step k subtracts r(k) - r(k+1) from the residual. If the optimum gives little improvement, all weights
    are 1, which is plain fixed-point iteration and cannot stall.
    """
    differences = np.eye(STEPS_PER_CYCLE + 1, STEPS_PER_CYCLE) - np.eye(
        STEPS_PER_CYCLE + 1, STEPS_PER_CYCLE, -1
    )
    normal_matrix = differences.T @ products @ differences
    rhs = differences.T @ products[0]
    scale = np.sqrt(
        np.where(normal_matrix.diagonal() > 0, normal_matrix.diagonal(), 1.0)
    )
    weights = (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale), rhs / scale, rcond=1e-13
        )[0]
        / scale
    )
    has_sufficient_decrease = weights @ rhs >= 0.2 * products[0, 0]
    return weights if has_sufficient_decrease else np.ones(STEPS_PER_CYCLE)


def _combine_residuals(weights: np.ndarray) -> Column:
    return expr(
        " + ".join(
            f"{name} * {float(weight)!r}D" for name, weight in zip(_RESIDUALS, weights)
        )
    )
