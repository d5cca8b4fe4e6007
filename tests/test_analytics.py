"""Test analytics with no SQL equivalent against dense linear algebra, and optimized jobs against reference SQL."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from clickstrata.analytics import also_viewed
from clickstrata.analytics.also_viewed import nearest_products
from clickstrata.analytics.conversion import ordered_funnel
from clickstrata.analytics.navigation import (
    product_conversion_chain,
    product_navigation_rank,
)
from clickstrata.analytics.products import revenue_cube
from clickstrata.definitions import definition
from clickstrata.functions.events import FUNNEL_STEPS
from clickstrata.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    time_at,
    event,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_data,
)


def get_browsing_paths(
    data_dir: str, end_at_purchase: bool
) -> list[tuple[list[str], bool]]:
    """Return each session's viewed products, in order, and whether the session converted."""
    sessions = defaultdict(list)
    for row in collect_dicts(
        run_sql("FROM silver_events WHERE session_id IS NOT NULL", data_dir)
    ):
        sessions[row["user_id"], row["session_id"]].append(row)
    paths = []
    for rows in sessions.values():
        purchase_times = [
            row["event_timestamp"] for row in rows if row["event_type"] == "purchase"
        ]
        views = sorted(
            (row["event_timestamp"], row["product_id"])
            for row in rows
            if row["event_type"] == "view"
        )
        if purchase_times and end_at_purchase:
            views = [view for view in views if view[0] <= min(purchase_times)]
        paths.append(([product for _, product in views], bool(purchase_times)))
    return [(path, converted) for path, converted in paths if path]


def build_transition_matrix(
    paths: list[tuple[list[str], bool]],
) -> tuple[list[str], np.ndarray]:
    """Return the products and their transition count matrix. The last two columns count exits and purchases."""
    products = sorted({product for path, _ in paths for product in path})
    transitions = np.zeros((len(products), len(products) + 2))
    for path, converted in paths:
        for source, target in itertools.pairwise(
            [*map(products.index, path), len(products) + converted]
        ):
            transitions[source, target] += 1
    return products, transitions


def test_navigation_rank_matches_pagerank(spark, awkward_dir):
    products, transitions = build_transition_matrix(
        get_browsing_paths(awkward_dir, end_at_purchase=False)
    )
    n_products = len(products)
    edges = transitions[:, :n_products] * (1 - np.eye(n_products))
    transition_probs = np.where(edges.any(axis=1, keepdims=True), edges, 1)
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(n_products) - 0.85 * transition_probs.T,
        np.full(n_products, 0.15 / n_products),
    )

    actual = collect_sorted_tuples(product_navigation_rank(spark, awkward_dir))
    assert [row[:3] for row in actual] == list(
        zip(products, edges.sum(axis=0), edges.sum(axis=1))
    )
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-9)


def test_purchase_probabilities_match_markov_chain_solution(spark, awkward_dir):
    products, transitions = build_transition_matrix(
        get_browsing_paths(awkward_dir, end_at_purchase=True)
    )
    transition_probs = transitions / transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(products)) - transition_probs[:, :-2], transition_probs[:, -1]
    )

    actual = collect_sorted_tuples(product_conversion_chain(spark, awkward_dir))
    assert [row[:3] for row in actual] == list(
        zip(products, transitions.sum(axis=1), transitions[:, -1])
    )
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-9)


def test_non_converting_cycle_has_exactly_zero_purchase_probability(spark, tmp_path):
    cycle_events = [
        event(time=time_at(seconds=second), product_id=product)
        for second, product in enumerate("abab")
    ]
    conversion_events = [
        event(event_type, session_id="other") for event_type in ("view", "purchase")
    ]
    result_df = product_conversion_chain(
        spark, write_data(tmp_path, silver_events=cycle_events + conversion_events)
    )
    assert collect_sorted_tuples(result_df, "product_id", "purchase_probability") == [
        ("a", 0),
        ("b", 0),
        ("p", 1),
    ]


def test_funnel_matches_sql_for_all_five_step_sequences(spark, tmp_path):
    events = [
        event(step, time_at(seconds=second), product_id=" ".join(steps))
        for steps in itertools.product(FUNNEL_STEPS, repeat=5)
        for second, step in enumerate(steps)
    ]
    data_dir = write_data(tmp_path, silver_events=events * 2)
    assert_same_rows(
        ordered_funnel(spark, data_dir),
        run_sql(definition("analytics/funnel"), data_dir),
    )


@pytest.mark.parametrize("short_session", [1, 32])
def test_long_session_pruning_preserves_nearest_neighbors(
    spark, tmp_path, short_session
):
    rng = random.Random(short_session)
    session_sizes = [600, 600, 400, 150, 40, 40, *rng.choices(range(1, 12), k=150)]
    views = [
        event(session_id=f"s{session}", product_id=f"p{product}")
        for session, size in enumerate(session_sizes)
        for product in rng.sample(range(700), size)
    ]
    data_dir = write_data(tmp_path, silver_events=views)
    result_df = nearest_products(
        read_table(spark, data_dir, "silver_events"), short_session=short_session
    )
    assert_same_rows(
        result_df, run_sql(definition("analytics/nearest_products"), data_dir)
    )


def test_short_sessions_allow_pruning_most_pairs_from_unrelated_long_sessions(
    spark, tmp_path, monkeypatch
):
    rng, captured_dfs = random.Random(1), []
    long_sessions = [rng.sample(range(400), 100) for _ in range(20)]
    short_sessions = [
        rng.sample(range(start, start + 8), 4)
        for start in range(0, 400, 8)
        for _ in range(20)
    ]
    sessions = enumerate([*long_sessions, *short_sessions])
    views = [
        event(session_id=f"s{session}", product_id=f"p{product}")
        for session, products in sessions
        for product in products
    ]
    original_pairs_fn = also_viewed.long_session_pairs
    monkeypatch.setattr(
        also_viewed,
        "long_session_pairs",
        lambda *args: captured_dfs.append(original_pairs_fn(*args)) or captured_dfs[0],
    )

    data_dir = write_data(tmp_path, silver_events=views)
    result_df = nearest_products(read_table(spark, data_dir, "silver_events"))
    assert_same_rows(
        result_df, run_sql(definition("analytics/nearest_products"), data_dir)
    )
    assert captured_dfs[0].count() < 0.25 * 20 * 100 * 99


def test_cube_counts_distinct_users_per_group_with_duplicates_and_nulls(
    spark, tmp_path
):
    choice = random.Random(7).choice
    rows = [
        event(
            choice(["view", "View", "cart", None]),
            choice(
                [
                    time_at(days=0),
                    time_at(days=1),
                    time_at(days=7),
                    time_at(days=14),
                    None,
                ]
            ),
            user_id=choice(["crawler", None, choice("abcdefghijklmnopqrstuvwxyz")]),
            product_id=choice(["p", "q", "", None]),
            quantity=choice([1, 3, None]),
            unit_price=choice([0.25, 10.0, 1e300, None]),
        )
        for _ in range(400)
    ]
    data_dir = write_data(tmp_path, silver_events=rows + rows[:50])
    assert_same_rows(
        revenue_cube(spark, data_dir),
        run_sql(definition("analytics/weekly_cube"), data_dir),
    )
