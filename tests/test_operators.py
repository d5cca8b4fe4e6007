"""Tests for the generic operators against brute-force results and on skewed data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullifzero,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from clickstrata.operators import fixed_point, multiset
from clickstrata.operators.components import find_component_roots
from clickstrata.operators.days import collect_distinct_days, filter_by_days
from clickstrata.operators.fixed_point import solve_fixed_point
from clickstrata.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from clickstrata.operators.skew import SALT, find_hot_keys, lookup_join, skew_join
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark, as_if_large) -> DataFrame:
    """Return 900 rows, of which a third have key 0 and a ninth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 9 != 1, col("id") % 50)
    return spark.range(900, numPartitions=4).withColumn("key", key)


def make_df_from_columns(spark, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def test_only_hot_keys_are_salted(skewed):
    salted = find_hot_keys(skewed, ["key"]).scatter(skewed, ["key"])
    salted_keys = (
        salted.groupBy("key")
        .agg(count_distinct(SALT).alias("salts"))
        .filter("salts > 1")
    )
    assert collect_sorted_tuples(salted_keys) == [(None, 4), (0, 4)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(40).select(
        (col("id") % 30).alias("key"), col("id").alias("label")
    )
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_hot_key_in_single_partition_is_salted(skewed):
    single_partition = skewed.filter("key = 0").coalesce(1)
    assert (
        find_hot_keys(single_partition, ["key"])
        .scatter(single_partition, ["key"])
        .select(SALT)
        .distinct()
        .count()
        == 4
    )


def test_skew_join_salts_hot_keys_on_either_side(skewed):
    cold = skewed.filter("id < 30").toDF("other", "key")
    hot = skewed.toDF("other", "key")
    for left, right in ((skewed, cold), (cold, skewed), (skewed, hot)):
        joined = skew_join(left, right, ["key"])
        assert SALT in get_physical_plan(joined)
        assert_same_rows(joined, left.join(right, "key"))


def test_lookup_join_rejects_join_type_unsafe_for_salting(skewed):
    with pytest.raises(ValueError):
        lookup_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    value = nullifzero(col("id") * 7 % 11)
    window = Window.partitionBy(*keys).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = {
        "sum": F.sum(value).over(preceding),
        "max": F.max(value).over(preceding),
        "min": F.min(value).over(following),
    }
    actual = with_running_aggregates(
        skewed,
        keys,
        ["id"],
        sum=sum_before(value),
        max=max_before(value),
        min=min_after(value),
    )
    assert_same_rows(actual, skewed.withColumns(expected))


@pytest.mark.usefixtures("as_if_large")
def test_aqe_does_not_coalesce_small_partitions_of_duplicate_rows(spark):
    duplicates = spark.range(4000, numPartitions=4).select(
        lit("hot").alias("key"), lit(0).alias("time")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        running_counts = with_running_aggregates(
            duplicates, ["key"], ["time"], earlier=sum_before(lit(1))
        )
        partition_stats = running_counts.groupBy(spark_partition_id()).agg(
            count("*"), F.max("earlier")
        )
        assert [row[1:] for row in collect_sorted_tuples(partition_stats)] == [
            (1000, 999),
            (1000, 1999),
            (1000, 2999),
            (1000, 3999),
        ]


def test_connected_components_of_long_shuffled_path_and_star(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(1099, leaf) for leaf in range(1000, 1099)],
        (2000, 2000),
    ]
    roots = find_component_roots(
        make_df_from_columns(
            spark, one=[src for src, _ in edges], other=[dst for _, dst in edges]
        )
    )
    assert collect_sorted_tuples(roots) == [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 1100)
    ]


def make_hub_transition_matrix(size: int) -> np.ndarray:
    weights = np.random.default_rng(1).random((size, size))
    weights[:, 1:] *= weights[:, 1:] > 0.9
    return 0.95 * weights / weights.sum(axis=1, keepdims=True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "matrix",
    [
        make_hub_transition_matrix(60),
        np.eye(300, k=1),
        0.99999 * np.roll(np.eye(3), 1, axis=0),
    ],
    ids=["hub", "one-way path", "loop that is hardly ever left"],
)
def test_fixed_point_matches_direct_solution(spark, matrix):
    targets, sources = matrix.nonzero()
    constants = np.linspace(0, 1, len(matrix))
    solution = solve_fixed_point(
        make_df_from_columns(
            spark, source=sources, target=targets, weight=matrix[targets, sources]
        ),
        make_df_from_columns(spark, node=range(len(matrix)), constant=constants),
    )
    expected = np.linalg.solve(np.eye(len(matrix)) - matrix, constants)
    assert [value for _, value in collect_sorted_tuples(solution)] == pytest.approx(
        expected, rel=1e-7
    )
    assert (
        solution.sparkSession is spark
        and spark.conf.get("spark.sql.adaptive.enabled") == "true"
    )


def test_fixed_point_converges_in_few_cycles_on_long_bidirectional_path(
    spark, monkeypatch
):
    cycles = []
    best_weights = fixed_point._best_weights
    monkeypatch.setattr(
        fixed_point,
        "_best_weights",
        lambda products: cycles.append(1) or best_weights(products),
    )
    targets, sources = (np.eye(600, k=1) + np.eye(600, k=-1)).nonzero()
    solution = solve_fixed_point(
        make_df_from_columns(
            spark, source=sources, target=targets, weight=[0.5] * len(sources)
        ),
        make_df_from_columns(spark, node=range(600), constant=[0.0] * 599 + [0.5]),
    )
    assert [value for _, value in collect_sorted_tuples(solution)] == pytest.approx(
        np.arange(1, 601) / 601, abs=1e-9
    )
    assert len(cycles) < 15


def test_filter_by_days_selects_non_contiguous_days_exactly(spark):
    hours = spark.range(-2400, 2400).select(
        timestamp_seconds(nullifzero("id") * 3600).alias("time")
    )
    days = [
        "1969-10-01",
        "1969-12-31",
        "1970-01-02",
        "1970-01-04",
        "1970-02-01",
        "1970-03-01",
        "+10000-01-01",
    ]
    filtered = filter_by_days(hours, "time", [*days, None])
    assert (
        collect_distinct_days(filtered, "time") == days[:-1]
        and filtered.count() == 6 * 24 + 1
    )


def test_checksums_distinguish_nulls_in_different_columns(spark):
    rows = multiset.counted(
        make_df_from_columns(spark, left=["a", None], right=[None, "a"])
    )
    first = rows.filter("left = 'a'")
    second = rows.filter("right = 'a'")
    assert multiset.find_mismatched_days(first, second, None) == ([None], 1)
    assert multiset.find_mismatched_days(rows, second.union(first), None) == ([], 2)


def test_explode_copies_distributes_large_counts_across_partitions(spark):
    counts = make_df_from_columns(
        spark, name=["hot", "rare"], **{multiset.COPIES: [1_000_001, 2]}
    )
    exploded = multiset.explode_copies(counts).withColumn("task", spark_partition_id())
    copy_stats = exploded.groupBy("name").agg(
        count("*").alias("rows"), (count_distinct("task") > 1).alias("is_spread")
    )
    assert collect_sorted_tuples(copy_stats) == [
        ("hot", 1_000_001, True),
        ("rare", 2, False),
    ]
