"""Tests for model accuracy on held-out events and for data leakage from the holdout set."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from clickstrata.definitions import definition
from clickstrata.functions.times import utc
from clickstrata.models import logistic
from clickstrata.models.cart_conversion import (
    FEATURES,
    cart_conversion_model,
    build_cart_examples,
)
from clickstrata.models.churn import active_days, build_churn_examples, user_churn_model
from clickstrata.models.demand import product_demand_forecast
from clickstrata.models.recommendations import product_recommendations, recommend
from clickstrata.models.segments import (
    BEHAVIOR_FEATURES,
    assign_segments,
    user_segments,
)
from clickstrata.sources.datasets import read_table
from tests.support import (
    assert_same_rows,
    time_at,
    event,
    frame,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_data,
)

CUTOFF = utc(2024, 12, 30)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def events(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/silver_events.parquet")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def write_events_before_cutoff(
    cutoff: datetime, data_dir: str, output_dir: Path
) -> str:
    train_rows = [
        row
        for row in collect_dicts(run_sql("FROM silver_events", data_dir))
        if row["event_timestamp"] < cutoff
    ]
    return write_data(output_dir, silver_events=train_rows)


def test_cart_scores_separate_converted_from_abandoned(spark, sample_dir):
    scored = cart_conversion_model(spark, sample_dir).toArrow()
    carts = scored.to_pandas()
    assert len(carts) >= 2000 and carts.score.between(0, 1).all()
    assert compute_roc_auc(carts.score, carts.converted) >= 0.65
    labels_sql = f"""SELECT user_id, product_id, cart_time, converted FROM ({definition("analytics/cart_outcomes")})
                  WHERE cart_time >= '{CUTOFF}' AND deadline <= (SELECT max(event_timestamp) FROM silver_events)"""
    assert_same_rows(scored.drop_columns("score"), run_sql(labels_sql, sample_dir))


def test_cart_features_ignore_events_at_or_after_cart_time(spark):
    base_events = [event("purchase", time_at(days=-1)), event("cart")]
    future_events = [
        event("purchase"),
        event("cart", product_id="other"),
        event("purchase", time_at(hours=1)),
    ]
    without_future, with_future = (
        build_cart_examples(frame(spark, "silver_events", rows))
        for rows in (base_events, base_events + future_events)
    )
    assert collect_sorted_tuples(without_future, *FEATURES) == collect_sorted_tuples(
        with_future.where("product_id = 'p' AND converted"), *FEATURES
    )


def test_churn_scores_beat_constant_baseline_and_match_stored_model(
    spark, warehouse, sample_dir, events
):
    users = (
        user_churn_model(spark, sample_dir, warehouse.root)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
    )
    assert users.events_before.to_dict() == Counter(
        events.user_id[events.event_timestamp < CUTOFF]
    )
    returning_users = events.user_id[
        events.event_timestamp.between(CUTOFF, utc(2025, 1, 13), inclusive="left")
    ]
    assert (users.churned != users.index.isin(returning_users)).all()
    assert compute_roc_auc(users.score, users.churned) >= 0.75
    assert ((users.score - users.churned) ** 2).mean() < users.churned.var(ddof=0)

    examples = build_churn_examples(
        active_days(read_table(spark, sample_dir, "silver_events")), CUTOFF.date()
    )
    rescored = examples.select(
        "user_id", logistic.predict_probability(warehouse.table("models", "user_churn"))
    )
    assert dict(collect_sorted_tuples(rescored)) == pytest.approx(users.score.to_dict())


@pytest.mark.parametrize(
    ("job", "name"),
    [(cart_conversion_model, "cart_conversion"), (user_churn_model, "user_churn")],
)
def test_weights_do_not_depend_on_events_after_cutoff(
    spark, warehouse, awkward_dir, tmp_path, job, name
):
    for data_dir in (
        awkward_dir,
        write_events_before_cutoff(CUTOFF, awkward_dir, tmp_path / "earlier"),
    ):
        assert (
            job(spark, data_dir, warehouse.root)
            .where("score IS NULL OR score NOT BETWEEN 0 AND 1")
            .isEmpty()
        )
    weights = [
        dict(collect_sorted_tuples(warehouse.table("models", name).read(version)))
        for version in range(2)
    ]
    assert len(weights[0]) > 1 and weights[0] == pytest.approx(weights[1])


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, sample_dir, events
):
    is_train = events.event_timestamp < CUTOFF
    train_pairs, holdout_pairs = (
        set(zip(split.user_id, split.product_id))
        for split in (events[is_train], events[~is_train])
    )
    user_counts = Counter(product for _, product in train_pairs)
    users = {user for user, _ in train_pairs}
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = set()
    for user in users:
        baseline.update(
            islice(
                (
                    (user, product)
                    for product in popular_products
                    if (user, product) not in train_pairs
                ),
                10,
            )
        )

    recommendations, scores = set(), defaultdict(list)
    for user, rank, product, score in collect_sorted_tuples(
        product_recommendations(spark, sample_dir)
    ):
        recommendations.add((user, product))
        scores[user].append(score)
        assert rank == len(scores[user])
    assert (
        scores.keys() == users
        and len(recommendations) == 10 * len(users)
        and not recommendations & train_pairs
    )
    assert all(
        user_scores == sorted(user_scores, reverse=True)
        for user_scores in scores.values()
    )
    assert len(recommendations & holdout_pairs) >= 1.25 * len(baseline & holdout_pairs)


def test_recommends_all_unseen_products_in_small_catalog(spark):
    pairs = [("all", "a"), ("all", "b"), ("all", ""), ("", "a")]
    recommendations = recommend(
        frame(
            spark,
            "silver_events",
            [event(user_id=user, product_id=item) for user, item in pairs],
        )
    )
    assert collect_sorted_tuples(recommendations, "user_id", "product_id") == [
        ("", ""),
        ("", "b"),
    ]


def test_segments_have_low_inertia_and_match_stored_model(
    spark, warehouse, sample_dir, events
):
    segmented = user_segments(spark, sample_dir, warehouse.root)
    users = segmented.toArrow().to_pandas()
    counts = {
        f"{event_type}_count": events.event_type == event_type
        for event_type in ("view", "cart", "purchase")
    }
    expected = pd.DataFrame(counts).groupby(events.user_id).sum()
    expected["active_days"] = events.event_timestamp.dt.date.groupby(
        events.user_id
    ).nunique()
    assert (
        users.set_index("user_id")[list(BEHAVIOR_FEATURES)].to_dict()
        == expected.to_dict()
    )
    log_features = np.log1p(users[list(BEHAVIOR_FEATURES)].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centers = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert ((points - centers[users.segment]) ** 2).sum() <= 0.3 * (points**2).sum()
    reassigned = assign_segments(
        segmented.drop("segment"), warehouse.table("models", "user_segments")
    )
    assert collect_sorted_tuples(reassigned) == collect_sorted_tuples(segmented)


def test_users_with_identical_features_share_a_segment(spark, tmp_path):
    data_dir = write_data(
        tmp_path, silver_events=[event(None, user_id=user) for user in ("a", "b", "")]
    )
    assert (
        collect_sorted_tuples(user_segments(spark, data_dir), "segment") == [(0,)] * 3
    )


def test_forecast_rmse_is_within_tolerance_of_four_week_mean_baseline(
    spark, sample_dir, events
):
    forecast = product_demand_forecast(spark, sample_dir).toArrow().to_pandas()
    is_recent = events.event_timestamp.between(
        utc(2024, 12, 9), utc(2025, 1, 6), inclusive="left"
    )
    mean_daily_units = (
        events[is_recent & (events.event_type == "purchase")]
        .groupby("product_id")
        .quantity.sum()
        / 28
    )

    def compute_rmse(predicted: pd.Series) -> float:
        return ((predicted - forecast.actual_units) ** 2).mean() ** 0.5

    assert len(forecast) >= 2000 and (forecast.forecast_units >= 0).all()
    assert compute_rmse(forecast.forecast_units) <= 1.05 * compute_rmse(
        forecast.product_id.map(mean_daily_units).fillna(0)
    )
    assert forecast.forecast_units.sum() == pytest.approx(
        forecast.actual_units.sum(), rel=0.25
    )


def test_forecast_extrapolates_constant_sales_and_ignores_holdout(spark, tmp_path):
    sales = [
        event("purchase", time_at(days=day), quantity=3 if day < 0 else 50)
        for day in range(-30, 7)
    ]
    forecast = product_demand_forecast(
        spark, write_data(tmp_path, silver_events=sales), start=date(2025, 1, 1)
    )
    assert (
        collect_sorted_tuples(forecast, "actual_units", "forecast_units")
        == [(50, pytest.approx(3))] * 7
    )
