"""Logistic regression models stored as weight tables, so scoring is a column expression that needs no ML runtime."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

from clickstrata.sources.literals import create_literal_df
from clickstrata.sources.tables import Commit, Table

INTERCEPT = "intercept"
REGULARIZATION = 0.001


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_table: Table
) -> Commit:
    """Fit a model for the boolean `label_col` and save its weights as a new version of `model_table`.

    Unless both classes are present, fall back to an intercept-only model that predicts the smoothed base rate.
    """
    total, positives = examples.agg(count("*"), count_if(label_col)).first()
    weights = {INTERCEPT: math.log((positives + 1) / (total - positives + 1))}
    if 0 < positives < total:
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(examples)
        training_data = assembled.select(
            "features", col(label_col).cast("double").alias("label")
        )
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training_data)
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, map(float, model.coefficients))),
        }
    records = [
        {"feature": feature, "weight": weight} for feature, weight in weights.items()
    ]
    metrics = {"examples": total, "positives": positives}
    return model_table.replace(
        create_literal_df(model_table.spark, records, "feature string, weight double"),
        figures=metrics,
    )


def predict_probability(model_table: Table) -> Column:
    """Return the saved model's predicted probability as an expression over the feature columns it was trained on."""
    weights = dict(model_table.read().collect())
    margin = lit(weights.pop(INTERCEPT)) + sum(
        col(feature) * weight for feature, weight in weights.items()
    )
    return 1 / (1 + exp(-margin))
