"""Forecast daily demand as a per-product level multiplied by a weekly seasonality shared by all products.

Most products have too few sales to estimate their own seasonality. Both components are weighted sums, so fitting
all products takes two aggregations instead of one model per product.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from clickstrata.functions.events import event_date, is_event_type
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize
from clickstrata.sources.warehouse import Warehouse

HORIZON_DAYS = 7

# Half-life of the exponential decay applied to past sales when estimating the level.
HALF_LIFE_DAYS = 28


def daily_units(silver: DataFrame) -> DataFrame:
    """Sum the `units` sold per product and day, omitting days without sales."""
    return (
        silver.filter(is_event_type("purchase"))
        .groupBy("product_id", event_date())
        .agg(F.sum("quantity").alias("units"))
    )


def forecast_units(sales: DataFrame, start: date) -> DataFrame:
    """Forecast daily units for the week beginning at `start`, for every product sold before that date."""
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age_days = datediff(lit(start), "event_date")
    history = sales.filter(age_days > 0).withColumn(
        "weighted", greatest("units", lit(0)) * F.pow(decay, age_days)
    )

    # Weekdays are indexed relative to `start`. A weekday's exposure is the total decay weight of its past dates.
    history_days, *weekday_units = history.agg(
        zeroifnull(F.max(age_days)),
        *[
            zeroifnull(F.sum(when(pmod(-age_days, 7) == weekday, col("weighted"))))
            for weekday in range(7)
        ],
    ).first()
    exposure = [
        sum(decay**days for days in range(7 - weekday, history_days + 1, 7))
        for weekday in range(7)
    ]
    # Smooth each weekday with one average day, so that a short history doesn't produce extreme seasonal factors.
    daily_mean = sum(weekday_units) / sum(exposure) if sum(weekday_units) else 1.0
    seasonality = [
        (units + daily_mean) / (weight + 1)
        for units, weight in zip(weekday_units, exposure)
    ]
    expected_total = sum(
        factor * weight for factor, weight in zip(seasonality, exposure)
    )

    levels = history.groupBy("product_id").agg(
        (F.sum("weighted") / expected_total).alias("level")
    )
    daily_forecasts = [
        struct(
            lit(start + timedelta(offset)).alias("forecast_date"),
            (col("level") * seasonality[offset % 7]).alias("forecast_units"),
        )
        for offset in range(HORIZON_DAYS)
    ]
    return levels.select("product_id", inline(array(*daily_forecasts)))


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    start: date = date(2025, 1, 6),
) -> DataFrame:
    """Write each product's seven-day forecast from `start`, and return it joined with actual sales."""
    sales = materialize(daily_units(read_table(spark, data_dir, "silver_events")))
    forecast_table = Warehouse(spark, warehouse).table("gold", "demand_forecasts")
    forecast_table.replace(forecast_units(sales, start))
    join_keys = ["product_id", "forecast_date"]
    joined = forecast_table.read().join(
        sales.withColumnRenamed("event_date", "forecast_date"), join_keys, "left"
    )
    return joined.select(
        *join_keys, zeroifnull("units").alias("actual_units"), "forecast_units"
    )
