"""Routine query performance check for the two bronze reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstrata.bronze.reports import product_purchase_report, user_spend_report
from clickstrata.catalog.scans import measure_queries


def query_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both bronze reports in full and return their metrics: duration, bytes, files read and pruned, and spill.

    A low pruned file count for the product report means that bronze needs reclustering.
    """
    reports = product_purchase_report, user_spend_report
    return measure_queries(
        spark, {report.__name__: report(spark, data_dir) for report in reports}
    )
