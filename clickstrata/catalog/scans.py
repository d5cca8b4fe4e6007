"""Query execution and file pruning metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from clickstrata.catalog.inventory import pruned_percent
from clickstrata.catalog.views import is_data_file
from clickstrata.plans.measure import RunMetrics, measure
from clickstrata.sources.literals import create_literal_df

_RUN_METRICS_SCHEMA = ", ".join(
    f"{field.name} {'double' if field.type == 'float' else 'bigint'}"
    for field in fields(RunMetrics)
)


def measure_queries(spark: SparkSession, queries: Mapping[str, DataFrame]) -> DataFrame:
    """Run queries sequentially and return the `query_name`, `RunMetrics` fields and `pruned_pct` of each."""
    records = [
        {"query_name": name, **asdict(measure(query, is_data_file))}
        for name, query in queries.items()
    ]
    return create_literal_df(
        spark, records, f"query_name string, {_RUN_METRICS_SCHEMA}"
    ).select("*", pruned_percent())


def scan_report(spark: SparkSession, queries: Mapping[str, str]) -> DataFrame:
    """Run SQL queries, keyed by test name, against the session's tables and views and report their metrics."""
    return measure_queries(
        spark, {name: spark.sql(query) for name, query in queries.items()}
    ).selectExpr(
        "query_name AS test_name",
        "result_rows",
        "files_read + files_pruned AS files_total",
        "files_read",
        "files_pruned",
        "pruned_pct",
        "bytes_scanned",
        "seconds AS execution_time_sec",
        "memory_spill_bytes AS memory_spilled",
        "disk_spill_bytes AS disk_spilled",
    )
