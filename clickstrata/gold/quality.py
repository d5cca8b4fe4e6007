"""Dry run of the gold data quality rules, reporting drops and warnings before the tables are overwritten."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickstrata.gold.tables import GOLD_DEFINITIONS, GoldDefinition
from clickstrata.operators.rules import rule_counts
from clickstrata.sources.datasets import read_table


def check_gold_rules(definition: GoldDefinition, silver: DataFrame) -> DataFrame:
    """Count the rows that pass and fail each rule of a gold table. Only metrics referenced by a rule are computed."""
    drop_rule_names = [rule.name for rule in definition.rules if rule.drops]
    return rule_counts(definition.metrics(silver), definition.rules).select(
        lit(definition.name).alias("table_name"),
        "rule_name",
        when(col("rule_name").isin(drop_rule_names), "drop")
        .otherwise("warn")
        .alias("on_failure"),
        "passed_rows",
        "failed_rows",
    )


def gold_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule of the two gold tables would pass, drop or warn about, without writing any tables."""
    silver = read_table(spark, data_dir, "silver_events")
    return reduce(
        DataFrame.union,
        [check_gold_rules(definition, silver) for definition in GOLD_DEFINITIONS],
    )
