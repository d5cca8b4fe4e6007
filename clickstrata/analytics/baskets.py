"""Market basket analysis of products that are frequently bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, size, sort_array, when

from clickstrata.columns import SESSION_KEY
from clickstrata.functions.events import in_session, is_event_type
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize


def frequent_sets(silver: DataFrame, support_denominator: int = 2000) -> DataFrame:
    """Return all itemsets with support of at least 1 / `support_denominator` that occur in two or more baskets.

    Infrequent products cannot be part of a frequent itemset, so they are removed before baskets are collected.
    This bounds basket size by the number of frequent products, even for a long-running kiosk session.
    """
    items = materialize(
        silver.filter(in_session() & is_event_type("purchase"))
        .select(*SESSION_KEY, "product_id")
        .distinct()
    )
    num_baskets = items.select(*SESSION_KEY).distinct().count()
    min_count = max(2, -(-num_baskets // support_denominator))

    frequent_items = (
        items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    frequent_product = when(col("count").isNotNull(), col("product_id"))
    by_session = lookup_join(items, frequent_items, ["product_id"], "left").groupBy(
        *SESSION_KEY
    )
    baskets = by_session.agg(collect_list(frequent_product).alias("items"))

    # FP-growth converts minSupport to a count by rounding up. Subtract 0.5 so it rounds to exactly min_count.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(num_baskets, min_count))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        sort_array("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / max(num_baskets, 1)).alias("support"),
    )


def frequent_purchase_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products purchased in the same session."""
    return frequent_sets(read_table(spark, data_dir, "silver_events"))
