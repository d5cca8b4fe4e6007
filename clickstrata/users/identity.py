"""Identity resolution for linked accounts, and detection of orphan events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    trim,
    when,
    zeroifnull,
)

from clickstrata.functions.events import purchase_revenue
from clickstrata.functions.money import sum_or_zero
from clickstrata.functions.text import ascii_lower
from clickstrata.operators.components import find_component_roots
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.datasets import read_table

CARD_DIGITS = 16


def extract_identity_keys(users: DataFrame) -> DataFrame:
    """Return one row per user and valid identity key: a normalized email or the digits of a complete card number."""
    email = ascii_lower(trim("email"))
    card = regexp_replace("credit_card_num", "[^0-9]", "")
    keys = array(
        when(col("email").contains("@"), email), when(length(card) == CARD_DIGITS, card)
    )
    return users.select("user_id", explode(keys).alias("key")).filter(
        col("key").isNotNull()
    )


def cluster_accounts(users: DataFrame) -> DataFrame:
    """Cluster users into connected components by shared keys, using the minimum `user_id` as the cluster id.

    Users who share a key are linked only to that key's minimum `user_id`, so n users yield n - 1 edges.
    """
    keys = extract_identity_keys(users)
    key_stats = keys.groupBy("key").agg(
        F.min("user_id").alias("least_user"), count("*").alias("users")
    )
    edges = lookup_join(keys, key_stats.filter(col("users") > 1), ["key"]).select(
        "user_id", "least_user"
    )
    roots = find_component_roots(edges).toDF("user_id", "cluster_id")

    clustered = users.join(roots, "user_id", "left").select(
        "user_id", coalesce("cluster_id", "user_id").alias("cluster_id")
    )
    non_root_counts = roots.groupBy("cluster_id").agg(count("*").alias("others"))
    with_counts = lookup_join(
        clustered, non_root_counts, ["cluster_id"], "left", sample_from=roots
    )
    return with_counts.select(
        "user_id", "cluster_id", (zeroifnull("others") + 1).alias("cluster_size")
    )


def find_orphan_user_ids(
    silver: DataFrame, users: DataFrame, users_reload: DataFrame
) -> DataFrame:
    """Summarize the activity of user ids missing from `users`, and flag those present in `users_reload`."""
    activity = silver.groupBy("user_id").agg(
        count("*").alias("event_count"),
        sum_or_zero(purchase_revenue()).alias("purchase_revenue"),
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
    )
    reload_ids = users_reload.select("user_id", lit(True).alias("in_reload"))
    return (
        activity.join(users, "user_id", "left_anti")
        .join(reload_ids, "user_id", "left")
        .fillna(False)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by a shared email or card."""
    return cluster_accounts(read_table(spark, data_dir, "dim_users"))


def orphan_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users in silver that are missing from the dimension, along with their purchase revenue."""
    return find_orphan_user_ids(
        *(
            read_table(spark, data_dir, name)
            for name in ("silver_events", "dim_users", "users_reload")
        )
    )
