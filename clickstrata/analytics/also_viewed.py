"""Exact top-k product neighbors by Jaccard similarity of the sessions that viewed them.

A crawler session can contain the whole catalog, so generating all product pairs per session is infeasible.
Long sessions use dominance pruning instead, which never drops a true neighbor:

* Sort the long sessions by size, descending. Within a session, two products are equivalent if they occur
  in exactly the same subset of the sessions up to and including this one.
* In each equivalence class, the k + 1 products with the smallest audiences (session counts) are the leaders.
* Consider the last session that a and b share. If b is not a leader there, then k leaders other than a share at
  least as many sessions with a and have no larger audience, so b is not among a's top k neighbors.

Products are therefore paired only with leaders. The largest session yields k + 1 pairs per product, the next
at most twice as many, and so on.

Many unrelated long sessions make the equivalence classes small, which weakens the pruning. To handle this, short
sessions are paired first, at a cost of at most SHORT_SESSION_THRESHOLD pairs per visit. This gives each product a lower
bound (`floor`): its k-th best similarity so far. For two products that share only long sessions, the overlap is at most
the smaller of their cumulative session counts at the last shared one. If the similarity at that upper bound is below
the floor, the pair is skipped. Shared long sessions of the remaining pairs are counted 64 at a time using bitmasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from clickstrata.columns import SESSION_KEY
from clickstrata.functions.events import in_session, is_event_type
from clickstrata.operators.groups import top_n_per_group
from clickstrata.operators.running import sum_before, with_running_aggregates
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize

SHORT_SESSION_THRESHOLD = 32

# Long sessions are split into blocks of about this many products to spread pair generation across tasks.
BLOCK_SIZE = 256

_VISIT_KEY = (*SESSION_KEY, "product_id")
_PAIR_KEY = ["product_id", "other_product_id"]


def nearest_products(
    silver: DataFrame,
    num_neighbors: int = 5,
    short_session: int = SHORT_SESSION_THRESHOLD,
) -> DataFrame:
    """Return each product's most similar products, breaking ties by most shared sessions, then lowest ID."""
    visits = materialize(
        silver.filter(in_session() & is_event_type("view"))
        .select(*_VISIT_KEY)
        .distinct()
    )
    audiences = visits.groupBy("product_id").agg(count("*").alias("audience"))
    session_sizes = visits.groupBy(*SESSION_KEY).agg(count("*").alias("size"))
    long_sessions = materialize(
        _rank_sessions_by_size(session_sizes.filter(col("size") > short_session))
    )
    long_visits = materialize(
        _with_leader_flags(visits, long_sessions, audiences, num_neighbors + 1)
    )
    masks = materialize(_build_session_bitmasks(long_visits))

    def select_top_neighbors(scored_pairs: DataFrame) -> DataFrame:
        order_by = [desc("similarity"), desc("shared_sessions"), "other_product_id"]
        return top_n_per_group(
            scored_pairs, ["product_id"], order_by, num_neighbors, "neighbor_rank"
        )

    short_pairs = _pairs_in_short_sessions(
        lookup_join(visits, long_sessions, SESSION_KEY, "left_anti")
    )
    pair_counts = (
        short_pairs.filter(col("product_id") != col("other_product_id"))
        .groupBy(*_PAIR_KEY)
        .count()
    )
    initial_top_k = materialize(
        select_top_neighbors(_score_pairs(materialize(pair_counts), masks, audiences))
    )
    floors = initial_top_k.filter(col("neighbor_rank") == num_neighbors).select(
        "product_id", col("similarity").alias("floor")
    )
    new_pairs = (
        long_session_pairs(long_visits, floors)
        .distinct()
        .join(initial_top_k, _PAIR_KEY, "left_anti")
    )
    candidates = _score_pairs(
        materialize(new_pairs.withColumn("count", lit(0).cast("bigint"))),
        masks,
        audiences,
    )
    ranked = select_top_neighbors(
        initial_top_k.drop("neighbor_rank").unionByName(candidates)
    )
    return ranked.select(
        "product_id",
        "neighbor_rank",
        "other_product_id",
        "shared_sessions",
        "similarity",
    )


def _rank_sessions_by_size(sessions: DataFrame) -> DataFrame:
    """Assign each session a zero-based `number` in descending order of size."""
    with_sort_key = materialize(sessions.withColumn("negated_size", -col("size")))
    ranked = with_running_aggregates(
        with_sort_key, [], ["negated_size", *SESSION_KEY], larger=sum_before(lit(1))
    )
    return ranked.select(*SESSION_KEY, "size", zeroifnull("larger").alias("number"))


def _with_leader_flags(
    visits: DataFrame, long_sessions: DataFrame, audiences: DataFrame, num_leaders: int
) -> DataFrame:
    """Return long-session visits with the product's running count (`sessions_so_far`) and leader flag (`leads`)."""
    long_visits = lookup_join(visits, long_sessions, SESSION_KEY).drop(*SESSION_KEY)
    long_visits = lookup_join(
        long_visits, audiences, ["product_id"], sample_from=visits
    )
    # Fingerprint each session set with two sums of 64-bit hashes to avoid collecting a product's sessions.
    fingerprint = {
        f"earlier_sessions_{seed}": sum_before(
            xxhash64(lit(seed), "number").cast("decimal(28,0)")
        )
        for seed in range(2)
    }
    hashed = with_running_aggregates(
        long_visits,
        ["product_id"],
        ["number"],
        visits,
        earlier=sum_before(lit(1)),
        **fingerprint,
    )
    hashed = materialize(
        hashed.withColumn("sessions_so_far", zeroifnull("earlier") + 1)
    )
    ranked = with_running_aggregates(
        hashed,
        ["number", *fingerprint],
        ["audience", "product_id"],
        ahead=sum_before(lit(1)),
    )
    is_leader = zeroifnull("ahead") < num_leaders
    return ranked.select(
        "number",
        "size",
        "product_id",
        "audience",
        "sessions_so_far",
        is_leader.alias("leads"),
    )


def _build_session_bitmasks(long_visits: DataFrame) -> DataFrame:
    """Build a session membership bitmask (`mask`) per product and `word` of 64 long sessions."""
    by_word = long_visits.groupBy("product_id", expr("number DIV 64").alias("word"))
    return by_word.agg(expr("bit_or(shiftleft(1L, int(number % 64)))").alias("mask"))


def _pairs_in_short_sessions(short_visits: DataFrame) -> DataFrame:
    sessions = short_visits.groupBy(*SESSION_KEY).agg(
        collect_list("product_id").alias("products")
    )
    exploded = sessions.select(explode("products").alias("product_id"), "products")
    return exploded.select("product_id", explode("products").alias("other_product_id"))


def long_session_pairs(long_visits: DataFrame, floors: DataFrame) -> DataFrame:
    """Pair each product with the leaders of its long sessions whose similarity could reach its `floor`."""
    num_blocks = ceil(col("size") / BLOCK_SIZE)
    min_similarity = zeroifnull("floor")
    with_floors = lookup_join(long_visits, floors, ["product_id"], "left")
    eligible_visits = with_floors.filter(
        col("sessions_so_far") / col("audience") >= min_similarity
    )
    salted_visits = eligible_visits.withColumn(
        "block", pmod(xxhash64("product_id"), num_blocks)
    )
    leaders = long_visits.filter("leads").select(
        "number",
        *[
            col(name).alias(f"other_{name}")
            for name in ("product_id", "audience", "sessions_so_far")
        ],
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
    )
    can_reach_floor = (
        _jaccard_similarity(least("sessions_so_far", "other_sessions_so_far"))
        >= min_similarity
    )
    pairs = salted_visits.join(leaders, ["number", "block"]).filter(
        col("product_id") != col("other_product_id")
    )
    return pairs.filter(can_reach_floor).select(*_PAIR_KEY)


def _jaccard_similarity(shared_count: Column) -> Column:
    return shared_count / (col("audience") + col("other_audience") - shared_count)


def _score_pairs(pairs: DataFrame, masks: DataFrame, audiences: DataFrame) -> DataFrame:
    """Compute each pair's `shared_sessions` (short-session `count` plus shared long sessions) and `similarity`."""
    with_mask = lookup_join(pairs, masks, ["product_id"], "left")
    other_masks = masks.toDF("other_product_id", "word", "other_mask")
    with_both_masks = lookup_join(
        with_mask, other_masks, ["other_product_id", "word"], "left"
    )
    long_session_count = zeroifnull(
        F.sum(bit_count(col("mask").bitwiseAND(col("other_mask"))))
    )
    overlaps = with_both_masks.groupBy(*_PAIR_KEY).agg(
        (F.max("count") + long_session_count).alias("shared_sessions")
    )
    enriched = lookup_join(overlaps, audiences, ["product_id"], sample_from=pairs)
    other_audiences = audiences.toDF("other_product_id", "other_audience")
    enriched = lookup_join(
        enriched, other_audiences, ["other_product_id"], sample_from=pairs
    )
    return enriched.select(
        *_PAIR_KEY,
        "shared_sessions",
        _jaccard_similarity(col("shared_sessions")).alias("similarity"),
    )


def product_also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top five co-viewed products by Jaccard similarity of their sessions."""
    return nearest_products(read_table(spark, data_dir, "silver_events"))
