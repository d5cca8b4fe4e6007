"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clickstrata.plans.sizes import will_broadcast

# Row count above which a key is considered hot and is distributed across multiple tasks.
HOT_ROWS_SETTING = "spark.clickstrata.hotKeyRows"
DEFAULT_HOT_ROWS = 500_000

# Only this many of the most frequent keys are treated as hot. Any other key has less than 1/4096 of the rows
# and takes the regular code path, which gives the same result.
MAX_HOT_KEYS = 4096

SALT = "_clickstrata_salt"
_SAMPLED_ROWS_PER_HOT_KEY = 50


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that have too many rows for one task. Falsy if there are none.

    `salts` is the number of tasks needed for the most frequent key, and `tasks` for all hot keys combined.
    """

    hashes: tuple[int, ...] = ()
    salts: int = 1
    tasks: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate for rows with a hot key."""
        return _key_hash(keys).isin(*self.hashes)

    def scatter(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign a hash-based salt to rows with a hot key, and salt 0 to all other rows.

        The hash covers the row contents, to distribute rows from the same file, and the input partition id, to
        distribute exact duplicates. Unlike a random salt, it is deterministic across task retries.
        """
        row_hash = xxhash64(spark_partition_id(), struct("*").cast("string"))
        return df.withColumn(
            SALT,
            when(self.holds(keys), pmod(row_hash, self.salts).cast("int")).otherwise(0),
        )

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate rows with a hot key for every salt value, so that each salted row matches them exactly once."""
        max_salt = when(self.holds(keys), self.salts - 1).otherwise(0)
        return df.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys are hot from a sample. The estimate affects performance only, never results."""
    conf = df.sparkSession.conf
    row_threshold = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    sample_threshold = min(_SAMPLED_ROWS_PER_HOT_KEY, row_threshold)
    sample = df.select(_key_hash(keys).alias("key_hash")).sample(
        sample_threshold / row_threshold, seed=0
    )
    counts = (
        sample.groupBy("key_hash")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= sample_threshold)
    )
    top_keys = counts.orderBy(desc("hits")).limit(MAX_HOT_KEYS).collect()
    if not top_keys:
        return HotKeys()

    def estimate_tasks(sampled_rows: int) -> int:
        num_tasks = max(
            math.ceil(sampled_rows / sample_threshold),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return min(num_tasks, int(conf.get("spark.sql.shuffle.partitions")))

    hashes, sample_counts = zip(*top_keys)
    return HotKeys(
        hashes, estimate_tasks(max(sample_counts)), estimate_tasks(sum(sample_counts))
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, which may be arbitrarily skewed, to a lookup table with few rows per join key.

    A lookup within the session's broadcast threshold is broadcast. A larger one is shuffled, with the hot
    keys salted. If `facts` is expensive to compute, pass a plain scan with the same keys as `sample_from`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup rows of hot keys.")
    if not will_broadcast(lookup) and (
        hot := find_hot_keys(sample_from or facts, keys)
    ):
        return (
            hot.scatter(facts, keys)
            .join(hot.replicate(lookup, keys), [*keys, SALT], how)
            .drop(SALT)
        )
    return facts.join(lookup, list(keys), how)


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides."""
    if not (hot := find_hot_keys(right, keys)):
        return lookup_join(left, right, keys)
    is_hot = hot.holds(keys)
    salted = hot.replicate(left.filter(is_hot), keys).join(
        hot.scatter(right.filter(is_hot), keys), [*keys, SALT]
    )
    return lookup_join(left.filter(~is_hot), right.filter(~is_hot), keys).unionByName(
        salted.drop(SALT)
    )
