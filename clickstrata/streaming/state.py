"""Streaming state stored in tables partitioned by day or by key bucket.

Spark's state store needs a watermark to evict state, and a watermark drops late rows. These jobs must not lose any
rows, so they persist their state in Parquet, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickstrata.operators.days import collect_distinct_days
from clickstrata.operators.rules import Rule
from clickstrata.sources.layout import Layout
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Commit, Table
from clickstrata.streaming.deliveries import MicroBatch

# A micro-batch rewrites whole buckets, so use more buckets for tables with many keys.
BUCKETS_SETTING = "spark.clickstrata.keyBuckets"
DEFAULT_BUCKETS = 32


class StateStore:
    """State saved by previous micro-batches for `target`, partitioned by the day of the `time` column.

    Retries are idempotent: if a failed attempt already stored this micro-batch's rows, they are neither written
    again nor returned as previous state.
    """

    def __init__(self, target: Table, state_name: str, time: str, batch: MicroBatch):
        self._table = target.companion(state_name, Layout(day_of=time))
        self._delivery = batch
        self._is_stored = not batch.is_new_to(self._table)
        self._earlier_version = self._table.version() - (1 if self._is_stored else 0)

    def recall(self, days: Sequence[str], like: DataFrame) -> DataFrame:
        """Read the previous state for `days`. For the first micro-batch it is empty, with the schema of `like`."""
        return (
            self._table.read(self._earlier_version, days)
            if self._earlier_version >= 0
            else like.limit(0)
        )

    def keep(self, df: DataFrame) -> None:
        """Append this micro-batch's rows to the state, unless they are already stored."""
        if not self._is_stored:
            self._table.append(df, notes=self._delivery.receipt)

    def kept(self) -> DataFrame:
        """Return the rows that `keep` stored for this micro-batch."""
        return self._table.read_appended(
            self._earlier_version, self._earlier_version + 1
        )


def get_affected_days(
    target: Table, events: DataFrame, before: int = 0, after: int = 0
) -> list[str]:
    """Return the event days padded by `before` and `after` days, or an empty list if `target` doesn't exist yet."""
    return (
        collect_distinct_days(events, "event_timestamp", before, after)
        if target.exists()
        else []
    )


def merge_into_days(
    target: Table,
    days: Sequence[str],
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: MicroBatch,
    rules: Sequence[Rule] = (),
) -> Commit:
    """Overwrite the `days` partitions of `target` with `merge_fn` applied to the union of their rows and `updates`."""
    if days:
        updates = updates.unionByName(target.read(days=days).select(*updates.columns))
    return target.replace_days(
        merge_fn(updates), days, rules=rules, notes=batch.receipt
    )


def merge_into_buckets(
    target: Table,
    layout: Layout,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: MicroBatch,
) -> Commit:
    """Merge `updates` into the buckets for its keys, like `merge_into_days`. `layout` applies only to a new table."""
    if not target.exists():
        return merge_into_days(target.with_layout(layout), (), updates, merge_fn, batch)
    updates, layout = materialize(updates), Layout(**target.commit().layout)
    buckets = [
        bucket
        for (bucket,) in updates.select(layout.partition(updates).cast("string"))
        .distinct()
        .collect()
    ]
    return merge_into_days(target, buckets, updates, merge_fn, batch)


def bucketed_layout(spark: SparkSession, key: str) -> Layout:
    """Return a bucketed layout for a table with one row per key, taking the bucket count from the session config."""
    return Layout(
        bucket_of=key,
        buckets=int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))),
    )
