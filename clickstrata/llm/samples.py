"""Bounded, deterministic text sampling. The networks are trained only on these samples."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from clickstrata.llm.batches import utf8_or_empty
from clickstrata.sources.scratch import materialize

# Maximum fraction of a sample's byte limit that a single text may use.
_MAX_TEXT_FRACTION = 1 / 8


@dataclass(frozen=True)
class SampleBounds:
    """Maximum rows and bytes collected to the driver. Texts are never truncated."""

    rows: int = 4000
    bytes: int = 16 * 2**20


class LabelledSample(NamedTuple):
    """UTF-8 texts and their labels. Adding `prior_shift` to a logit corrects for class balancing."""

    texts: list[bytes]
    labels: np.ndarray
    prior_shift: float

    def sole_label(self, default: float) -> float | None:
        """Return the label of a single-class sample, None if both classes are present, or `default` if it is empty."""
        return (
            None
            if len(set(self.labels)) == 2
            else float(self.labels[0]) if self.texts else default
        )


def _is_sampled(
    sample_size: int, population_size: Column | int, *key_columns: str
) -> Column:
    return pmod(xxhash64(*key_columns), population_size) < sample_size


def _collect_sample(candidates: DataFrame, bounds: SampleBounds) -> dict[str, list]:
    """Deduplicate by `text`, keeping the maximum `label`, and collect rows in hash order up to `bounds`."""
    eligible = candidates.filter(
        length("text").between(1, bounds.bytes * _MAX_TEXT_FRACTION)
    )
    ranked = materialize(
        eligible.groupBy("text").agg(
            F.max("label").alias("label"), xxhash64("text").alias("rank")
        )
    )
    sizes = (
        ranked.select("rank", length("text"))
        .orderBy("rank")
        .limit(bounds.rows)
        .collect()
    )
    cumulative_bytes = accumulate(size for _, size in sizes)
    last_rank = max(
        (
            rank
            for (rank, _), total in zip(sizes, cumulative_bytes)
            if total <= bounds.bytes
        ),
        default=None,
    )
    return ranked.filter(col("rank") <= last_rank).toArrow().sort_by("rank").to_pydict()


def sample_texts(df: DataFrame, column: str, bounds: SampleBounds) -> list[str]:
    """Sample uniformly from the distinct, non-empty values of a text column."""
    texts = df.select(utf8_or_empty(column).alias("text"), lit(0).alias("label"))
    distinct_count = texts.agg(approx_count_distinct("text")).first()[0]
    sampled = texts.filter(_is_sampled(bounds.rows, max(distinct_count, 1), "text"))
    return [text.decode() for text in _collect_sample(sampled, bounds)["text"]]


def sample_labelled(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> LabelledSample:
    """Return a stratified sample of distinct, non-empty texts, targeting half of the row limit for each class.

    Labels are joined on `doc_id`. Values other than 0 or 1 and labels with no matching document are ignored.
    Conflicting labels resolve to 1.
    """
    valid = labels.select("doc_id", col("label").try_cast("int").alias("label")).filter(
        col("label").isin(0, 1)
    )
    deduplicated = valid.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = materialize(
        deduplicated.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = {0: 1, 1: 1} | dict(matched.groupBy("label").count().collect())
    class_size = when(col("label") == 1, class_counts[1]).otherwise(class_counts[0])
    sampled = (
        matched.filter(_is_sampled(bounds.rows // 2, class_size, "doc_id"))
        .orderBy(xxhash64("doc_id"))
        .limit(bounds.rows)
    )
    sample = _collect_sample(
        docs.select("doc_id", utf8_or_empty().alias("text")).join(
            broadcast(sampled), "doc_id"
        ),
        bounds,
    )
    sample_counts = [max(sample["label"].count(label), 1) for label in (0, 1)]
    prior_shift = math.log(class_counts[1] / class_counts[0]) - math.log(
        sample_counts[1] / sample_counts[0]
    )
    return LabelledSample(sample["text"], np.array(sample["label"], int), prior_shift)
