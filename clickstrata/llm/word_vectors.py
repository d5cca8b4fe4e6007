"""Train word vectors with random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Every word has a fixed sparse index vector with a few random +1 and -1 entries. Its word vector is the sum of its
neighbors' index vectors over all its occurrences in the corpus. Each task computes partial sums, and a single
aggregation merges them. Words are hashed into a fixed number of buckets, which bounds the table size for any corpus;
words in the same bucket share a vector. Runs of symbols count as words, and case is preserved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstrata.llm.batches import Columns, map_chunks, utf8_or_empty
from clickstrata.llm.layers import FLOAT
from clickstrata.llm.words import ALPHANUMERIC_AND_SYMBOL_RUNS, Words, to_buckets

BUCKETS = 2**16
DIMENSIONS = 32
NEIGHBORS_PER_SIDE = 2
INDEX_SIGNS = (1, -1, 1, -1)

_COORDINATES = [f"x{dimension}" for dimension in range(DIMENSIONS)]


def split_tokens(texts: Sequence[bytes]) -> Words:
    """Tokenize texts into the case-sensitive words and symbol runs used for word vectors."""
    return Words(texts, ALPHANUMERIC_AND_SYMBOL_RUNS, keep_case=True)


def _context_sums(bucket_count: int, parts: Iterator[Columns]) -> Iterator[Columns]:
    """Yield the neighbor count and the sum of neighbor index vectors for each bucket used in a partition."""
    sums = np.zeros(bucket_count * DIMENSIONS, np.int64)
    neighbor_counts = np.zeros(bucket_count, np.int64)
    for (texts,) in parts:
        words = split_tokens(texts)
        hashes, text_indices = words.hashes(), words.owners
        buckets = to_buckets(hashes, bucket_count)
        # Each nonzero entry of the index vector takes its dimension from one byte of the hash.
        nonzero_dims = [
            (hashes >> 8 * byte_index).astype(np.uint8) % DIMENSIONS
            for byte_index in range(len(INDEX_SIGNS))
        ]
        for distance in range(1, NEIGHBORS_PER_SIDE + 1):
            left = np.flatnonzero(text_indices[:-distance] == text_indices[distance:])
            for target, neighbor in ((left, left + distance), (left + distance, left)):
                neighbor_counts += np.bincount(buckets[target], minlength=bucket_count)
                row_offsets = buckets[target] * DIMENSIONS
                for dims, sign in zip(nonzero_dims, INDEX_SIGNS):
                    np.add.at(sums, row_offsets + dims[neighbor], sign)
    used_buckets = np.flatnonzero(neighbor_counts)
    yield used_buckets, neighbor_counts[used_buckets], *sums.reshape(
        bucket_count, DIMENSIONS
    )[used_buckets].T


def train_word_vectors(docs: DataFrame, bucket_count: int = BUCKETS) -> np.ndarray:
    """Return one L2-normalized vector per bucket, trained on the full `text` of every document.

    Each vector is the bucket's mean context vector, centered on the corpus mean. Buckets whose words never have a
    neighbor get the zero vector.
    """
    schema = ", ".join(
        f"{name} long" for name in ("bucket", "neighbors", *_COORDINATES)
    )
    partial_sums = map_chunks(
        docs.select(utf8_or_empty().alias("text")),
        partial(_context_sums, bucket_count),
        schema,
    )
    totals = (
        partial_sums.groupBy("bucket")
        .agg(*map(F.sum, ["neighbors", *_COORDINATES]))
        .toArrow()
    )
    buckets, neighbor_counts, *coordinates = (
        column.to_numpy() for column in totals.columns
    )
    sums = np.column_stack(coordinates)
    vectors = np.zeros((bucket_count, DIMENSIONS), FLOAT)
    centered = sums / neighbor_counts[:, None] - sums.sum(axis=0) / max(
        neighbor_counts.sum(), 1
    )
    vectors[buckets] = centered / np.maximum(
        np.linalg.norm(centered, axis=1, keepdims=True), 1e-12
    )
    return vectors
