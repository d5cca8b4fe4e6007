"""Near-duplicate detection using SimHash fingerprints and a deletion-variant search.

Based on Charikar (2002) for the fingerprint and Zhang et al., "HmSearch" (2013) for the search. When two fingerprints
within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs in at most one bit. Those
segments are equal once that bit is replaced by a wildcard, so an equi-join on one-wildcard variants finds all
candidates.

Large duplicate groups cannot cause a join explosion. Fingerprints are deduplicated first, and variants are generated
from distinct segments, so each variant matches at most two segments. Fingerprints that share a segment are verified in
bounded-size tiles distributed across the cluster, and only enough edges to preserve connectivity are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from clickstrata.llm.batches import ship_package, utf8_or_empty, with_computed_columns
from clickstrata.operators.components import find_component_roots
from clickstrata.operators.groups import first_per_group
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_FINGERPRINTS = 1024

_BITS = 64
_SHINGLES_PER_STEP = 2**16
# Bit layout, from low to high: segment bits, segment index and, for variants, the wildcard position.
_NUMBER_SHIFT, _WILDCARD_SHIFT = 32, 40


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII whitespace, and only
    A to Z are lowercased. A text with too few words forms a single shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    digests = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while chunk := b"".join(islice(digests, _SHINGLES_PER_STEP)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def _segment_boundaries(max_distance: int) -> list[int]:
    segment_count = max(2, max_distance // 2 + 1)
    return [_BITS * index // segment_count for index in range(segment_count + 1)]


def _split_into_segments(value: Column, boundaries: list[int]) -> Column:
    return array(
        *[
            shiftrightunsigned(value, low).bitwiseAND(2 ** (high - low) - 1)
            + (index << _NUMBER_SHIFT)
            for index, (low, high) in enumerate(pairwise(boundaries))
        ]
    )


def _find_pairs_one_bit_apart(segments: DataFrame, width: int) -> DataFrame:
    """Return the pairs of distinct segments (`low`, `high`) that share a one-wildcard variant."""
    bit_masks = array(*[lit(1 << position).cast("long") for position in range(width)])
    exploded = segments.select(
        "segment", posexplode(bit_masks).alias("position", "bit")
    )
    variant = col("segment").bitwiseOR(col("bit")) + shiftleft(
        col("position").cast("long"), _WILDCARD_SHIFT
    )
    bit_is_zero = col("segment").bitwiseAND(col("bit")) == 0
    low_variants, high_variants = (
        exploded.filter(condition).select(variant.alias("variant"))
        for condition in (bit_is_zero, ~bit_is_zero)
    )
    high = col("variant").bitwiseAND(2**_WILDCARD_SHIFT - 1)
    wildcard_mask = bit_masks[shiftright("variant", _WILDCARD_SHIFT).cast("int")]
    # Force a sort-merge join: the optimizer assumes there are no more variants than segments and might broadcast them.
    matches = low_variants.join(high_variants.hint("merge"), "variant")
    return matches.select((high - wildcard_mask).alias("low"), high.alias("high"))


def _spanning_edges(endpoints: np.ndarray) -> list[np.ndarray]:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(endpoints, return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return [nodes[non_roots], nodes[parents[non_roots]]]


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_buffer, edge_count = [], 0
    for tile_pair in (pair for batch in batches for pair in zip(*batch.columns)):
        left, right = (tile.values.to_numpy() for tile in tile_pair)
        rows, columns = np.nonzero(
            np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
        )
        if len(rows):
            edge_buffer.append(np.stack([left[rows], right[columns]]))
            edge_count += len(rows)
        if edge_count >= TILE_FINGERPRINTS**2 // 4:
            yield pa.record_batch(
                _spanning_edges(np.hstack(edge_buffer)), ["one", "other"]
            )
            edge_buffer, edge_count = [], 0
    if edge_buffer:
        yield pa.record_batch(_spanning_edges(np.hstack(edge_buffer)), ["one", "other"])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_fingerprints: int = TILE_FINGERPRINTS,
) -> DataFrame:
    """Return edges (`one`, `other`) that span the connected components of near-duplicate `fingerprint` values."""
    ship_package(fingerprints.sparkSession)
    boundaries = _segment_boundaries(max_distance)
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    segment_members = distinct_fingerprints.withColumn(
        "segment", explode(_split_into_segments(col("fingerprint"), boundaries))
    )
    segment_counts = materialize(
        segment_members.groupBy("segment").agg(count("*").alias("size"))
    )
    exact_pairs = segment_counts.filter(col("size") > 1).select(
        col("segment").alias("low"), col("segment").alias("high")
    )
    segment_pairs = materialize(
        exact_pairs.unionByName(
            _find_pairs_one_bit_apart(segment_counts, int(np.diff(boundaries).max()))
        )
    )

    matched_segments = segment_counts.join(
        segment_pairs.select(explode(array("low", "high")).alias("segment")),
        "segment",
        "left_semi",
    )
    tile_id = pmod(
        xxhash64("fingerprint"), ceil(col("size") / tile_fingerprints)
    ).alias("tile")
    by_tile = lookup_join(segment_members, matched_segments, ["segment"]).groupBy(
        "segment", tile_id
    )
    tiles = materialize(
        by_tile.agg(collect_list("fingerprint").alias("members")).hint("rebalance")
    )
    with_low_tiles = segment_pairs.join(tiles.toDF("low", "low_tile", "left"), "low")
    tile_pairs = with_low_tiles.join(tiles.toDF("high", "high_tile", "right"), "high")
    candidates = tile_pairs.filter(
        (col("low") != col("high")) | (col("low_tile") <= col("high_tile"))
    )
    repartitioned = candidates.repartition("low", "low_tile", "high_tile").select(
        "left", "right"
    )
    return repartitioned.mapInArrow(
        partial(_verify_tiles, max_distance), "one long, other long"
    )


def _with_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint` and `root` (the smallest fingerprint in its group)."""
    fingerprinted = with_computed_columns(
        docs.select("doc_id", "text"),
        lambda texts: [[fingerprint(text, shingle_words) for text in texts]],
        "fingerprint long",
        utf8_or_empty(),
    )
    fingerprints = materialize(
        fingerprinted.select(
            "doc_id", xxhash64("text").alias("text_hash"), "fingerprint"
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    return lookup_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a
    null id are also matched, and a component with only null ids has a null `component_id`. Other columns are ignored.
    """
    with_roots = _with_groups(docs, shingle_words, max_distance)
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup_join(with_roots, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row from each group in `near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls last. Ties are broken by a content hash.
    """
    representatives = first_per_group(
        _with_groups(docs, shingle_words, max_distance),
        ["root"],
        ["doc_id", "text_hash"],
    )
    keyed_rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    ranked = keyed_rows.withColumn("rank", xxhash64(col("row").cast("string")))
    # A single aggregation deduplicates rows and matches them to the representatives, so texts are shuffled only once.
    combined = ranked.unionByName(
        representatives.select("doc_id", "text_hash", "root"), allowMissingColumns=True
    )
    selected_row = when(count("root") > 0, min_by("row", "rank")).alias("row")
    return (
        combined.groupBy("doc_id", "text_hash")
        .agg(selected_row)
        .filter(isnotnull("row"))
        .select("row.*")
    )
