"""Test SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from clickstrata.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


@given(st.text("aAÉ \t\n\v\x1c \u0085", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("distance", "tile"), [(3, 1024), (3, 5), (1, 16), (5, 16)])
def test_edges_yield_same_connected_components_as_brute_force(spark, distance, tile):
    rng = random.Random(distance + tile)
    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(20)]]
    for _ in range(700):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(32), range(32, 64)]),
            rng.randint(0, distance + 2),
        )
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)])
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        table(spark, zip(fingerprints), fingerprint="int64"), distance, tile
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_component_produces_few_edges(spark):
    edges = find_near_duplicate_edges(
        table(spark, zip(range(4096)), fingerprint="int64")
    ).collect()
    assert (
        set(reference_connected_components(range(4096), edges).values()) == {0}
        and len(edges) < 8 * 4096
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near_duplicates = [
        (100 * group + copy, f"{generate_text(group, 400)} tail{copy}")
        for group in range(5)
        for copy in range(6)
    ]
    return [
        *near_duplicates,
        *[(index, "A hot text") for index in range(1000, 1100)],
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text or "") for _, text in rows]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 3)
    )
    doc_roots = [
        (doc_id, roots[value])
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_id_by_root = {root: doc_id for doc_id, root in sorted(doc_roots, reverse=True)}
    assert len(min_id_by_root) < len(set(fingerprints)) - 5
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_labeled_with_min_doc_id_of_group(spark, rows, expected):
    actual = near_duplicate_groups(
        with_conflicting_columns(make_corpus_df(spark, rows))
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == sort_rows(expected)


def test_deduplication_keeps_one_unchanged_row_per_group(spark, rows, expected):
    representatives = {
        row for row, (doc_id, _, group) in zip(rows, expected) if doc_id == group
    }
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_corpus_df(spark, rows))
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        with_conflicting_columns(make_corpus_df(spark, representatives)).collect()
    )
