"""Tests for benchmark decontamination against a brute-force n-gram matching reference."""

from __future__ import annotations

import re

import numpy as np
import pytest

from clickstrata.llm.decontamination import (
    WindowIndex,
    cut_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from clickstrata.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

PASSAGE = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE),
    (9, PASSAGE),
    (2, "Same ROW"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
    (5, "bal"),
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text: str | None) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        ngram_size = min(len(item_words := tokenize_words(item_text)), 13)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if item_words
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.fixture
def benchmark_items(spark):
    return table(spark, BENCHMARK_ITEMS, item_id="int64", text="string")


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 4000], ids=["one shard", "three shards"]
)
def test_contamination_matches_brute_force_reference(
    spark, benchmark_items, max_broadcast_bytes
):
    excerpts = [
        ",\n".join(PASSAGE.split()[index % 9 : index % 31]).replace("k", "K")
        for index in range(90)
    ]
    rows = [
        *[
            (index, f"{generate_text(index + 2, index * 9)} {excerpt}")
            for index, excerpt in enumerate(excerpts)
        ],
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    result_df = find_contamination(
        docs_df, benchmark_items, max_broadcast_bytes=max_broadcast_bytes
    )
    results = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sort_rows(results) == sort_rows(
        (doc_id, *reference_contamination(text)) for doc_id, text in rows
    )


def test_index_rejects_hash_collisions_and_cross_document_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    matches = WindowIndex([b"b c"], ["item"]).occurrences(Words([b"a b", b"c b c"]))
    assert list(matches) == [(1, slice(3, 5), b"b c")]


def test_drops_documents_with_at_least_five_percent_contamination(
    spark, benchmark_items
):
    retained_rows = [(2, "bal" + " x" * 20), (3, None), (4, "")]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [(1, "bal" + " x" * 19), *retained_rows])
    )
    expected_df = with_conflicting_columns(make_corpus_df(spark, retained_rows))
    assert sort_rows(
        drop_contaminated(docs_df, benchmark_items).collect()
    ) == sort_rows(expected_df.collect())
    assert drop_contaminated(docs_df, benchmark_items.limit(0)).count() == 4


def test_removes_passages_at_code_point_offsets(spark, benchmark_items):
    docs_df = make_corpus_df(
        spark, [(1, f"\U0001f600 é ({PASSAGE}) ü, same row"), (2, None), (3, "clean")]
    )
    expected = [(1, "\U0001f600 é (\n) ü, \n"), (2, None), (3, "clean")]
    assert (
        sort_rows(cut_benchmark_passages(docs_df, benchmark_items).collect())
        == expected
    )
