"""Tests for word tokenization, hashing, chunking and span rewriting."""

from __future__ import annotations

import re

from hypothesis import given
from hypothesis import strategies as st

from clickstrata.llm.batches import chunk_slices
from clickstrata.llm.spans import rewrite
from clickstrata.llm.words import ALPHANUMERIC_AND_SYMBOL_RUNS, Words


@given(st.lists(st.text("aB1é!. \n\0", max_size=60), max_size=5))
def test_tokenization_matches_reference_regex(texts):
    words = Words([text.encode() for text in texts])
    actual = [
        words.phrase(start, end).decode().split()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall("[ab1é]+", text.replace("B", "b")) for text in texts]


def test_symbol_runs_can_be_separate_tokens():
    words = Words([b"BUY!! now | x"], ALPHANUMERIC_AND_SYMBOL_RUNS, keep_case=True)
    assert words.phrase(0, 5) == b"BUY !! now | x"


def test_word_hash_depends_on_every_byte_and_ignores_context():
    distinct_words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    ]
    hashes = (
        Words([b" ".join(distinct_words), b",".join(distinct_words)])
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(distinct_words) and (hashes[0] == hashes[1]).all()


def test_chunks_cover_all_items_and_split_after_oversized_item():
    assert chunk_slices([4, 4, 4, 30, 0, 1], limit=10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert chunk_slices([]) == []


def test_overlapping_edits_merge():
    assert (
        rewrite("0123456789", [(4, 7, "b"), (1, 5, "a"), (2, 3, "c"), (7, 8, "d")])
        == "0ad89"
    )
