"""Tests that sequence packing is lossless and respects the token, segment and loss-token limits."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from clickstrata.llm import tokens
from clickstrata.llm.chat import render_per_participant
from clickstrata.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    pack_sequences,
    pack,
    pack_training_rows,
)
from clickstrata.llm.tokens import ID_TYPE, TextEncoder, tokenizer_file
from clickstrata.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

END_ID = 1
FRAGMENTS = [
    *"aZéÉßÿ×'.,!?$#1 \t\n ̸́̌İΣ世\0\x1c",
    "J",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(tokenizer_file(request.param)), Tokenizer.from_file(
        tokenizer_file(request.param)
    )


def example(doc_id: object, length: int, loss_tokens: int) -> Piece:
    return Piece(
        doc_id, length, 0, np.arange(length), np.arange(length) >= length - loss_tokens
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, ID_TYPE).tolist()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 8)
    path = tokenizer_file("word_bpe_49k.json")
    text = generate_text(1, 300).title()
    assert (
        TextEncoder(path).encode([text])[0].tolist()
        == Tokenizer.from_file(path).encode(text).ids
    )


def test_dot_product_heuristic_pairs_complementary_examples():
    examples = [
        example("answer", 5, 5),
        example("answer", 5, 5),
        example("prompt", 5, 1),
        example("prompt", 5, 1),
    ]
    sequences = pack_sequences(
        examples, SequenceLimits(tokens=10, segments=4, loss_tokens=6)
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        ["answer", "prompt"]
    ] * 2


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 16, 256),
        SequenceLimits(256, 3, 256),
        SequenceLimits(256, 16, 64),
    ],
)
def test_packs_within_limits_at_high_utilization_without_splitting(limits):
    rng = random.Random(1)
    examples = [
        example(index, size := rng.randint(1, 64), rng.randint(0, size))
        for index in range(3000)
    ]
    sequences = list(pack_sequences(examples, limits, pool_pieces=500))

    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    loads = np.array(
        [np.sum([piece.needs for piece in sequence], axis=0) for sequence in sequences]
    )
    assert (loads <= capacity).all() and (loads.mean(axis=0) / capacity).max() > 0.95
    assert sorted(piece.doc_id for sequence in sequences for piece in sequence) == list(
        range(3000)
    )


def test_splits_oversized_example_at_limits():
    pieces = [
        piece
        for sequence in pack_sequences([example(0, 25, 9)], SequenceLimits(10, 1, 4))
        for piece in sequence
    ]
    assert sorted((piece.start, len(piece.ids)) for piece in pieces) == [
        (0, 10),
        (10, 10),
        (20, 4),
        (24, 1),
    ]


def test_rejects_zero_limit():
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)


def test_packing_round_trips_token_ids_including_edge_cases(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [
        *[(index, generate_text(index, index * 7 % 400)) for index in range(200)],
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        path,
        END_ID,
        SequenceLimits(512, 32, 512),
        max_padding=4,
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(path)

    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, END_ID]) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    piece_tokens = (
        (piece, enumerate(unpack_token_ids(piece.ids), piece.start)) for piece in pieces
    )
    assert (
        Counter(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for piece, indexed_tokens in piece_tokens
            for indexed_token in indexed_tokens
        )
        == expected
    )

    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate([piece.length for piece in sequence], initial=0)
        assert offsets == [piece.offset for piece in sequence] and end <= 512
    assert (
        sum(
            sequence[-1].offset + sequence[-1].length < 508
            for sequence in sequences.values()
        )
        <= 3
    )


def test_loss_mask_covers_only_assistant_tokens_in_packed_conversation(spark):
    # This conversation is synthetic.
    turns = [
        (1, 0, "ann", "Which way?"),
        (1, 1, "bob", "North."),
        (1, 2, "ann", "Thanks"),
    ]
    examples_df = render_per_participant(
        table(spark, turns, conv_id="int64", turn="int64", role="string", text="string")
    )
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = pack(
        examples_df.withColumnRenamed("perspective", "doc_id"),
        path,
        50256,
        loss_spans="loss_spans",
    ).collect()

    def decode_loss_tokens(piece) -> str:
        return Tokenizer.from_file(path).decode(
            np.compress(list(piece.loss_mask), unpack_token_ids(piece.ids))
        )

    expected = {
        "ann": "Which way?<|im_end|>Thanks<|im_end|>",
        "bob": "North.<|im_end|>",
    }
    assert {piece.doc_id: decode_loss_tokens(piece) for piece in pieces} == expected


@pytest.mark.parametrize(("words", "padded_length"), [(3, 4), (4, 16), (15, 16)])
def test_pads_sequences_unless_length_is_power_of_two(spark, words, padded_length):
    pieces_df = pack(
        make_corpus_df(spark, [(1, "a " * words)]),
        tokenizer_file("word_bpe_49k.json"),
        END_ID,
        SequenceLimits(16),
    )
    (row,) = assemble_sequences(pieces_df, 16, pad_id=7).collect()
    padding = padded_length - words - 1
    assert unpack_token_ids(row.ids)[words:] == [END_ID] + [
        7
    ] * padding and row.segment_lengths == [words + 1]
    assert list(row.loss_mask) == [1] * (words + 1) + [0] * padding


def test_recomputing_sequences_does_not_drop_or_duplicate_tokens(spark):
    path = tokenizer_file("word_bpe_49k.json")
    words = [
        word.removesuffix("</w>")
        for word in Tokenizer.from_file(path).get_vocab()
        if word.endswith("</w>")
    ]
    texts = sorted(word for word in words if word.isascii() and word.isalpha())[:300]
    # Simulate a shuffle read, where row order can differ on each evaluation.
    unordered_df = make_corpus_df(spark, enumerate(texts)).sortWithinPartitions(
        expr("reflect('java.lang.Math', 'random')")
    )
    sequences_df = assemble_sequences(
        pack(unordered_df, path, END_ID, SequenceLimits(16)), 16, pad_id=END_ID
    )
    rows = [
        row
        for parity in (0, 1)
        for row in sequences_df.filter(col("sequence_id") % 2 == parity).collect()
    ]
    token_ids = [
        token for row in rows for token in unpack_token_ids(row.ids) if token != END_ID
    ]
    assert sorted(token_ids) == sorted(
        Tokenizer.from_file(path).encode(" ".join(texts)).ids
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *[(index, generate_text(index, index % 40)) for index in range(200)],
            *EDGE_CASE_ROWS,
        ],
    ],
)
def test_training_rows_match_assembled_sequences_without_shuffle(spark, rows):
    pack_args = (
        materialize(make_corpus_df(spark, rows)),
        tokenizer_file("word_bpe_49k.json"),
        END_ID,
        SequenceLimits(48, 3, 40),
    )
    training_df = pack_training_rows(*pack_args, pad_id=7)
    assembled_df = assemble_sequences(pack(*pack_args), 48, pad_id=7)
    assert "Exchange" not in get_physical_plan(training_df)
    assert training_df.dtypes == assembled_df.dtypes and sort_rows(
        training_df.collect()
    ) == sort_rows(assembled_df.collect())
