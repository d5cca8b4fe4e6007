"""Tests for the toxicity and quality classifiers on held-out data. All toxic and low-quality texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickstrata.llm import word_vectors
from clickstrata.llm.layers import sigmoid
from clickstrata.llm.quality import (
    drop_low_quality,
    fit_temperature,
    pool_vectors,
    score_quality,
)
from clickstrata.llm.samples import LabelledSample, SampleBounds, sample_labelled
from clickstrata.llm.toxicity import (
    STRIDE_WORDS,
    WINDOW_WORDS,
    ToxicityModel,
    score_toxicity,
)
from clickstrata.llm.words import to_buckets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["grumwit", "snarkle", "blighter", "wazzock"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id="int64", label="int32")


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 200).split()
    for insult in rng.choices(INSULTS, k=rng.randint(1, 3)):
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def junk(seed: int) -> str:
    text = generate_text(seed, 20 + seed % 200)
    return [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        f"{text[:3]} " * (20 + seed % 200),
    ][seed % 3]


@pytest.fixture(scope="module")
def toxicity_model() -> ToxicityModel:
    labels = np.arange(600) % 3 == 0
    texts = [
        insulting(seed) if is_toxic else generate_text(seed, 20 + seed % 200)
        for seed, is_toxic in enumerate(labels)
    ]
    return ToxicityModel(
        LabelledSample([text.encode() for text in texts], labels.astype(int), 0.0)
    )


def test_separates_held_out_toxic_and_clean_texts(toxicity_model):
    assert (
        toxicity_model.scores(
            [insulting(seed).encode() for seed in range(1000, 1200)]
        ).min()
        > 0.5
    )
    assert (
        toxicity_model.scores(
            [generate_text(seed, seed % 300).encode() for seed in range(1000, 1200)]
        ).max()
        < 0.3
    )


def test_detects_insult_at_any_position_in_long_text(toxicity_model):
    words = generate_text(1, 20_000).split()
    positions = [
        0,
        STRIDE_WORDS - 1,
        WINDOW_WORDS - 1,
        WINDOW_WORDS,
        12_345,
        len(words),
    ]
    texts = [
        " ".join([*words[:position], "grumwit snarkle", *words[position:]]).encode()
        for position in positions
    ]
    *toxic_scores, clean_score = toxicity_model.scores(
        [*texts, " ".join(words).encode()]
    )
    assert min(toxic_scores) > 0.5 and clean_score < 0.3


def test_character_features_detect_unseen_spellings(toxicity_model):
    toxic_text, clean_text = (
        f"{generate_text(1, 40)} {words}".encode()
        for words in ("GRUMWITS, snarkled wazzocks", "quilted jumpers")
    )
    assert (
        toxicity_model.scores([toxic_text])[0]
        > 0.5
        > 0.3
        > toxicity_model.scores([clean_text])[0]
    )


def test_score_is_independent_of_other_texts_in_batch(toxicity_model):
    texts = [
        insulting(1).encode(),
        b"",
        b"?!",
        generate_text(2, 5).encode(),
        generate_text(3, 500).encode(),
    ]
    unbatched_scores = [toxicity_model.scores([text])[0] for text in texts]
    assert toxicity_model.scores(texts) == pytest.approx(unbatched_scores, abs=1e-6)


@pytest.mark.parametrize(
    ("score", "spoil", "bad_label"),
    [(score_toxicity, insulting, 1), (score_quality, junk, 0)],
)
def test_scores_unlabelled_documents_accurately_and_handles_edge_cases(
    spark, score, spoil, bad_label
):
    true_labels = {
        seed: bad_label if seed % 4 == 0 else 1 - bad_label for seed in range(1200)
    }
    rows = [
        (seed, spoil(seed) if seed % 4 == 0 else generate_text(seed, 20 + seed % 200))
        for seed in true_labels
    ]
    train_labels = [
        *list(true_labels.items())[:900],
        (1, true_labels[1]),
        (None, 1),
        (2, None),
        (3, 7),
        (9001, 1),
        (5000, 1),
    ]
    scored_rows = score(
        with_conflicting_columns(make_corpus_df(spark, [*rows, *EDGE_CASE_ROWS])),
        make_labels_df(spark, train_labels),
    ).collect()

    assert len(scored_rows) == len(rows) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(row.score == 0 for row in scored_rows if not (row.text or "").strip())
    held_out = [row for row in scored_rows if row.doc_id in range(900, 1200)]
    assert (
        np.mean([(row.score >= 0.3) == true_labels[row.doc_id] for row in held_out])
        >= 0.99
    )


@pytest.mark.parametrize(
    ("score", "without_labels"), [(score_toxicity, 0), (score_quality, 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, score, without_labels):
    docs_df = make_corpus_df(spark, [(1, "one"), (2, "two")])
    for labels, expected in (
        ([], without_labels),
        ([(1, 1 - without_labels)], 1 - without_labels),
    ):
        assert [
            row.score for row in score(docs_df, make_labels_df(spark, labels)).collect()
        ] == [expected] * 2


def test_drop_low_quality_preserves_input_columns(spark):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [(1, generate_text(1, 50)), (2, junk(2))])
    )
    filtered_df = drop_low_quality(
        docs_df, make_labels_df(spark, [(1, 1), (2, 0)]), 0.3
    )
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = make_corpus_df(
        spark,
        [(seed, generate_text(seed, 20)) for seed in range(3000)]
        + [(3000, "long " * 9000)],
    )
    labels_df = make_labels_df(
        spark, [(seed, int(seed % 10 == 0)) for seed in range(3001)]
    )
    row_limited = sample_labelled(docs_df, labels_df, SampleBounds(rows=200))
    assert 150 < len(row_limited.texts) <= 200 and 0.4 < row_limited.labels.mean() < 0.6
    assert sigmoid(row_limited.prior_shift) == pytest.approx(0.1, abs=0.04)
    byte_limited = [
        sample_labelled(df, labels_df, SampleBounds(200, 4000)).texts
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert (
        byte_limited[0] == byte_limited[1]
        and 3800 < sum(map(len, byte_limited[0])) <= 4000
    )


def test_word_vectors_sum_neighbor_index_vectors(spark):
    texts = [generate_text(seed, seed % 30) for seed in range(100)]
    sums = np.zeros((word_vectors.BUCKETS, word_vectors.DIMENSIONS))
    neighbor_counts = np.zeros((word_vectors.BUCKETS, 1))
    for text in texts:
        hashes = word_vectors.split_tokens([text.encode()]).hashes()
        for position, bucket in enumerate(to_buckets(hashes, word_vectors.BUCKETS)):
            for neighbor in [
                *hashes[max(position - 2, 0) : position],
                *hashes[position + 1 : position + 3],
            ]:
                neighbor_counts[bucket] += 1
                for byte, sign in zip(
                    int(neighbor).to_bytes(8, "little"), word_vectors.INDEX_SIGNS
                ):
                    sums[bucket, byte % word_vectors.DIMENSIONS] += sign
    has_neighbors = neighbor_counts[:, 0] > 0
    expected = (
        sums[has_neighbors] / neighbor_counts[has_neighbors]
        - sums.sum(axis=0) / neighbor_counts.sum()
    )
    vectors = word_vectors.train_word_vectors(
        make_corpus_df(spark, [*enumerate(texts), (None, None)])
    )
    assert vectors[has_neighbors] == pytest.approx(
        expected / np.linalg.norm(expected, axis=1, keepdims=True), abs=1e-6
    )
    assert not vectors[~has_neighbors].any()


def test_more_buckets_reduce_hash_collisions(spark):
    docs_df = make_corpus_df(spark, [(1, " ".join(f"w{index}" for index in range(40)))])
    small_table, large_table = (
        word_vectors.train_word_vectors(docs_df, bucket_count)
        for bucket_count in (4, 2**17)
    )
    assert [
        (len(vectors), vectors.any(axis=1).sum())
        for vectors in (small_table, large_table)
    ] == [(4, 4), (2**17, 40)]


def test_pooling_covers_every_word_in_long_text():
    vectors = np.random.default_rng(1).random((64, word_vectors.DIMENSIONS), np.float32)
    text = generate_text(1, 40_000).encode()
    embeddings = vectors[
        to_buckets(word_vectors.split_tokens([text]).hashes(), 64)
    ].astype(float)
    adjacent_similarity = (embeddings[1:] * embeddings[:-1]).sum() / len(embeddings)
    expected = [
        *embeddings.mean(axis=0),
        *embeddings.std(axis=0),
        np.linalg.norm(embeddings.mean(axis=0)),
        adjacent_similarity,
        np.log1p(len(embeddings)),
    ]
    assert pool_vectors(vectors, [b"", text, b"other"])[:, 1] == pytest.approx(
        expected, rel=1e-3
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
