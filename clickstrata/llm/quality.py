"""Document quality scoring from pooled word vectors.

A two-layer network classifies the pooled vectors. Its logit is calibrated by temperature scaling on held-out labelled
texts, so that scores can be interpreted as probabilities (Guo et al., "On Calibration of Modern Neural
Networks", 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickstrata.llm.batches import (
    chunk_slices,
    unique_column_name,
    utf8_or_empty,
    with_computed_columns,
)
from clickstrata.llm.layers import FLOAT, Backward, Dense, Layer, sigmoid
from clickstrata.llm.samples import LabelledSample, SampleBounds, sample_labelled
from clickstrata.llm.word_vectors import (
    BUCKETS,
    DIMENSIONS,
    train_word_vectors,
    split_tokens,
)
from clickstrata.llm.words import to_buckets

HIDDEN_UNITS = 48
# Every Nth text of each class is held out for temperature calibration.
CALIBRATION_ONE_IN = 5

_POOLED_SIZE = 2 * DIMENSIONS + 3
_WORDS_PER_BATCH = 2**14
_STEPS = 1500
_TEXTS_PER_STEP = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05
_TEMPERATURES = np.geomspace(0.2, 20, 200)


def pool_vectors(vectors: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """Pool all word vectors of each UTF-8 text into one matrix column, which is all zeros if the text has no words.

    The features are the mean and standard deviation of the vectors; the norm of the mean and the similarity of adjacent
    words, which both indicate repetition; and the log word count.
    """
    words = split_tokens(texts)
    buckets = to_buckets(words.hashes(), len(vectors))
    sums = np.zeros((len(texts), 2 * DIMENSIONS + 1))
    ones = np.ones(_WORDS_PER_BATCH, FLOAT)
    for total, (text_start, text_end) in zip(sums, pairwise(words.bounds.tolist())):
        for start in range(text_start, text_end, _WORDS_PER_BATCH):
            batch_with_overlap = vectors.take(
                buckets[start : min(start + _WORDS_PER_BATCH + 1, text_end)], axis=0
            )
            batch = batch_with_overlap[:_WORDS_PER_BATCH]
            total[:DIMENSIONS] += ones[: len(batch)] @ batch
            total[DIMENSIONS:-1] += ones[: len(batch)] @ (batch * batch)
            total[-1] += np.vdot(batch_with_overlap[1:], batch_with_overlap[:-1])
    mean, mean_square, similarity = np.split(
        sums.T / np.maximum(words.counts, 1), [DIMENSIONS, -1]
    )
    std = np.sqrt(np.maximum(mean_square - mean**2, 0))
    return np.vstack(
        [mean, std, np.linalg.norm(mean, axis=0), similarity, np.log1p(words.counts)]
    ).astype(FLOAT)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there is no data.

    Labels are smoothed as in Platt (1999). Otherwise a small, perfectly separable sample would cause overconfidence.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (np.bincount(labels, minlength=2)[labels] + 2)
    targets = np.where(labels == 1, 1 - smoothing, smoothing)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


class QualityModel(Layer):
    """Quality classifier over pooled word vectors. The training sample must contain both classes."""

    def __init__(self, vectors: np.ndarray, sample: LabelledSample, seed: int = 0):
        rng = np.random.default_rng(seed)
        sizes = [len(text) for text in sample.texts]
        pooled = np.hstack(
            [
                pool_vectors(vectors, sample.texts[chunk])
                for chunk in chunk_slices(sizes)
            ]
        )
        self._vectors = vectors
        self._prior_shift = sample.prior_shift
        self._center = pooled.mean(axis=1, keepdims=True)
        self._scale = pooled.std(axis=1, keepdims=True) + 1e-3
        self.hidden = Dense(rng, _POOLED_SIZE, HIDDEN_UNITS, squashed=True)
        self.output = Dense(rng, HIDDEN_UNITS, 1)

        holdout_slice = slice(CALIBRATION_ONE_IN - 1, None, CALIBRATION_ONE_IN)
        holdout_indices = np.concatenate(
            [np.flatnonzero(sample.labels == label)[holdout_slice] for label in (0, 1)]
        )
        train_indices = np.setdiff1d(np.arange(len(sizes)), holdout_indices)
        for learning_rate in np.linspace(
            _LEARNING_RATE, 0, _STEPS, endpoint=False
        ).tolist():
            batch_indices = rng.choice(train_indices, _TEXTS_PER_STEP)
            logits, backward = self._logits(pooled[:, batch_indices])
            backward(
                (sigmoid(logits) - sample.labels[batch_indices].astype(FLOAT))
                / len(batch_indices)
            )
            self.learn(learning_rate, _WEIGHT_DECAY)
        self.temperature = fit_temperature(
            self._logits(pooled[:, holdout_indices])[0], sample.labels[holdout_indices]
        )

    def _logits(self, pooled: np.ndarray) -> tuple[np.ndarray, Backward]:
        hidden, hidden_backward = self.hidden((pooled - self._center) / self._scale)
        logits, output_backward = self.output(hidden)
        return logits[0], lambda gradient: hidden_backward(
            output_backward(gradient[None])
        )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is high quality, or 0 if it is blank."""
        pooled = pool_vectors(self._vectors, texts).astype(float)
        return sigmoid(
            self._logits(pooled)[0] / self.temperature + self._prior_shift
        ) * pooled.any(axis=0)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    score: str = "score",
    bucket_count: int = BUCKETS,
) -> DataFrame:
    """Add or replace the `score` column with the probability that the full `text` is high quality.

    Word vectors are trained on all documents. The network is trained on a sample, limited by `bounds`, of the documents
    in `labels` (doc_id, label). Both have a fixed size and are broadcast. The text is the model's only input.

    Words are hashed into `bucket_count` buckets, so colliding words share a vector. Increase it for a large vocabulary;
    each bucket takes 128 bytes in the broadcast and 264 in every task that sums vectors.

    Null or blank text scores 0, and identical texts get the same score. If the labelled sample has only one class,
    every text gets that label as its score. If it is empty, every text scores 1, so nothing is dropped without evidence.
    """
    sample = sample_labelled(docs, labels, bounds)
    if (constant := sample.sole_label(default=1.0)) is not None:
        return docs.withColumn(score, lit(constant))
    model = docs.sparkSession.sparkContext.broadcast(
        QualityModel(train_word_vectors(docs, bucket_count), sample)
    )
    return with_computed_columns(
        docs,
        lambda texts: [model.value.scores(texts)],
        f"{score} double",
        utf8_or_empty(),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_score: float,
    bounds: SampleBounds = SampleBounds(),
    bucket_count: int = BUCKETS,
) -> DataFrame:
    """Filter to rows whose `score_quality` score is at least `min_score`, leaving their columns unchanged."""
    score = unique_column_name(docs, "_score")
    return (
        score_quality(docs, labels, bounds, score, bucket_count)
        .filter(col(score) >= min_score)
        .drop(score)
    )
