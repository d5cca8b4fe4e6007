"""Score texts for toxicity with a bidirectional GRU and attention pooling.

Each word is represented by a word embedding and the pooled embeddings of its character n-grams, so the model also
detects unseen spellings of known insults. A text is split into overlapping word windows and gets the maximum window
score. Labels are document-level, so training alternates between selecting each document's highest-scoring window and
training on those windows (multiple-instance learning).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickstrata.llm.batches import chunk_slices, utf8_or_empty, with_computed_columns
from clickstrata.llm.layers import (
    FLOAT,
    GRU,
    AttentionPooling,
    Backward,
    Bidirectional,
    Dense,
    Layer,
    sigmoid,
)
from clickstrata.llm.samples import LabelledSample, SampleBounds, sample_labelled
from clickstrata.llm.words import (
    ALPHANUMERIC_RUNS,
    ODD_MULTIPLIER,
    Words,
    positions_within_runs,
)

WINDOW_WORDS = 96
STRIDE_WORDS = 80
CHARACTER_GRAMS = np.array([3, 4, 5])
VECTOR_SIZE = 6
STATE_SIZE = 8
MAX_WORD_BYTES = 64

_FULL_PART = re.compile(rb"[a-z0-9\x80-\xff]{%d}" % MAX_WORD_BYTES)
_MIN_FEATURE_TEXTS = 2
_EVIDENCE_SIGMAS = 2.0
_WINDOWS_PER_BATCH = 384
_WORD_BYTES_PER_BATCH = 2**15
_PICKS = 2
_STEPS_PER_PICK = 100
_WINDOWS_PER_STEP = 64
_LEARNING_RATE, _VECTOR_RATE = 0.02, 0.05
# Label noise allowance: the fraction of toxic labels that the text may not explain. Dampens their gradients.
_UNEXPLAINED_SHARE = 0.1
_SKETCH_SIZE = 8


class _FeatureBags(NamedTuple):
    """Flattened feature hashes for a batch of words. The first `sizes[0]` belong to the first word, and so on."""

    hashes: np.ndarray
    sizes: np.ndarray


def _normalize_text(text: bytes) -> bytes:
    """Case-fold the text and split overlong words so that pooling does not dilute their n-grams."""
    casefolded = text.decode(errors="replace").casefold().encode()
    has_overlong_word = b"\1" * (MAX_WORD_BYTES + 1) in casefolded.translate(
        ALPHANUMERIC_RUNS
    )
    return _FULL_PART.sub(rb"\g<0> ", casefolded) if has_overlong_word else casefolded


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to each distinct word. Return every word's id and the index of one occurrence of each id."""
    word_ids, unique_hashes = pd.factorize(words.hashes())
    unique_indices = np.empty(len(unique_hashes), np.intp)
    unique_indices[word_ids] = np.arange(len(word_ids))
    return word_ids, unique_indices


def _extract_features(words: Words, indices: np.ndarray) -> list[_FeatureBags]:
    """Return word and character n-gram features for the words at `indices`, including their surrounding spaces."""
    starts = words.starts[indices] - 1
    ends = words.ends[indices] + 1
    ngram_counts = np.maximum((ends - starts)[:, None] - CHARACTER_GRAMS + 1, 0)
    ngram_starts = np.repeat(starts, ngram_counts.sum(axis=1)) + positions_within_runs(
        ngram_counts.ravel()
    )
    ngram_ends = ngram_starts + np.repeat(
        np.tile(CHARACTER_GRAMS, len(starts)), ngram_counts.ravel()
    )
    ngram_bags = _FeatureBags(
        words.hash_ranges(ngram_starts, ngram_ends), ngram_counts.sum(axis=1)
    )
    return [
        _FeatureBags(words.hash_ranges(starts, ends), np.ones(len(indices), int)),
        ngram_bags,
    ]


def _evidence_coordinates(
    clean: np.ndarray, toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return two rows: the evidence that each feature's toxic rate is above the base rate, and that it is below 1.

    They are derived from the lower and upper bounds of the Wilson score interval for the toxic rate.
    """
    toxic, total, z = (
        np.maximum(toxic, 0),
        np.maximum(clean, 0) + np.maximum(toxic, 0),
        _EVIDENCE_SIGMAS,
    )
    margin = z * np.sqrt(toxic * (total - toxic) / total + z**2 / 4)
    lower, upper = (
        (toxic + z**2 / 2 + sign * margin) / (total + z**2) for sign in (-1, 1)
    )
    return np.stack(
        [np.maximum(lower - base_rate, 0), np.minimum(1 - upper, 1 - base_rate) / 4]
    ) / (1 - base_rate)


class _Embedding:
    """Embedding table for features that occur in multiple training texts. Other features map to the zero vector.

    The first two dimensions are not learned: they hold evidence scores computed from the label counts. Without them,
    training takes much longer to find a few predictive words among hundreds. Training texts use leave-one-out counts to
    match what an unseen text would get; `leave_out_label` selects the count to exclude the text from.
    """

    def __init__(self, counts: pd.DataFrame, base_rate: float):
        counts = counts[counts.sum(axis=1) >= _MIN_FEATURE_TEXTS]
        clean, toxic = counts.to_numpy().T
        self._known = counts.index
        self._learned = np.zeros((VECTOR_SIZE - 2, len(counts) + 1), FLOAT)
        self._counted = {
            label: np.zeros((2, len(counts) + 1), FLOAT) for label in (0, 1, None)
        }
        for label, evidence in self._counted.items():
            evidence[:, :-1] = _evidence_coordinates(
                clean - (label == 0), toxic - (label == 1), base_rate
            )

    def __call__(
        self, bags: _FeatureBags, leave_out_label: int | None
    ) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
        """Return one pooled column per bag and a callback that updates the weights from those columns' gradient."""
        feature_ids = self._known.get_indexer(bags.hashes)
        offsets = np.cumsum(bags.sizes) - bags.sizes
        scale = bags.sizes.astype(FLOAT) ** -0.5
        bag_sums = [
            np.add.reduceat(row.take(feature_ids), offsets)
            for row in (*self._counted[leave_out_label], *self._learned)
        ]

        def apply_gradient(grad: np.ndarray) -> None:
            for row, row_grad in zip(self._learned, grad[2:]):
                np.subtract.at(
                    row,
                    feature_ids,
                    np.repeat(_VECTOR_RATE * row_grad * scale, bags.sizes),
                )
            self._learned[:, -1] = 0

        return np.stack(bag_sums) * scale, apply_gradient


class _Windows:
    """Overlapping windows that cover every word in a batch of texts. Stores each window's text index, start and end."""

    def __init__(self, words: Words):
        windows_per_text = (words.counts > 0) * (
            1 + -(-np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE_WORDS)
        )
        self.owners = np.repeat(np.arange(len(windows_per_text)), windows_per_text)
        self.firsts = (
            words.bounds[self.owners]
            + positions_within_runs(windows_per_text) * STRIDE_WORDS
        )
        self.ends = np.minimum(
            self.firsts + WINDOW_WORDS, words.bounds[self.owners + 1]
        )

    def inputs(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of windows as the word id at each time step and a mask that is 0 for padding."""
        for start in range(0, len(self.firsts), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            positions = self.firsts[batch] + np.arange(WINDOW_WORDS)[:, None]
            yield word_ids[np.minimum(positions, self.ends[batch] - 1)], (
                positions < self.ends[batch]
            ).astype(FLOAT)


def _drop_near_duplicate_texts(texts: Sequence[bytes]) -> list[bytes]:
    """Drop texts whose MinHash sketch mostly overlaps earlier ones, since their rare words would look predictive."""
    unique_texts, seen_hashes = [], set()
    for text in texts:
        hashes = Words([text]).hashes()
        sketch = set(
            np.unique(
                hashes * ODD_MULTIPLIER + np.roll(hashes, 1) * 3 + np.roll(hashes, 2)
            )[:_SKETCH_SIZE]
        )
        if 2 * len(sketch & seen_hashes) < len(sketch):
            unique_texts.append(text)
        seen_hashes |= sketch
    return unique_texts


def _count_texts_per_feature(
    texts_by_label: Sequence[list[bytes]],
) -> list[pd.DataFrame]:
    """Return per-label document frequencies for words and for character n-grams."""
    totals = [
        [pd.Series(0, pd.Index([], np.uint64)) for _ in texts_by_label]
        for _ in range(2)
    ]
    for label, texts in enumerate(texts_by_label):
        for chunk in chunk_slices([len(text) for text in texts]):
            tokenized = (Words([text]) for text in texts[chunk])
            features = [
                [
                    pd.unique(bags.hashes)
                    for bags in _extract_features(words, _factorize_words(words)[1])
                ]
                for words in tokenized
            ]
            for total, hashes in zip(totals, zip(*features)):
                counts = pd.Series(np.concatenate(hashes)).value_counts(sort=False)
                total[label] = total[label].add(counts, fill_value=0)
    return [pd.concat(total, axis=1).fillna(0) for total in totals]


class ToxicityModel(Layer):
    """Toxicity classifier, trained on construction. The sample must contain texts with words for both labels."""

    def __init__(self, sample: LabelledSample, seed: int = 0):
        rng = np.random.default_rng(seed)
        texts = np.array(list(map(_normalize_text, sample.texts)), object)
        texts_by_label = [
            _drop_near_duplicate_texts(texts[sample.labels == label])
            for label in (0, 1)
        ]
        base_rate = len(texts_by_label[1]) / sum(map(len, texts_by_label))
        self._embeddings = [
            _Embedding(counts, base_rate)
            for counts in _count_texts_per_feature(texts_by_label)
        ]
        self.reader = Bidirectional(GRU, rng, 2 * VECTOR_SIZE, STATE_SIZE)
        self.attention = AttentionPooling(rng, 2 * STATE_SIZE)
        self.judge = Dense(rng, 2 * STATE_SIZE, 1)
        # Correct for the class prior, since training batches are balanced regardless of the sample's label ratio.
        self._prior_shift = sample.prior_shift + np.log(
            sample.labels.mean() / (1 - sample.labels.mean())
        )

        learning_rates = iter(
            np.linspace(
                _LEARNING_RATE, 0, _PICKS * _STEPS_PER_PICK, endpoint=False
            ).tolist()
        )
        for iteration in range(_PICKS):
            top_windows = [
                self._worst_windows(label_texts, label, by_evidence=iteration == 0)
                for label, label_texts in enumerate(texts_by_label)
            ]
            for _ in range(_STEPS_PER_PICK):
                self._learn_from(
                    [
                        rng.choice(windows, _WINDOWS_PER_STEP // 2)
                        for windows in top_windows
                    ],
                    next(learning_rates),
                )

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the maximum toxicity probability over each UTF-8 text's windows, or 0 if it has no words."""
        words = Words(list(map(_normalize_text, texts)))
        logits = np.full(len(texts), -np.inf)
        windows = _Windows(words)
        np.maximum.at(logits, windows.owners, self._rate(words, windows))
        return sigmoid(logits + self._prior_shift)

    def _logits(
        self, inputs: np.ndarray, mask: np.ndarray, training: bool = False
    ) -> tuple[np.ndarray, Backward]:
        states, gru_backward = self.reader(inputs, mask, training)
        pooled, attention_backward = self.attention(states, mask)
        logits, dense_backward = self.judge(pooled)
        return logits[0], lambda grad: gru_backward(
            attention_backward(dense_backward(grad[None]))
        )

    def _embed(
        self, words: Words, indices: np.ndarray, leave_out_label: int | None
    ) -> tuple[np.ndarray, tuple]:
        """Return one embedding row per word in `indices` and the update callback of each embedding table."""
        feature_bags = _extract_features(words, indices)
        vectors, update_fns = zip(
            *[
                embedding(bags, leave_out_label)
                for embedding, bags in zip(self._embeddings, feature_bags)
            ]
        )
        return np.concatenate(vectors).T, update_fns

    def _rate(
        self,
        words: Words,
        windows: _Windows,
        leave_out_label: int | None = None,
        by_evidence: bool = False,
    ) -> np.ndarray:
        """Return each window's logit, or its word evidence score if `by_evidence` is set (for an untrained model)."""
        word_ids, unique_indices = _factorize_words(words)
        vectors = np.empty((len(unique_indices), 2 * VECTOR_SIZE), FLOAT)
        scores = [np.zeros(0)]
        for chunk in chunk_slices(
            words.ends[unique_indices] - words.starts[unique_indices],
            _WORD_BYTES_PER_BATCH,
        ):
            vectors[chunk] = self._embed(words, unique_indices[chunk], leave_out_label)[
                0
            ]
        for input_ids, mask in windows.inputs(word_ids):
            inputs = vectors.take(input_ids, axis=0).swapaxes(1, 2)
            scores.append(
                (inputs[:, 0] ** 2 * mask).sum(axis=0)
                if by_evidence
                else self._logits(inputs, mask)[0]
            )
        return np.concatenate(scores)

    def _worst_windows(
        self, texts: list[bytes], label: int, by_evidence: bool
    ) -> np.ndarray:
        top_windows = []
        for chunk in chunk_slices([len(text) for text in texts]):
            windows = _Windows(words := Words(texts[chunk]))
            top_indices = (
                pd.Series(self._rate(words, windows, label, by_evidence))
                .groupby(windows.owners)
                .idxmax()
            )
            top_windows += map(
                words.phrase, windows.firsts[top_indices], windows.ends[top_indices]
            )
        return np.array(top_windows, object)

    def _learn_from(
        self, windows_by_label: Sequence[Sequence[bytes]], learning_rate: float
    ) -> None:
        """Run one training step on a balanced batch of clean and toxic windows."""
        label_batches = []
        for label, texts in enumerate(windows_by_label):
            word_ids, unique_indices = _factorize_words(words := Words(texts))
            vectors, update_fns = self._embed(words, unique_indices, label)
            label_batches.append(
                (*next(_Windows(words).inputs(word_ids)), vectors, update_fns)
            )
        inputs = np.concatenate(
            [
                vectors[input_ids].swapaxes(1, 2)
                for input_ids, _, vectors, _ in label_batches
            ],
            axis=2,
        )
        logits, backward = self._logits(
            inputs, np.hstack([mask for _, mask, _, _ in label_batches]), training=True
        )
        clean_scores, toxic_scores = np.split(sigmoid(logits), 2)
        logit_grads = np.concatenate(
            [
                clean_scores,
                (toxic_scores - 1) * toxic_scores / (toxic_scores + _UNEXPLAINED_SHARE),
            ]
        )
        for (input_ids, _, vectors, update_fns), input_grads in zip(
            label_batches, np.dsplit(backward(logit_grads / len(logit_grads)), 2)
        ):
            vector_grads = [
                np.bincount(input_ids.ravel(), row.ravel(), len(vectors))
                for row in input_grads.swapaxes(0, 1)
            ]
            for update_fn, grad in zip(
                update_fns, np.split(np.array(vector_grads, FLOAT), 2)
            ):
                update_fn(grad)
        self.learn(learning_rate)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> DataFrame:
    """Add or replace `score`, the probability that any part of the full `text` is toxic.

    The model is trained on a sample of the documents in `labels` (doc_id, label) and then broadcast. `bounds` limits
    the sample size and therefore the model size. The text is the only input to the score.

    Null texts and texts with no words score 0. Identical texts get the same score. If all labelled texts with words
    have the same label, every text gets that label as its score. If there are no such texts, every score is 0.
    """
    raw_sample = sample_labelled(docs, labels, bounds)
    has_words = Words(raw_sample.texts).counts > 0
    texts = [text for text, is_usable in zip(raw_sample.texts, has_words) if is_usable]
    sample = raw_sample._replace(texts=texts, labels=raw_sample.labels[has_words])
    if (constant_score := sample.sole_label(default=0.0)) is not None:
        return docs.withColumn("score", lit(constant_score))
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(sample))
    return with_computed_columns(
        docs, lambda texts: [model.value.scores(texts)], "score double", utf8_or_empty()
    )
