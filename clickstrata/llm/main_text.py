"""Main text extraction from web pages with a recurrent block labeller.

Based on Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). A page is a sequence of
leaf blocks, each encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM processes the whole
sequence and labels every block as main text or boilerplate.

No manual annotation is needed: the model is trained on a sample of the crawl, with weak labels derived from each page's
markup. The samples are augmented at every step by inserting boilerplate, adding layout tags, and masking semantic tag
and class names. This lets the labeller generalize to unseen layouts and to pages without semantic markup.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from clickstrata.llm.batches import text_or_empty, with_computed_columns
from clickstrata.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    BOILERPLATE_NAMES,
    MAIN,
    MAIN_NAMES,
    NAMED_SLOTS,
    PATH_SLOTS,
    Block,
    leaf_blocks,
)
from clickstrata.llm.layers import (
    FLOAT,
    LSTM,
    Backward,
    Bidirectional,
    Dense,
    Layer,
    sigmoid,
)
from clickstrata.llm.samples import SampleBounds, sample_texts
from clickstrata.llm.words import Words, to_buckets

PAGE_SAMPLE = SampleBounds(rows=1000, bytes=16 * 2**20)
WINDOW_BLOCKS = 28
WORD_SLOTS = 32
BLOCK_SIZE, STATE_SIZE = 32, 12

# Block features: tag path, hashed words, length, and two ratios (link density and the parent's relative text length).
_SHARE_FEATURES_OFFSET = PATH_SLOTS + WORD_SLOTS + 1
_VECTOR_SIZE = _SHARE_FEATURES_OFFSET + 2
_FIRST_FURNITURE_SLOT = len(MAIN_NAMES)
_FIRST_NEUTRAL_SLOT = len(MAIN_NAMES) + len(BOILERPLATE_NAMES)

_BLOCKS_PER_BATCH = 4096
_STEPS = 400
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.015

# Augmentation probabilities: of each markup style, and of perturbing a page's other tags and classes.
_STYLE_PROBABILITIES = {
    "unmarked": 0.12,
    "only furniture marked": 0.13,
    "main": 0.15,
    "article in main": 0.15,
    "article": 0.15,
    "text beside the article": 0.3,
}
_RELAYOUT_PROBABILITY = 0.7

# Synthetic pages included in every training batch, so that even an empty sample gives a working labeller.
_SEED_PAGES = (
    "<html><body><nav><ul><li><a href=/>Home</a><li><a href=/news>News</a></ul></nav><div class=ad>Buy it now</div>"
    "<article><h1>A title</h1>"
    + "".join(
        f"<p>{'A paragraph may be of any length. ' * sentences}"
        for sentences in (3, 1, 40, 8, 1, 150)
    )
    + "<p>End.</article><footer>All rights reserved.</footer>",
    "A page may also be a bare line of text.",
)

Example = tuple[np.ndarray, np.ndarray]


def labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Derive weak labels: main text is the non-boilerplate blocks in the article, or else in the main element.

    If the page has neither, fall back to the title and the low-link-density blocks in the element with the most text.
    """
    candidates = [not block.element.path & FURNITURE for block in blocks]
    for marker in (ARTICLE, MAIN):
        if any(
            marked := [
                eligible and bool(block.element.path & marker)
                for eligible, block in zip(candidates, blocks)
            ]
        ):
            return np.array(marked)
    containers = [
        node for block in blocks for node in (block.element, block.element.parent)
    ]
    in_container = {
        None: False,
        max(containers, key=lambda node: node.chars, default=None): True,
    }
    for element in (block.element for block in blocks):
        visited = []
        while element not in in_container:
            visited.append(element)
            element = element.parent
        in_container |= dict.fromkeys(visited, in_container[element])
    in_content = [
        in_container[block.element] or block.element.tag == "h1" for block in blocks
    ]
    return np.all(
        [
            candidates,
            in_content,
            [2 * block.linked_chars < len(block.text) for block in blocks],
        ],
        axis=0,
    )


def _parent_shares(blocks: Sequence[Block]) -> np.ndarray:
    chars = np.array([block.element.parent.chars for block in blocks], FLOAT)
    return chars / chars.max(initial=1)


def _vectorize_blocks(blocks: Sequence[Block], parent_shares: np.ndarray) -> np.ndarray:
    """Build a feature matrix with one row per block."""
    paths = b"".join(
        [block.element.path.to_bytes(PATH_SLOTS // 8, "little") for block in blocks]
    )
    path_features = np.unpackbits(
        np.frombuffer(paths, np.uint8), bitorder="little"
    ).reshape(-1, PATH_SLOTS)
    words = Words([block.text.encode() for block in blocks])
    slots = words.owners * WORD_SLOTS + to_buckets(words.hashes(), WORD_SLOTS)
    counts = np.bincount(slots, minlength=len(blocks) * WORD_SLOTS).reshape(
        -1, WORD_SLOTS
    )
    link_densities = [block.linked_chars / len(block.text) for block in blocks]
    numeric_features = np.column_stack(
        [np.tanh(np.log1p(words.counts) / 4), link_densities, parent_shares]
    )
    return np.hstack(
        [
            path_features,
            counts / np.maximum(words.counts, 1)[:, None],
            numeric_features,
        ],
        dtype=FLOAT,
    )


def _build_example(blocks: list[Block]) -> Example:
    """Return the feature vectors and labels for a whole page."""
    return _vectorize_blocks(blocks, _parent_shares(blocks)), labels_from_markup(blocks)


def _sample_window(example: Example, size: int, rng: np.random.Generator) -> Example:
    """Sample consecutive blocks. Out-of-bounds windows are shifted inward so the page's ends are not undersampled."""
    vectors, labels = example
    if len(labels) <= size:
        return example
    start = np.clip(rng.integers(1 - size, len(labels)), 0, len(labels) - size)
    return vectors[start : start + size], labels[start : start + size]


def _drop_and_duplicate_blocks(
    example: Example, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Randomly drop blocks and insert a few copies. Return the vectors, labels and indices of the copies."""
    vectors, labels = example
    retained_indices = np.flatnonzero(
        rng.random(len(labels)) < rng.choice([0.15, 0.6, 1, 1])
    )
    source_indices = rng.integers(len(labels), size=rng.integers(1, 6))
    insert_positions = np.sort(
        rng.integers(len(retained_indices) + 1, size=len(source_indices))
    )
    order = np.insert(retained_indices, insert_positions, source_indices)
    return (
        vectors[order],
        labels[order],
        insert_positions + np.arange(len(insert_positions)),
    )


def _augment_example(example: Example, rng: np.random.Generator) -> Example:
    """Randomly perturb a page's blocks and markup to simulate another site's layout."""
    style = rng.choice(
        list(_STYLE_PROBABILITIES), p=list(_STYLE_PROBABILITIES.values())
    )
    vectors, labels, copy_indices = _drop_and_duplicate_blocks(example, rng)
    main, boilerplate, neutral = np.split(
        vectors[:, :PATH_SLOTS], [_FIRST_FURNITURE_SLOT, _FIRST_NEUTRAL_SLOT], axis=1
    )
    is_marked = main.any(axis=1)
    if style in ("unmarked", "only furniture marked"):
        vectors[is_marked | boilerplate.any(axis=1), NAMED_SLOTS["div"]] = 1
        main[:] = 0
        boilerplate *= style != "unmarked"
    else:
        main[is_marked] = style != "main", style in ("main", "article in main")
        # Randomize the ratio features: inside a marked article, links and isolated blocks are still main text.
        perturbed_indices = np.flatnonzero(is_marked & (rng.random(len(labels)) < 0.25))
        vectors[perturbed_indices, _SHARE_FEATURES_OFFSET:] = rng.random(
            (len(perturbed_indices), 2)
        ).round()

    labels[copy_indices] = False
    if style == "text beside the article" and (is_marked & labels).any():
        vectors[copy_indices[0], :_FIRST_NEUTRAL_SLOT], copy_indices = (
            0,
            copy_indices[1:],
        )
    boilerplate[
        copy_indices, rng.integers(len(BOILERPLATE_NAMES), size=len(copy_indices))
    ] = 1
    if rng.random() < _RELAYOUT_PROBABILITY:
        neutral[rng.random(neutral.shape) < 0.15] = 0
        neutral[
            (rng.random(neutral.shape) < 0.015) | (rng.random(neutral.shape[1]) < 0.02)
        ] = 1
    return vectors, labels


def _padded_indices_and_mask(
    lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index for each time step and page, and a mask that is false at padded positions."""
    steps = np.arange(lengths.max())[:, None]
    return offsets + np.minimum(steps, lengths - 1), steps < lengths


class BlockLabeller(Layer):
    """Sequence labelling model trained on HTML pages. Each step samples new windows of `window_blocks` blocks."""

    def __init__(
        self, pages: Sequence[str], seed: int = 0, window_blocks: int = WINDOW_BLOCKS
    ):
        rng = np.random.default_rng(seed)
        self.embedding = Dense(rng, _VECTOR_SIZE, BLOCK_SIZE, squashed=True)
        # Initialize all boilerplate names with the same weights, and neutral names with zeros.
        self.embedding.weights.value[:, _FIRST_FURNITURE_SLOT:_FIRST_NEUTRAL_SLOT] = (
            rng.normal(size=(BLOCK_SIZE, 1))
        )
        self.embedding.weights.value[:, _FIRST_NEUTRAL_SLOT:PATH_SLOTS] = 0
        self.reader = Bidirectional(LSTM, rng, BLOCK_SIZE, STATE_SIZE)
        self.judge = Dense(rng, BLOCK_SIZE + 2 * STATE_SIZE, 1)
        seeds, sampled = (
            [*map(_build_example, filter(None, map(leaf_blocks, html)))]
            for html in (_SEED_PAGES, pages)
        )
        for learning_rate in np.linspace(
            _LEARNING_RATE, 0, _STEPS, endpoint=False
        ).tolist():
            examples = sampled or seeds
            batch = [
                examples[index]
                for index in rng.integers(len(examples), size=_PAGES_PER_STEP)
            ]
            windows = [_sample_window(example, window_blocks, rng) for example in batch]
            self._learn_from(
                [_augment_example(example, rng) for example in seeds + windows],
                learning_rate,
            )

    def _logits(
        self, embedded: np.ndarray, mask: np.ndarray, training: bool = False
    ) -> tuple[np.ndarray, Backward]:
        context, lstm_backward = self.reader(embedded, mask.astype(FLOAT), training)
        logits, output_backward = self.judge(
            np.concatenate([embedded, context], axis=1)
        )

        def backward(gradient: np.ndarray) -> np.ndarray:
            embedded_grad, context_grad = np.split(
                output_backward(gradient[:, None]), [BLOCK_SIZE], axis=1
            )
            return embedded_grad + lstm_backward(context_grad)

        return logits[:, 0], backward

    def _learn_from(self, examples: Sequence[Example], learning_rate: float) -> None:
        vectors, labels = map(np.concatenate, zip(*examples))
        lengths = np.array([len(example_labels) for _, example_labels in examples])
        indices, mask = _padded_indices_and_mask(lengths, np.cumsum(lengths) - lengths)
        embedded, embedding_backward = self.embedding(vectors[indices].swapaxes(1, 2))
        logits, backward = self._logits(embedded, mask, training=True)
        embedding_backward(
            backward((sigmoid(logits) - labels[indices]) * mask / len(labels))
        )
        self.learn(learning_rate)

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return each page's predicted main text blocks, joined by spaces."""
        page_blocks = list(map(leaf_blocks, pages))
        blocks = [block for page in page_blocks for block in page]
        lengths = np.array(list(map(len, page_blocks)))
        shares = np.concatenate(list(map(_parent_shares, page_blocks)))
        offsets = np.cumsum(lengths) - lengths
        embedded = np.empty((len(blocks), BLOCK_SIZE), FLOAT)
        is_main = np.zeros(len(blocks), bool)
        for batch in (
            slice(start, start + _BLOCKS_PER_BATCH)
            for start in range(0, len(blocks), _BLOCKS_PER_BATCH)
        ):
            embedded[batch] = self.embedding(
                _vectorize_blocks(blocks[batch], shares[batch]).T
            )[0].T
        # Bucket pages by length, within a factor of two, to reduce padding.
        length_buckets = np.frexp(lengths)[1]
        for in_bucket in (
            length_buckets == bucket
            for bucket in np.unique(length_buckets[lengths > 0])
        ):
            indices, mask = _padded_indices_and_mask(
                lengths[in_bucket], offsets[in_bucket]
            )
            is_main[indices[mask]] = (
                self._logits(embedded[indices].swapaxes(1, 2), mask)[0][mask] > 0
            )
        labelled = zip(page_blocks, np.split(is_main, offsets[1:]))
        return [
            " ".join([block.text for block in compress(page, labels)])
            for page, labels in labelled
        ]


def extract_main_text(
    pages: DataFrame,
    bounds: SampleBounds = PAGE_SAMPLE,
    window_blocks: int = WINDOW_BLOCKS,
) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from the full `html`.

    The labeller has a fixed size. It is trained on a sample of pages limited by `bounds`, broadcast, and applied to
    every block of every page without truncation. Character references are decoded, whitespace is collapsed to single
    spaces, and the main text blocks are joined by spaces in page order.

    For sampled pages longer than `window_blocks` blocks, training uses windows of that size from anywhere in the page.

    Null or empty HTML and boilerplate-only pages produce an empty string. Duplicate rows are preserved.
    """
    model = BlockLabeller(
        sample_texts(pages, "html", bounds), window_blocks=window_blocks
    )
    labeller = pages.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        pages,
        lambda html: [labeller.value.main_texts(html)],
        "text string",
        text_or_empty("html"),
    )
