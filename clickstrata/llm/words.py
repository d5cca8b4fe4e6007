"""Vectorized tokenization and hashing of UTF-8 texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
from xxhash import xxh64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# A tokenization rule maps each byte to a class. A word is a run of bytes of the same class; class 0 is a separator.
# Non-ASCII characters are treated as letters.
ALPHANUMERIC_RUNS = bytes(code not in _NOT_ALPHANUMERIC for code in range(256))
ALPHANUMERIC_AND_SYMBOL_RUNS = bytes(
    0 if code in WHITE_SPACE else 1 + ALPHANUMERIC_RUNS[code] for code in range(256)
)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
# Longer ranges are rare and cheaper to hash individually.
_VECTORIZED_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, so that every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * ODD_MULTIPLIER
    return values ^ (values >> 29)


def to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket index in `[0, num_buckets)`."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).astype(np.intp)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run, for consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@cache
def _separators_to_spaces(rule: bytes) -> bytes:
    return bytes(code if rule[code] else ord(" ") for code in range(256))


class Words:
    """A batch of texts tokenized into words, with ASCII letters lowercased unless `keep_case` is set.

    Word `w` is `data[starts[w]:ends[w]]`, and separators are replaced with spaces. Text `t` starts at byte
    `text_starts[t]` and contains the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        rule: bytes = ALPHANUMERIC_RUNS,
        keep_case: bool = False,
    ):
        byte_map = _separators_to_spaces(rule)
        self.data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(
            byte_map if keep_case else byte_map.lower()
        )
        byte_classes = np.frombuffer(self.data.translate(rule), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return self.hash_ranges(self.starts, self.ends)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return an unsigned 64-bit hash of each byte range of `data`, deterministic across processes."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        sizes = ends - starts
        first_lanes = lanes[starts] & _LANE_MASKS[np.minimum(sizes, _LANE_BYTES)]
        hashes = mix64(first_lanes + sizes.astype(np.uint64) * ODD_MULTIPLIER)
        pending = np.flatnonzero(sizes > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _VECTORIZED_BYTES, _LANE_BYTES):
            remaining_bytes = sizes[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE_BYTES]
        for index in pending:
            hashes[index] = xxh64_intdigest(self.data[starts[index] : ends[index]])
        return hashes

    def phrase(self, start_word: int, end_word: int) -> bytes:
        """Return the words from `start_word` to `end_word` (exclusive), joined by spaces."""
        spans = zip(
            self.starts[start_word:end_word].tolist(),
            self.ends[start_word:end_word].tolist(),
        )
        return b" ".join([self.data[start:stop] for start, stop in spans])
