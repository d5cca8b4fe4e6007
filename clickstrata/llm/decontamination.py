"""Detect benchmark contamination in a corpus and remove the matching passages or documents.

Texts are tokenized into words: runs of digits, case-insensitive ASCII letters and non-ASCII characters. A window is an
n-gram of `window_words` words from a benchmark item, or the whole item if it is shorter. The window hashes are
broadcast, each task computes the same rolling hash over its documents, and each match is verified word by word. The
corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, octet_length, pmod, struct, when, xxhash64

from clickstrata.llm.batches import (
    Columns,
    map_chunks,
    text_or_empty,
    unique_column_name,
    utf8_or_empty,
    with_computed_columns,
)
from clickstrata.llm.spans import rewrite
from clickstrata.llm.words import ODD_MULTIPLIER, Words, to_buckets
from clickstrata.sources.scratch import IterationCheckpointer, materialize

WINDOW_WORDS = 13
# A document is contaminated if at least 1 in WORDS_PER_HIT of its words is covered by a matching window.
WORDS_PER_HIT = 20
MAX_BROADCAST_BYTES = 64 * 2**20

_FINDINGS = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start long, end long>>"
_BYTES_PER_ENTRY = 200
_FILTER_SLOTS_PER_WINDOW = 32


def _rolling_hashes(
    words: Words, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested n-gram length with the hashes of all n-grams of that length, indexed by start word."""
    word_hashes = ngram_hashes = words.hashes()
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * ODD_MULTIPLIER + word_hashes[length:]


class WindowIndex:
    """Index from windows to benchmark item IDs. A bit filter and a sorted hash array prefilter lookups."""

    def __init__(self, windows: Sequence[bytes], item_ids: Sequence[str | None]):
        self.items: dict[bytes, list[str | None]] = defaultdict(list)
        for window, item_id in zip(windows, item_ids):
            self.items[window].append(item_id)
        words = Words(list(self.items))
        self._lengths = np.unique(words.counts).tolist()
        self._hashes = np.zeros(len(self.items), np.uint64)
        for length, hashes in _rolling_hashes(words, self._lengths):
            self._hashes[words.counts == length] = hashes[
                words.bounds[:-1][words.counts == length]
            ]
        self._hashes.sort()
        self._filter = np.zeros(_FILTER_SLOTS_PER_WINDOW * len(self.items), bool)
        self._filter[to_buckets(self._hashes, len(self._filter))] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, slice, bytes]]:
        """Yield the document index, word slice and window of each verified match."""
        for length, hashes in _rolling_hashes(words, self._lengths):
            starts = np.flatnonzero(self._filter[to_buckets(hashes, len(self._filter))])
            nearest_hashes = self._hashes.take(
                np.searchsorted(self._hashes, hashes[starts]), mode="clip"
            )
            starts = starts[nearest_hashes == hashes[starts]]
            doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            within_doc = starts + length <= words.bounds[doc_indices + 1]
            for doc_index, start in zip(
                doc_indices[within_doc].tolist(), starts[within_doc].tolist()
            ):
                if (phrase := words.phrase(start, start + length)) in self.items:
                    yield doc_index, slice(start, start + length), phrase


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct (`window`, `item_id`) pairs for a DataFrame with `item_id` and `text` columns."""

    def extract_windows(chunks: Iterator[Columns]) -> Iterator[Columns]:
        for texts, item_ids in chunks:
            words, windows, window_item_ids = Words(texts), [], []
            for item_id, offset, word_count in zip(
                item_ids, words.bounds.tolist(), words.counts.tolist()
            ):
                length = min(word_count, window_words)
                starts = (
                    range(offset, offset + word_count - length + 1)
                    if word_count
                    else ()
                )
                windows += [words.phrase(start, start + length) for start in starts]
                window_item_ids += [item_id] * len(starts)
            yield windows, window_item_ids

    items_df = benchmark.select(
        utf8_or_empty().alias("text"), col("item_id").cast("string")
    )
    return map_chunks(
        items_df, extract_windows, "window binary, item_id string"
    ).distinct()


def _character_byte_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each code point, followed by the end offset of the text."""
    return np.flatnonzero(np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80)


def _scan_for_matches(
    windows: Broadcast,
    texts: list[bytes],
    earlier_items: list[list],
    earlier_spans: list[list],
) -> Columns:
    """Match texts against a broadcast `WindowIndex` and merge the results with those of earlier passes."""
    words = Words(texts)
    matched_windows = defaultdict(set)
    is_hit = np.zeros(len(words.starts), bool)
    for doc_index, word_slice, window in windows.value.occurrences(words):
        is_hit[word_slice] = True
        matched_windows[doc_index].add(window)
    hit_counts = [0] * len(texts)
    item_ids = list(earlier_items)
    spans = [[] for _ in texts]
    for doc_index in {
        *matched_windows,
        *(doc_index for doc_index, doc_spans in enumerate(earlier_spans) if doc_spans),
    }:
        doc_slice = slice(*words.bounds[doc_index : doc_index + 2])
        byte_offsets = (
            _character_byte_offsets(texts[doc_index]) + words.text_starts[doc_index]
        )
        starts = np.searchsorted(byte_offsets, words.starts[doc_slice])
        ends = np.searchsorted(byte_offsets, words.ends[doc_slice])
        hit_mask = is_hit[doc_slice]
        for span in earlier_spans[doc_index]:
            hit_mask[slice(*np.searchsorted(starts, [span["start"], span["end"]]))] = (
                True
            )
        run_bounds = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
        hit_counts[doc_index] = int(hit_mask.sum())
        spans[doc_index] = list(
            zip(starts[run_bounds[::2]].tolist(), ends[run_bounds[1::2] - 1].tolist())
        )
        matched_ids = {
            item_id
            for window in matched_windows[doc_index]
            for item_id in windows.value.items[window]
        }
        item_ids[doc_index] = sorted(
            matched_ids.union(earlier_items[doc_index]) - {None}
        )
    return words.counts, hit_counts, item_ids, spans


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing the overlap between each row's `text` and the benchmark.

    The new columns are `n_words`, `n_hit` (the number of words covered by a matching window), `item_ids` (sorted as
    strings), `spans` (the runs of matched words) and `contaminated`. Existing columns with these names are replaced.

    The size of the windows is estimated before broadcasting. If it exceeds `max_broadcast_bytes`, the windows are
    hash-partitioned into shards of that size and the corpus is scanned once per shard, with the same result.

    Null and empty texts have no words in either input. Items with a null ID still match but are omitted from
    `item_ids`. Duplicate items count once, and duplicate documents are preserved. An empty benchmark matches nothing.
    """
    windows_df = materialize(benchmark_windows(benchmark, window_words))
    entry_bytes = (
        F.length("window") + octet_length(text_or_empty("item_id")) + _BYTES_PER_ENTRY
    )
    num_shards = math.ceil(
        (windows_df.agg(F.sum(entry_bytes)).first()[0] or 1) / max_broadcast_bytes
    )
    checkpointer = IterationCheckpointer()
    broadcast_index = None
    earlier_matches = [
        array().cast("array<string>"),
        array().cast("array<struct<start long, end long>>"),
    ]
    for shard in range(num_shards):
        if broadcast_index:
            docs_df = checkpointer.advance(docs_df)
            earlier_matches = [col("item_ids"), col("spans")]
            broadcast_index.destroy()
        shard_table = windows_df.filter(
            pmod(xxhash64("window", "item_id"), num_shards) == shard
        ).toArrow()
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
            WindowIndex(*shard_table.to_pydict().values())
        )
        docs_df = with_computed_columns(
            docs_df,
            partial(_scan_for_matches, broadcast_index),
            _FINDINGS,
            utf8_or_empty(),
            *earlier_matches,
        )
    hit_count = col("n_hit")
    return docs_df.withColumn(
        "contaminated", (hit_count > 0) & (hit_count * words_per_hit >= col("n_words"))
    )


def _find_contamination_with_row_struct(
    docs_df: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    return find_contamination(
        docs_df.select(struct("*").alias("row"), "text"), benchmark, **settings
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Return the uncontaminated rows unchanged. See `find_contamination` for settings and edge cases."""
    return (
        _find_contamination_with_row_struct(docs_df, benchmark, **settings)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def cut_benchmark_passages(
    docs_df: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Return all rows, replacing each run of matched words in `text` with a newline. Null text stays null."""

    def remove_spans(texts: list[str], spans: list[list[dict]]) -> Columns:
        edits = (
            [(span["start"], span["end"], "\n") for span in doc_spans]
            for doc_spans in spans
        )
        return [list(map(rewrite, texts, edits))]

    findings_df = _find_contamination_with_row_struct(docs_df, benchmark, **settings)
    cleaned_col = unique_column_name(docs_df, "_cut")
    cleaned_df = with_computed_columns(
        findings_df,
        remove_spans,
        f"{cleaned_col} string",
        text_or_empty(),
        col("spans"),
    ).select("row.*", cleaned_col)
    return cleaned_df.withColumn(
        "text", when(col("text").isNotNull(), col(cleaned_col))
    ).drop(cleaned_col)
