"""Statistics for detecting short or repetitive texts, computed with built-in functions only and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickstrata.llm.batches import text_or_empty, unique_column_name

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 30


def _words(text: Column) -> Column:
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _window(words: Column, position: Column) -> list[Column]:
    return [
        words[position + offset if offset else position]
        for offset in range(_WINDOW_WORDS)
    ]


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return key(element).isin(
            *[key(get(sorted_array, index + offset)) for offset in (-1, 1)]
        )

    return F.filter(sorted_array, is_duplicate)


def _hashed_windows(words: Column) -> Column:
    """Pack each window's hash (high bits) and position into a long, then sort. Longs sort much faster than strings."""

    def pack_window(position: Column) -> Column:
        return shiftleft(xxhash64(*_window(words, position)), _POSITION_BITS).bitwiseOR(
            position
        )

    positions = when(
        size(words) >= _WINDOW_WORDS, sequence(lit(0), size(words) - _WINDOW_WORDS)
    )
    return sort_array(transform(coalesce(positions, array()), pack_window))


def _candidate_windows(words: Column, hashed_windows: Column) -> Column:
    """Return sorted (`phrase`, `place`) structs for the windows whose hash occurs more than once."""

    def unpack_window(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *_window(words, position)).alias("phrase"),
            position.alias("place"),
        )

    candidates = _filter_duplicate_keys(
        hashed_windows, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    return sort_array(transform(candidates, unpack_window))


def _count_repeated_words(candidates: Column) -> Column:
    def get_word_positions(window: Column) -> Column:
        return array(*[window["place"] + offset for offset in range(_WINDOW_WORDS)])

    repeated_windows = _filter_duplicate_keys(
        candidates, lambda window: window["phrase"]
    )
    return size(
        array_distinct(flatten(transform(repeated_windows, get_word_positions)))
    )


def with_text_statistics(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add statistics computed over the full `text`, splitting words on ASCII whitespace.

    Adds or replaces `n_words`, `word_chars` (code points in words), `n_symbols` (characters in #*$%&|<>), `n_dup_lines`
    (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in three-word windows that occur more than
    once) and `base_failed` (too few words, or too many repeated words).

    A null or empty text has all counts 0 and fails the check. Each row is evaluated independently.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("_words", "_lines", "_hashed", "_suspects", "_counts")
    ]
    words_col, lines_col, hashes_col, candidates_col, counts_col = temp_cols
    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    # A temporary column inlined into a lambda would be recomputed for every word. The optimizer does not inline it as
    # long as it is referenced more than once and no filter is pushed down through it.
    prepared = (
        docs.withColumns(
            {words_col: _words(text_or_empty()), lines_col: non_blank_lines}
        )
        .withColumn(hashes_col, _hashed_windows(col(words_col)))
        .withColumn(candidates_col, _candidate_windows(col(words_col), col(hashes_col)))
    )
    count_exprs = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL)),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(col(candidates_col)),
    }
    # This always-true condition is nondeterministic, which blocks predicate pushdown but lets unused counts be pruned.
    counts_array = when(
        spark_partition_id() >= 0, array(*count_exprs.values()).cast("array<long>")
    )
    with_counts = prepared.withColumn(counts_col, counts_array)
    with_stats = with_counts.withColumns(
        {name: col(counts_col)[index] for index, name in enumerate(count_exprs)}
    ).drop(*temp_cols)
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return with_stats.withColumn(
        "base_failed", (col("n_words") < min_words) | too_repetitive
    )
