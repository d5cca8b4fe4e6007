"""Tests for text statistics and frequent line removal against pure Python reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickstrata.llm.line_frequency import LineThresholds, remove_frequent_lines
from clickstrata.llm.text_statistics import with_text_statistics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_corpus_df,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LIMITS = LineThresholds(
    max_documents=6,
    max_host_share=0.5,
    min_documents=3,
    min_kept_share=0.5,
    min_kept_chars=4,
)


def make_corpus_with_source(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, doc_id="int64", text="string", source="string")
    )


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *base_counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b\n",
        "#|",
        "\U0001f600",
        "\n",
        "\t",
        "\r\n",
        " ",
        "c ",
        "d ",
    ]
    rows = [(index, "".join(rng.choices(fragments, k=index))) for index in range(200)]
    rows += [*EDGE_CASE_ROWS, (1, generate_text(1, 200_000)), (2, "same\n" * 100_000)]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    results = (
        with_text_statistics(with_conflicting_columns(make_corpus_df(spark, rows)))
        .select(*columns)
        .collect()
    )
    assert sort_rows(results) == sort_rows(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize("use", ["select", "where"])
def test_long_text_statistics_run_in_linear_time_in_projection_and_filter(spark, use):
    stats_df = with_text_statistics(make_corpus_df(spark, [(1, "same " * 200_000)]))
    if use == "select":
        assert stats_df.select("n_repeat_words").first()[0] == 200_000
    else:
        assert stats_df.where("base_failed").select("doc_id").first()[0] == 1


@pytest.mark.usefixtures("as_if_large")
def test_removes_frequent_lines_and_flags_depleted_documents(spark):
    rng = random.Random(1)
    hosts = ["hot"] * 30 + ["small", None]
    lines_by_host = {"hot": VOCABULARY, "small": VOCABULARY[:8], None: VOCABULARY[:6]}
    rows = [
        (index, host := rng.choice(hosts), rng.choices(lines_by_host[host], k=5))
        for index in range(150)
    ]
    doc_frequency = Counter(
        (host, line) for _, host, lines in rows for line in set(lines)
    )
    docs_per_host = Counter(host for _, host, _ in rows)
    expected = []
    for doc_id, host, lines in rows:
        retained_lines = [
            line
            for line in lines
            if doc_frequency[host, line] <= min(6, max(2, docs_per_host[host] / 2))
        ]
        is_depleted = retained_lines != lines and len("".join(retained_lines)) < max(
            4, len("".join(lines)) / 2
        )
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines) - len(retained_lines),
                is_depleted,
            )
        )

    docs_df = make_corpus_with_source(
        spark, [(doc_id, "\n".join(lines), host) for doc_id, host, lines in rows]
    )
    result_df = remove_frequent_lines(docs_df, limits=LIMITS).select(
        "doc_id", "clean_text", "n_removed_lines", "depleted"
    )
    assert (
        sort_rows(result_df.collect()) == sort_rows(expected)
        and len({row[2:] for row in expected}) > 4
    )


def test_compares_normalized_lines_per_host(spark):
    footers = ["Page 1 of 20", "  PAGE 2\tof 3.\r", "page 13 of 20!"]
    rows = [
        (index, f"{word}\n\n{footer}", "a")
        for index, (word, footer) in enumerate(zip(VOCABULARY, footers))
    ]
    result_df = remove_frequent_lines(
        make_corpus_with_source(spark, [*rows, (3, footers[0], "b")]), limits=LIMITS
    ).orderBy("doc_id")
    assert [row.clean_text for row in result_df.collect()] == [
        *[f"{word}\n" for word in VOCABULARY[:3]],
        footers[0],
    ]


def test_preserves_text_of_edge_case_and_duplicate_rows(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] * 7
    result_df = remove_frequent_lines(
        make_corpus_with_source(spark, rows), limits=LIMITS
    ).select("doc_id", "clean_text", "depleted")
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, text, False) for doc_id, text, _ in rows
    )


def test_unused_statistics_are_pruned_from_plan(spark):
    assert "sort_array" not in get_physical_plan(
        with_text_statistics(make_corpus_df(spark, [(1, "a")])).select("doc_id", "text")
    )


def test_plan_contains_no_python_udfs(spark):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "'a' AS source"
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(remove_frequent_lines(with_text_statistics(docs_df))),
    )
