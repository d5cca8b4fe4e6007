"""Tests for credential detection against reference regexes and pairwise linking. All credentials are fake."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit

from clickstrata.llm.credentials import (
    STRONG_KINDS,
    find_credentials,
    redact_credentials,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    with_conflicting_columns,
)

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
RANDOM_SECRET = "mAdeUp9/Secret7+QxZ4vLk2Pw8nJt"


def detect_credentials(
    spark, texts: list[str], **options: int
) -> list[list[tuple[str, str]]]:
    rows = (
        find_credentials(make_corpus_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, rows)
    ]


def reference_strong_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_findings_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "toKen",
        "api_key",
        "passwd",
        "secret=",
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        "1" * 16,
    ]
    fragments += [*"=: '\"\n-x\U0001f600"]
    rows = [
        *[(index, "".join(rng.choices(fragments, k=40))) for index in range(400)],
        *EDGE_CASE_ROWS,
    ]
    results = find_credentials(
        with_conflicting_columns(make_corpus_df(spark, rows))
    ).collect()
    strong_findings = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind in STRONG_KINDS])
        for row in results
    ]
    assert sort_rows(strong_findings) == sort_rows(
        (doc_id, reference_strong_spans(text or "")) for doc_id, text in rows
    )
    assert {kind for _, spans in strong_findings for kind, *_ in spans} == set(
        STRONG_KINDS
    )


def test_weak_matches_require_complementary_match(spark):
    expected = {
        f"checksum {RANDOM_SECRET}": [],
        "user=ann host=db.example": [],
        "pwd=abc and pass: def": [],
        "user=ann\n\npwd=abc": [],
        "user=ann" + " filler" * 50 + " pwd=abc": [],
        "user=ann\npwd=abc": [("identifier", "ann"), ("weak_secret", "abc")],
        f"{ACCESS_ID} {RANDOM_SECRET}": [
            ("access", ACCESS_ID),
            ("weak_secret", RANDOM_SECRET),
        ],
        "token=madeup123 at https://api.example/v1": [
            ("assign", "token=madeup123"),
            ("endpoint", "api.example"),
        ],
        "db://ann:abc@db.example:54": [
            ("identifier", "ann"),
            ("weak_secret", "abc"),
            ("endpoint", "db.example:54"),
        ],
    }
    assert detect_credentials(spark, list(expected)) == list(expected.values())


def test_links_matches_across_entire_config_block(spark):
    config_lines = "".join(f"option_{index} = {index}\n" for index in range(300))
    linked_findings = [("identifier", "ann"), ("weak_secret", "abc")]
    # These config values and credentials are fake.
    expected = {
        f"user=ann\n{config_lines}pwd=abc": linked_findings,
        f'export DB_USER=ann\r\n# Tuning\r\n{config_lines}  "pwd": "abc",': linked_findings,
        f"user=ann\n{config_lines}\npwd=abc": [],
        f"user=ann\n{config_lines}Some prose in between\npwd=abc": [],
        f"user=ann\n{config_lines}host=db.example": [],
        f"user={RANDOM_SECRET}\n{config_lines}": [],
    }
    assert detect_credentials(spark, list(expected)) == list(expected.values())


@pytest.mark.usefixtures("as_if_large")
def test_interval_join_links_only_matches_within_max_distance(spark):
    cases = [(offset, gap) for offset in range(14) for gap in range(10, 16)]
    texts = [
        " " * offset + "uid=" + "z" * (1 + 3 * offset) + " " * (gap - 4) + "pwd=b"
        for offset, gap in cases
    ]
    assert [len(spans) for spans in detect_credentials(spark, texts, reach=12)] == [
        2 * (gap <= 12) for _, gap in cases
    ]


def test_does_not_link_matches_across_rows_with_same_id(spark):
    rows = [
        (1, "user=ann"),
        (1, "          pwd=abc"),
        (None, "user=ann"),
        (None, "          pwd=abc"),
    ]
    assert [
        row.spans for row in find_credentials(make_corpus_df(spark, rows)).collect()
    ] == [[]] * 4


def test_detects_all_credentials_in_long_list(spark):
    assert len(detect_credentials(spark, ["user=ann pwd=abc\n" * 5000])[0]) == 10_000


def test_redaction_replaces_findings_and_preserves_other_data(spark):
    redacted_by_text = {
        "db://ann:abc@db.example:54 \U0001f600": "db://[IDENTIFIER]:[WEAK_SECRET]@[ENDPOINT] \U0001f600",
        f"\U0001f600 token={'0a' * 16} and {ACCESS_ID}.": "\U0001f600 [ASSIGN] and [ACCESS].",
        "user=ann host=db.example": "user=ann host=db.example",
    }
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*enumerate(redacted_by_text), *EDGE_CASE_ROWS] * 2)
    ).withColumn("given", lit(1))
    redacted_df = redact_credentials(docs_df)
    expected = [*enumerate(redacted_by_text.values()), *EDGE_CASE_ROWS] * 2
    assert redacted_df.dtypes == docs_df.dtypes
    assert sort_rows(
        redacted_df.filter("spans = 'mine'").select("doc_id", "text").collect()
    ) == sort_rows(expected)
    assert redact_credentials(make_corpus_df(spark, [])).collect() == []
