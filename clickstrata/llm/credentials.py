"""Detect and redact credentials, including multi-part ones whose components look harmless in isolation.

A credential has up to three components: an identifier, a secret and an endpoint. Strong candidates are always
reported. Weak candidates, such as a short password, a user name or a URL, are reported only if an interval join finds a
complementary candidate nearby in the same paragraph: a secret for an identifier or endpoint, and either of those for a
secret. Within a config block (two or more consecutive setting lines), candidates are paired regardless of distance.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from clickstrata.llm.batches import (
    Columns,
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from clickstrata.llm.spans import Span, redact
from clickstrata.sources.scratch import materialize

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "weak_secret", "endpoint")
SECRET_KINDS = ("assign", "hex", "weak_secret")

# Maximum number of characters between two linked candidates outside a config block.
MAX_LINK_DISTANCE = 256

MIN_ASSIGNED_LENGTH = 8
MIN_RANDOM_LENGTH = 20
MIN_ENTROPY_BITS_PER_CHARACTER = 3.5

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT = re.compile(
    rf"(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
    _IGNORE_CASE_FLAGS,
)
_LINE_WITH_SETTING = re.compile(r"^[^\n:=]*+[:=].*", re.MULTILINE)
_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_TOKEN_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
_VALUE = r"""[^\s"',;&]+"""
_WEAK_PATTERNS = tuple(
    re.compile(pattern, _IGNORE_CASE_FLAGS)
    for pattern in (
        rf"(?:user(?:_?name)?|login|uid|(?:account|client|app|key)_?s?id){_ASSIGNMENT_OPERATOR}(?P<identifier>{_VALUE})",
        rf"(?:pass(?:word|wd|phrase)?|pwd|secret|token|[_-]key|apikey){_ASSIGNMENT_OPERATOR}(?P<weak_secret>{_VALUE})",
        rf"(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z]+://)(?P<endpoint>{_VALUE})",
        r"://(?:(?P<identifier>[^\s:/@]+):(?P<weak_secret>[^\s/@]+)@)?(?P<endpoint>[a-z0-9.-]*[a-z0-9](?::[0-9]+)?)",
    )
)
_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
_SETTING_LINE = r"""[ \t{,-]*+(?:(?:export|set|env|const|let|var)[ \t]++)?["']?[\w.$/\[\]-]++["']?[ \t]*+[:=].*+"""
# Comments, section names, list items and lone brackets don't end a block.
_NEUTRAL_LINE = rf"(?!{_SETTING_LINE})[ \t]*+(?:[#;{{}}\[\]-]|//).*+"
_SETTING_BLOCK = re.compile(
    rf"(?im)^{_SETTING_LINE}(?:(?:\n{_NEUTRAL_LINE})*+\n{_SETTING_LINE})++"
)


def _has_high_entropy(token: str) -> bool:
    if (
        len(token) < MIN_RANDOM_LENGTH
        or token in (token.lower(), token.upper())
        or not any(map(str.isdigit, token))
    ):
        return False
    probabilities = [count / len(token) for count in Counter(token).values()]
    return (
        -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS_PER_CHARACTER
    )


def _find_candidate_spans(text: str) -> Iterator[Span]:
    for token in _LONG_TOKEN.finditer(text):
        for kind, pattern in _TOKEN_PATTERNS.items():
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *token.span())
            )
        if _has_high_entropy(token[0]):
            yield Span("weak_secret", *token.span())
    for line in _LINE_WITH_SETTING.finditer(text) if ":" in text or "=" in text else ():
        assignments = _ASSIGNMENT.finditer(text, *line.span())
        yield from (
            Span("assign", *match.span())
            for match in assignments
            if len(match[2]) >= MIN_ASSIGNED_LENGTH
        )
        for match in (
            match
            for pattern in _WEAK_PATTERNS
            for match in pattern.finditer(text, *line.span())
        ):
            yield from (
                Span(kind, *match.span(kind))
                for kind, value in match.groupdict().items()
                if value
            )


def _find_paired_in_blocks(text: str, candidates: list[Span]) -> Iterator[Span]:
    """Yield candidates that share a config block with a non-overlapping complementary candidate.

    `candidates` must be sorted by start offset.
    """
    starts = [span.start for span in candidates]
    for block in _SETTING_BLOCK.finditer(text) if len(candidates) > 1 else ():
        block_spans = candidates[
            bisect_left(starts, block.start()) : bisect_left(starts, block.end())
        ]
        groups = [
            [span for span in block_spans if (span.kind in SECRET_KINDS) == is_secret]
            for is_secret in (False, True)
        ]
        for spans, complements in (groups, groups[::-1]) if all(groups) else ():
            first_end, last_start = (
                min(span.end for span in complements),
                complements[-1].start,
            )
            yield from (
                span
                for span in spans
                if first_end <= span.start or span.end <= last_start
            )


def _extract_candidates(text: str) -> list[tuple[str, int, int, int, bool]]:
    """Return the candidate spans, excluding weak candidates contained in a strong one.

    Each span includes its paragraph index and whether it is already confirmed: strong, or paired in a config block.
    """
    sorted_spans = sorted(
        set(_find_candidate_spans(text)),
        key=lambda span: (span.start, span.kind in WEAK_KINDS, span),
    )
    paragraph_breaks = (
        [match.end() for match in _PARAGRAPH_BREAK.finditer(text)]
        if sorted_spans
        else []
    )
    candidates, max_strong_end = [], 0
    for span in sorted_spans:
        if span.kind in STRONG_KINDS:
            max_strong_end = max(max_strong_end, span.end)
        elif span.end <= max_strong_end:
            continue
        candidates.append(span)
    confirmed = {
        *_find_paired_in_blocks(text, candidates),
        *(span for span in candidates if span.kind in STRONG_KINDS),
    }
    return [
        (*span, bisect_right(paragraph_breaks, span.start), span in confirmed)
        for span in candidates
    ]


def _link_weak_candidates(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Return unconfirmed candidates that have a complementary one within `reach` characters in the same paragraph.

    The interval join buckets offsets into ranges of `reach + 1` characters, so each bucket has only a few candidates.
    """

    def explode_buckets(df: DataFrame, margin: int) -> DataFrame:
        first_bucket, last_bucket = (
            floor(offset / (reach + 1))
            for offset in (col("start") - margin, col("end") + margin)
        )
        bucketed_df = df.withColumn(
            "stretch", explode(sequence(first_bucket, last_bucket))
        )
        return bucketed_df.withColumn("is_secret", col("kind").isin(*SECRET_KINDS))

    weak_df = explode_buckets(candidates_df.filter(~col("certain")), 0).alias("weak")
    gap = greatest(
        col("other.start") - col("weak.end"), col("weak.start") - col("other.end")
    )
    key_conditions = [
        col(f"weak.{name}") == col(f"other.{name}")
        for name in ("row", "scope", "stretch")
    ]
    link_conditions = [
        col("weak.is_secret") != col("other.is_secret"),
        gap.between(0, reach),
    ]
    return weak_df.join(
        explode_buckets(candidates_df, reach).alias("other"),
        [*key_conditions, *link_conditions],
        "left_semi",
    )


def _sort_spans(candidates: Column) -> Column:
    kind_order = lit([*STRONG_KINDS, *WEAK_KINDS])

    def add_sort_key(candidate: Column) -> Column:
        span = struct(*[candidate[field].alias(field) for field in Span._fields])
        return struct(
            candidate["start"],
            array_position(kind_order, candidate["kind"]),
            span.alias("span"),
        )

    return sort_array(transform(candidates, add_sort_key))["span"]


def _with_candidates(df: DataFrame, text: str) -> DataFrame:
    schema = "parts array<struct<kind string, start long, end long, scope long, certain boolean>>"
    return with_computed_columns(
        df,
        lambda texts: [list(map(_extract_candidates, texts))],
        schema,
        text_or_empty(text),
    )


def _with_spans(scanned_df: DataFrame, reach: int) -> DataFrame:
    """Add a `spans` column with each row's confirmed and linked candidates from `parts`."""
    indexed_df = materialize(
        scanned_df.withColumn("row", monotonically_increasing_id())
    )
    linked_df = _link_weak_candidates(indexed_df.select("row", inline("parts")), reach)
    linked_by_row_df = linked_df.groupBy("row").agg(
        collect_set(struct(*Span._fields, "scope", "certain")).alias("linked")
    )
    confirmed = F.filter("parts", lambda candidate: candidate["certain"])
    findings = concat(confirmed, coalesce("linked", array()))
    return indexed_df.join(linked_by_row_df, "row", "left").withColumn(
        "spans", _sort_spans(findings)
    )


def find_credentials(docs_df: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's `doc_id` and `spans`, the credentials found in its full `text`, sorted by start and then kind.

    The strong kinds are `assign` (a key such as password or token with a value of 8 or more characters; the span
    includes the key), `access` (a cloud access key ID) and `hex` (32 or more lowercase hexadecimal digits). Spans of
    different kinds may overlap. The weak kinds are `identifier`, `weak_secret` and `endpoint`.

    Null or empty text has no spans. Rows are processed independently, even if their IDs are null or duplicated. Other
    columns are ignored, and empty input produces empty output.
    """
    scanned_df = _with_candidates(docs_df.select("doc_id", "text"), "text").drop("text")
    return _with_spans(scanned_df, reach).select("doc_id", "spans")


def redact_credentials(docs_df: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return all rows, replacing the spans that `find_credentials` detects in `text` with placeholders like [ACCESS].

    Only rows with candidates are materialized and joined; a second scan passes the rest through. Null and empty texts
    are preserved, as are duplicate rows and all other columns. Empty input produces empty output.
    """

    def redact_batch(texts: list[str], spans: list[list[dict]]) -> Columns:
        return [
            [
                redact(text, (Span(**span) for span in doc_spans))
                for text, doc_spans in zip(texts, spans)
            ]
        ]

    scanned_df = _with_candidates(
        docs_df.select(struct("*").alias("given")), "given.text"
    )
    redacted_col = unique_column_name(docs_df, "_clean")
    flagged_df = _with_spans(scanned_df.filter(size("parts") > 0), reach)
    rewritten_df = with_computed_columns(
        flagged_df,
        redact_batch,
        f"{redacted_col} string",
        col("given.text"),
        col("spans"),
    )
    redacted_df = (
        rewritten_df.select("given.*", redacted_col)
        .withColumn("text", col(redacted_col))
        .drop(redacted_col)
    )
    return scanned_df.filter(size("parts") == 0).select("given.*").union(redacted_df)
