"""Redact personal data and the terms that could disclose it.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016). A
protected entity c has information content -log p(c). A term t discloses log p(c, t) / (p(c) p(t)) of it, which is their
pointwise mutual information (PMI). Probabilities are the fractions of all documents that mention c, contain t, or do
both at any distance. Words inside a mention do not count as terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    log2,
    sha1,
    size,
    struct,
    try_divide,
    unhex,
)

from clickstrata.llm.batches import (
    Columns,
    map_chunks,
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from clickstrata.llm.personal_data import entity_of, find_personal_data
from clickstrata.llm.spans import SPANS_TYPE, Span, redact, rewrite
from clickstrata.operators.skew import lookup_join, skew_join
from clickstrata.sources.scratch import materialize

_WORD = re.compile(r"\w+")
_STEM_LENGTH = 3
_TERMS_PER_FLUSH = 400_000


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configuration of the protected entities and the disclosure threshold.

    Personal data is always protected, and `protected` adds names or phrases. A term is sanitized if it discloses at
    least `max_disclosure` of an entity's information content and co-occurs with it in at least `min_texts` distinct
    texts. Without this minimum support, every rare word would appear disclosive. `taxonomy` maps lowercase terms to
    generalizations. Other terms generalize to their first three characters plus an asterisk, e.g. 902* for a postal
    code.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    protected: tuple[str, ...] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def broader(self, term: str) -> str | None:
        """Return the generalization of a term, or None if it is too short to have one."""
        return self.taxonomy.get(term) or (
            term[:_STEM_LENGTH] + "*" if len(term) > _STEM_LENGTH else None
        )

    def terms_of(self, words: Iterable[str]) -> set[str]:
        """Return the lowercased words and their generalizations."""
        terms = set(map(str.lower, words))
        return terms.union(filter(None, map(self.broader, terms)))

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all protected entity mentions in a text."""
        spans = find_personal_data(text)
        if self.protected:
            names = "|".join(
                map(re.escape, sorted(self.protected, key=len, reverse=True))
            )
            spans += [
                Span("protected", *match.span())
                for match in re.finditer(rf"(?i)(?<!\w)({names})(?!\w)", text)
            ]
        return spans


def _gaps_between_mentions(
    text: str, mentions: list[Span]
) -> Iterator[tuple[int, int]]:
    cursor = 0
    for start, end in [*sorted(span[1:] for span in mentions), (len(text), len(text))]:
        yield cursor, start
        cursor = max(cursor, end)


def _words_outside_mentions(text: str, mentions: list[Span]) -> Iterator[re.Match]:
    return (
        word
        for gap in _gaps_between_mentions(text, mentions)
        for word in _WORD.finditer(text, *gap)
    )


def _extract_entities(policy: DisclosurePolicy, text: str) -> list[str]:
    return sorted({entity_of(text, span) for span in policy.mentions(text)})


def _extract_terms(policy: DisclosurePolicy, text: str) -> set[str]:
    """Return all terms in a text. Used for both joint and marginal counts so that their ratio is valid."""
    return policy.terms_of(
        set().union(
            *(
                _WORD.findall(text, *gap)
                for gap in _gaps_between_mentions(text, policy.mentions(text))
            )
        )
    )


def _sanitize_text(
    policy: DisclosurePolicy, text: str, disclosive_terms: set[str]
) -> tuple[str, list[Span]]:
    mentions = policy.mentions(text)
    generalized = []
    removed = []
    edits = []
    for word in _words_outside_mentions(text, mentions) if disclosive_terms else ():
        if (term := word[0].lower()) not in disclosive_terms:
            continue
        if (
            generalization := policy.broader(term)
        ) and generalization not in disclosive_terms:
            generalized.append(Span("generalized", *word.span()))
            edits.append((*word.span(), generalization))
        else:
            removed.append(Span("removed", *word.span()))
    sanitized = rewrite(
        text,
        edits
        + [(span.start, span.end, span.placeholder) for span in mentions + removed],
    )
    # Rescan: a number that failed validation because it ran into an adjacent one may now match on its own.
    while remaining_spans := find_personal_data(sanitized):
        sanitized = redact(sanitized, remaining_spans)
    return sanitized, mentions + generalized + removed


def _document_frequencies(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the document frequency of every `term` in the corpus."""

    def count_terms(chunks: Iterator[Columns]) -> Iterator[Columns]:
        counts = Counter()
        for (texts,) in chunks:
            for text in texts:
                counts.update(_extract_terms(policy, text))
            if len(counts) >= _TERMS_PER_FLUSH:
                yield list(counts), list(counts.values())
                counts.clear()
        yield list(counts), list(counts.values())

    partial_counts = map_chunks(
        docs.select(text_or_empty().alias("text")),
        count_terms,
        "term string, documents long",
    )
    return partial_counts.groupBy("term").agg(
        F.sum("documents").alias("term_documents")
    )


def _filter_rows_with_entities(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return `row`, `text_key` and `entities` for rows that mention an entity. No other rows are stored or shuffled."""
    with_entities = with_computed_columns(
        docs.select(struct("*").alias("row")),
        lambda texts: [[_extract_entities(policy, text) for text in texts]],
        "entities array<string>",
        text_or_empty("row.text"),
    )
    return materialize(
        with_entities.filter(size("entities") > 0).withColumn(
            "text_key", unhex(sha1("row.text"))
        )
    )


def _recurring_mentions(entity_rows: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return `text_key`, `copies`, `entity` and `entity_documents` for entities that meet the minimum support."""
    exploded = entity_rows.select("text_key", explode("entities").alias("entity"))
    mentions = materialize(
        exploded.groupBy("text_key", "entity").agg(count("*").alias("copies"))
    )
    entity_counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("entity_documents"), count("*").alias("texts")
    )
    recurring_entities = materialize(
        entity_counts.filter(col("texts") >= policy.min_texts).drop("texts")
    )
    return materialize(lookup_join(mentions, recurring_entities, ["entity"]))


def _disclosure_score(doc_count: int, joint_documents: Column) -> Column:
    information_content = log2(lit(doc_count) / col("entity_documents"))
    return try_divide(
        information_content + log2(joint_documents / col("term_documents")),
        information_content,
    )


def _build_candidate_pairs(
    docs: DataFrame, entity_rows: DataFrame, policy: DisclosurePolicy, doc_count: int
) -> DataFrame:
    """Return one row per distinct text and co-occurring `entity` and `term`, pruning pairs that cannot be disclosive.

    Disclosure is highest when a term occurs in all of an entity's documents, and this upper bound grows with the
    entity's document count. Terms whose bound is below the threshold for a text's most frequent entity are therefore
    pruned before the join that generates the pairs.
    """
    may_disclose = (
        _disclosure_score(doc_count, least("entity_documents", "term_documents"))
        >= policy.max_disclosure
    )
    mentions = _recurring_mentions(entity_rows, policy).filter(
        col("entity_documents") < doc_count
    )
    max_entity_counts = materialize(
        mentions.groupBy("text_key").agg(
            F.max("entity_documents").alias("entity_documents")
        )
    )
    distinct_texts = lookup_join(
        entity_rows.select("text_key", "row.text"), max_entity_counts, ["text_key"]
    ).dropDuplicates(["text_key"])
    tokenized = with_computed_columns(
        distinct_texts,
        lambda texts: [[list(_extract_terms(policy, text)) for text in texts]],
        "terms array<string>",
        text_or_empty(),
    )
    text_terms = materialize(tokenized.drop("text")).select(
        "text_key", "entity_documents", explode("terms").alias("term")
    )
    recurring_terms = _document_frequencies(docs, policy).filter(
        col("term_documents") >= policy.min_texts
    )
    candidate_terms = materialize(
        lookup_join(text_terms, recurring_terms, ["term"])
        .filter(may_disclose)
        .drop("entity_documents")
    )
    return skew_join(candidate_terms, mentions, ["text_key"]).filter(may_disclose)


def _select_disclosive_terms(
    candidates: DataFrame, policy: DisclosurePolicy, doc_count: int
) -> DataFrame:
    by_pair = candidates.groupBy("entity", "term", "entity_documents", "term_documents")
    pair_counts = by_pair.agg(
        F.sum("copies").alias("joint_documents"), count("*").alias("texts")
    )
    supported_pairs = pair_counts.filter(col("texts") >= policy.min_texts)
    scored_pairs = supported_pairs.withColumn(
        "disclosure", _disclosure_score(doc_count, col("joint_documents"))
    )
    return materialize(scored_pairs.filter(col("disclosure") >= policy.max_disclosure))


def find_disclosive_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the `entity` and `term` pairs that `sanitize` acts on, with their `disclosure` and counts, for review."""
    entity_rows = _filter_rows_with_entities(docs.select("text"), policy)
    doc_count = docs.count()
    return _select_disclosive_terms(
        _build_candidate_pairs(docs, entity_rows, policy, doc_count), policy, doc_count
    )


def sanitize(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    spans: str | None = None,
) -> DataFrame:
    """Return all rows, with protected entities in `text` replaced by placeholders such as [EMAIL].

    In texts that mention an entity, every occurrence of a term that discloses it is generalized, or removed if the
    generalization is also disclosive. Texts that mention no entity are unchanged.

    If `spans` is given, a column of that name lists the spans detected in the original text, ordered by kind and then
    start. The kinds are those of `personal_data`, followed by `protected`, `generalized` and `removed`.

    Null and empty texts are unchanged and have no spans. Duplicate rows are preserved, and count as documents but not
    as distinct texts. An entity mentioned in every document has zero information content, so no term discloses it.
    Other columns, including ids, pass through without being inspected. Empty input produces empty output.
    """
    entity_rows = _filter_rows_with_entities(docs, policy)
    doc_count = docs.count()
    candidates = _build_candidate_pairs(docs, entity_rows, policy, doc_count)
    disclosive_pairs = lookup_join(
        candidates,
        _select_disclosive_terms(candidates, policy, doc_count),
        ["entity", "term"],
        "left_semi",
    )
    terms_by_text = materialize(
        disclosive_pairs.groupBy("text_key").agg(collect_set("term").alias("telling"))
    )

    def sanitize_batch(
        texts: list[str], disclosive_terms: list[list[str] | None]
    ) -> Columns:
        return list(
            zip(
                *[
                    _sanitize_text(policy, text, set(terms or ()))
                    for text, terms in zip(texts, disclosive_terms)
                ]
            )
        )

    sanitized_col = unique_column_name(docs, "_clean")
    spans_col = unique_column_name(docs, "_found")
    joined = lookup_join(
        entity_rows.drop("entities"), terms_by_text, ["text_key"], "left"
    )
    schema = f"{sanitized_col} string, {spans_col} {SPANS_TYPE}"
    rewritten = with_computed_columns(
        joined, sanitize_batch, schema, col("row.text"), col("telling")
    )
    sanitized = (
        rewritten.select("row.*", sanitized_col, spans_col)
        .withColumn("text", col(sanitized_col))
        .drop(sanitized_col)
    )
    with_mentions = with_computed_columns(
        docs,
        lambda texts: [list(map(policy.mentions, texts))],
        f"{spans_col} {SPANS_TYPE}",
        text_or_empty(),
    )
    result = with_mentions.filter(size(spans_col) == 0).union(sanitized)
    return (result.withColumn(spans, col(spans_col)) if spans else result).drop(
        spans_col
    )
