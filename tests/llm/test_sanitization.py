"""Test PII detection against reference regexes and disclosure scores against direct counts. All PII is synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstrata.llm.personal_data import find_personal_data
from clickstrata.llm.sanitization import (
    DisclosurePolicy,
    sanitize,
    find_disclosive_terms,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_corpus_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

CARD = "4111111111111111"
FRAGMENTS = [
    *"a_@.-+ (0\n٣",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111",
    "1111 1111",
    CARD,
    "+49 30",
    "é",
]
BACKGROUND_DOCUMENTS = [
    (index, generate_text(index, 30) + " linger") for index in range(100, 300)
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def sanitize_texts(
    spark, texts: list[str], policy: DisclosurePolicy = DisclosurePolicy()
) -> list[str]:
    result = dict(
        sanitize(
            make_corpus_df(spark, [*enumerate(texts), *BACKGROUND_DOCUMENTS]), policy
        ).collect()
    )
    assert all(result[doc_id] == text for doc_id, text in BACKGROUND_DOCUMENTS)
    return [result[index] for index in range(len(texts))]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_pii_spans_match_reference_regexes(text):
    assert find_personal_data(text) == reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "+1", " @a.b", "a@"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert find_personal_data(unit * 200_000 + " 9" + "9" * 5000 + ".1.1.1") == []


def test_disclosive_terms_are_generalized_or_removed_when_entity_is_present(spark):
    texts = [
        f"{word} ann@shop.example Lindenweg Quixby {generate_text(1, 20)} quixby"
        for word in VOCABULARY[:12]
    ]
    expected = [
        f"{word} [EMAIL] lin* [REMOVED] {generate_text(1, 20)} [REMOVED]"
        for word in VOCABULARY[:12]
    ]
    assert sanitize_texts(spark, [*texts, "Quixby alone"]) == [
        *expected,
        "Quixby alone",
    ]


@pytest.mark.parametrize("near", [0, 3])
def test_disclosive_term_is_redacted_regardless_of_distance_from_entity(spark, near):
    templates = ["{body} {name} {email}"] * near + ["{name} {body} {email}"] * (
        10 - near
    )

    def render_texts(**fields: str) -> list[str]:
        return [
            template.format(body=generate_text(seed, 40), **fields)
            for seed, template in enumerate(templates)
        ]

    actual = sanitize_texts(
        spark, render_texts(name="Quixby", email="ann@shop.example")
    )
    assert actual == render_texts(name="[REMOVED]", email="[EMAIL]")


def test_name_contained_in_email_address_is_still_disclosive(spark):
    texts = [
        f"{'Quixby' * (index < 3)} {word} quixby@shop.example"
        for index, word in enumerate(VOCABULARY[:10])
    ]
    expected = [
        f"{'[REMOVED]' * (index < 3)} {word} [EMAIL]"
        for index, word in enumerate(VOCABULARY[:10])
    ]
    assert sanitize_texts(spark, texts) == expected


def test_pruning_preserves_disclosive_terms_in_long_multi_entity_texts(spark):
    rng, policy, docs = random.Random(2), DisclosurePolicy(max_disclosure=0.6), []
    for seed in range(150):
        people = {int(rng.expovariate(0.1)) for _ in range(rng.randrange(4))}
        correlated_terms = [
            f"w{person}" for person in sorted(people) if rng.random() < 0.7
        ]
        words = [
            *correlated_terms,
            f"w{rng.randrange(60)}",
            *generate_text(seed, 40).split(),
        ]
        docs += [
            (words, ["10.0.1.1", *(f"10.0.0.{person}" for person in people)])
        ] * rng.choice([1, 1, 3])
    texts = [" ; ".join(words + ips) for words, ips in docs]
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for index, (words, ips) in enumerate(docs):
        for doc_ids in [
            *(docs_by_term[term] for term in policy.terms_of(words)),
            *(docs_by_entity[ip] for ip in ips[1:]),
        ]:
            doc_ids.add(index)
    scores = {
        (f"ip:{ip}", term): 1
        + math.log(len(entity_docs & term_docs) / len(term_docs))
        / math.log(len(docs) / len(entity_docs))
        for ip, entity_docs in docs_by_entity.items()
        for term, term_docs in docs_by_term.items()
        if len({texts[index] for index in entity_docs & term_docs}) >= policy.min_texts
    }
    expected = {
        pair: score for pair, score in scores.items() if score >= policy.max_disclosure
    }
    actual = find_disclosive_terms(
        make_corpus_df(spark, enumerate(texts)), policy
    ).collect()
    assert len(expected) > 15 and {
        (row.entity, row.term): row.disclosure for row in actual
    } == pytest.approx(expected)


def test_named_entities_are_protected_with_a_taxonomy(spark):
    policy = DisclosurePolicy(protected=("grey fever",), taxonomy={"zovirin": "linger"})
    texts = [f"{word} Grey Fever, Zovirin" for word in VOCABULARY[:3]]
    assert sanitize_texts(spark, texts, policy) == [
        f"{word} [PROTECTED], linger" for word in VOCABULARY[:3]
    ]


def test_duplicate_texts_count_once_toward_min_support(spark):
    assert (
        sanitize_texts(spark, ["ann@shop.example Quixby"] * 5) == ["[EMAIL] Quixby"] * 5
    )


def test_card_number_exposed_by_redaction_is_also_redacted(spark):
    assert sanitize_texts(spark, [f"10.1.2.173 {CARD}"]) == ["[IP] [CARD]"]


@pytest.mark.usefixtures("as_if_large")
def test_disclosure_equals_pmi_normalized_by_entity_information_content(spark):
    rng, texts = random.Random(1), []
    for _ in range(400):
        person = rng.choice([0, 0, 0, 1, 2, 3, None, None])
        words = rng.sample(VOCABULARY[:10], 3) + rng.sample(
            VOCABULARY[20 * (person or 0) :][:5], 2
        )
        texts.append(
            " ".join(words if person is None else [*words, f"10.0.0.{person}"])
        )
    cooccurrences = defaultdict(list)
    for text in (text for text in texts if "10." in text):
        for term in set(text.split()[:-1]):
            cooccurrences[text.split()[-1], term].append(text)

    def probability(word: str) -> float:
        return sum(word in text.split() for text in texts) / len(texts)

    def compute_disclosure(entity: str, term: str) -> float:
        return math.log(
            len(cooccurrences[entity, term])
            / 400
            / probability(entity)
            / probability(term)
        ) / -math.log(probability(entity))

    supported_pairs = [
        pair for pair, pair_texts in cooccurrences.items() if len(set(pair_texts)) >= 3
    ]
    expected = {
        (f"ip:{pair[0]}", pair[1]): compute_disclosure(*pair)
        for pair in supported_pairs
        if compute_disclosure(*pair) >= 0.1
    }
    actual = find_disclosive_terms(
        make_corpus_df(spark, enumerate(texts)),
        DisclosurePolicy(max_disclosure=0.1, min_texts=3),
    ).collect()
    assert len(expected) > 15 and {
        (row.entity, row.term): row.disclosure for row in actual
    } == pytest.approx(expected)


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    rows = [*EDGE_CASE_ROWS, *[(None, "\U0001f600 +1 (555) 010-0000")] * 2]
    expected_df = with_conflicting_columns(
        make_corpus_df(spark, [*EDGE_CASE_ROWS, *[(None, "\U0001f600 [PHONE]")] * 2])
    )
    result_df = sanitize(with_conflicting_columns(make_corpus_df(spark, rows)))
    assert result_df.columns == expected_df.columns and sort_rows(
        result_df.collect()
    ) == sort_rows(expected_df.collect())


def test_entity_in_every_document_has_no_disclosive_terms(spark):
    result_df = sanitize(
        make_corpus_df(
            spark, [(index, f"quixby {index} a@b.example") for index in range(4)]
        ),
        spans="spans",
    )
    assert [list(map(tuple, row.spans)) for row in result_df.collect()] == [
        [("email", 9, 20)]
    ] * 4
