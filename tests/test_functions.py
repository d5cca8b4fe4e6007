"""Unit tests for the type conversion, money, masking and JSON parsing functions."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Iterable
from decimal import Decimal

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, explode, expr, lit

from clickstrata.functions.convert import to_bigint, to_instant, to_int, to_price
from clickstrata.functions.json_fields import (
    json_object,
    string_elements,
    with_field_values,
    raw_fields,
)
from clickstrata.functions.masks import register_masks
from clickstrata.functions.money import mean_of, rate, to_money
from clickstrata.functions.times import utc
from tests.support import collect_dicts


def make_text_df(spark, texts: Iterable[str | None]) -> DataFrame:
    return spark.range(1).select(explode(lit(list(texts))).alias("text"))


def outcomes(
    spark, column_fn: Callable[[Column], Column], texts: Iterable[str | None]
) -> dict:
    result_df = make_text_df(spark, texts).withColumn("outcome", column_fn(col("text")))
    return {row["text"]: row["outcome"] for row in collect_dicts(result_df)}


CONVERSION_CASES = [
    (
        to_int,
        {" +7 ": 7, "-0": 0, "2147483647": 2**31 - 1},
        ["1.5", "two", "", "2147483648", "\t1", "1\n", "٣"],
    ),
    (to_bigint, {"2147483648": 2**31}, ["9223372036854775808", "1e3"]),
    (
        to_price,
        {" 5.10 ": 5.1, "-.5": -0.5, "1.25E1": 12.5},
        ["NaN", "Infinity", "$5.1", "5,1", "5d", "1e999", "0x1p3"],
    ),
    (
        to_instant,
        {
            "2024-02-29": utc(2024, 2, 29),
            " 2025-01-01 10:00:00 ": utc(2025, 1, 1, 10),
            "2025-01-01T00:00:00.000001+05:30": utc(2024, 12, 31, 18, 30, 0, 1),
        },
        [
            "2025-02-29",
            "2025",
            "2025-1-1",
            "2025-01-01T10:00",
            "2025-01-01T24:00:00",
            "2025-01-01T00:00:00.1234567Z",
        ],
    ),
]


@pytest.mark.parametrize(("convert", "readable", "unreadable"), CONVERSION_CASES)
def test_conversions_accept_only_valid_formats(spark, convert, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    assert outcomes(spark, convert, expected) == expected


def test_to_money_rounds_shortest_decimal_representation_half_up(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-0.125": Decimal("-0.13"),
        "1e16": None,
        "NaN": None,
        "Infinity": None,
    }
    assert (
        outcomes(spark, lambda text: to_money(text.cast("double")), expected)
        == expected
    )


def test_mean_rounds_to_six_decimal_places_then_to_cents(spark):
    means = outcomes(
        spark, lambda total: mean_of(total, lit(100_000)), ["499.94", "499.95"]
    )
    assert means == {"499.94": Decimal("0.00"), "499.95": Decimal("0.01")}


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [(1, 32, Decimal("0.0313")), (3, 0, 0), (10, 1, None)],
)
def test_rate(spark, part, whole, expected):
    assert spark.range(1).select(rate(lit(part), lit(whole))).first()[0] == expected


# All PII in these test cases is synthetic.
MASKING_CASES = {
    "mask_name": {"Ann Lee": "A***", "": "***", "\U0001f600x": "\U0001f600***"},
    "mask_email": {
        "ann@shop.example": "an***@shop.example",
        "a@b@c": "a***@b",
        "a@@b": "a***@",
        "@": "***@",
        "": "***",
    },
    "mask_credit_card": {
        "0000-0000-0000-1234": "****-****-****-1234",
        "12": "****-****-****-12",
    },
    "mask_ip": {
        "10.1.2.3": "10.XXX.XXX.3",
        "1.2.3.4.5": "1.XXX.XXX.4",
        "...": ".XXX.XXX.",
        "1.2.3": "***",
        "": "***",
    },
    "mask_user_id": {"USR_123": "USR_***23", "USR_7": "USR_***_7", "": "USR_***"},
}


@pytest.mark.parametrize("mask", MASKING_CASES)
def test_masks_are_callable_from_sql(spark, mask):
    register_masks(spark)
    expected = {**MASKING_CASES[mask], None: None}
    assert outcomes(spark, lambda text: call_function(mask, text), expected) == expected


def parse_texts(spark, texts: Iterable[str]) -> dict:
    return dict(with_field_values(make_text_df(spark, texts), "text").collect())


def test_json_parsing_preserves_raw_values_and_keeps_last_duplicate_key(spark):
    expected = {
        '{"a":1.50,"b":1E2,"c":-0,"d":12345678.5}': {
            "a": "1.50",
            "b": "1E2",
            "c": "-0",
            "d": "12345678.5",
        },
        ' { "a" : { "x" : [1, "]}"] } , "b":"\\u00e9\\"" } ': {
            "a": '{ "x" : [1, "]}"] }',
            "b": 'é"',
        },
        '{"a":1,"a":null,"b":true,"\\u0062":"x"}': {"a": None, "b": "x"},
        '{"a":"back\\\\","b":"\\"c\\":1"}': {"a": "back\\", "b": '"c":1'},
        "{}": {},
    }
    assert parse_texts(spark, expected) == expected


def test_malformed_or_non_object_json_parses_to_null(spark):
    invalid_lines = [
        "",
        "17",
        "null",
        "[{}]",
        '{"a":1',
        '{"a":1}x',
        '{"a":1}{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid_lines += [
        '{"a":[1,]}',
        '{"a":[{]}}',
        '{"a":[[1]}',
        '{"a":[1]]}',
        '{"a":{"b":x}}',
        '{"a":[1]}[2]',
        '{"a":["\\q"]}',
    ]
    assert parse_texts(spark, invalid_lines) == dict.fromkeys(invalid_lines)


def test_random_json_objects_round_trip(spark):
    rng = random.Random(1)

    def generate_string() -> str:
        return "".join(rng.choices('ab"\\{}[]:, \né\U0001f600', k=rng.randrange(5)))

    def generate_object(depth: int) -> dict:
        nested = (
            [
                generate_object(depth - 1),
                [generate_object(depth - 1), generate_string()],
            ]
            if depth
            else []
        )
        return {
            generate_string(): rng.choice(
                [generate_string(), rng.random(), -3, True, None, *nested]
            )
            for _ in range(rng.randrange(4))
        }

    lines = [
        json.dumps(
            generate_object(3), ensure_ascii=bool(index % 2), indent=index % 3 or None
        )
        for index in range(300)
    ]
    lines.append(json.dumps({"long": '"\\' * 50_000, "wide": list(range(50_000))}))
    reserialized = outcomes(
        spark, lambda _: expr(json_object(raw_fields("text"))), lines
    )
    assert [json.loads(reserialized[line]) for line in lines] == [
        json.loads(line) for line in lines
    ]


@pytest.mark.parametrize("depth", [65, 500, 20_000])
def test_json_parsing_supports_arbitrary_nesting_depth(spark, depth):
    nested = '[{"k":' * depth + '"]}"' + "}]" * depth
    line = f'{{"a":{nested},"b":"x"}}'
    assert parse_texts(spark, [line, line[:-1]]) == {
        line: {"a": nested, "b": "x"},
        line[:-1]: None,
    }


def test_string_elements_extracts_only_top_level_strings_from_valid_arrays(spark):
    expected = {' ["a", 1, ["b"], {"c":"d"}, null, "\\u00e9]"] ': ["a", "é]"], "[]": []}
    expected |= dict.fromkeys(
        ['"a"', '{"a":["b"]}', '["a"', '["a"] x', '["a"],"":["b"]', None]
    )
    assert (
        outcomes(spark, lambda _: expr(string_elements("text")), expected) == expected
    )
