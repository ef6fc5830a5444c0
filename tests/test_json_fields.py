"""Tests for strict JSON parsing and type casting. Malformed documents are synthetic."""

from decimal import Decimal

import pytest

from starwake.functions.json_fields import (
    matches_wire_schema,
    json_or_raw,
    parse_row_image,
    with_quoted_numbers,
)
from starwake.functions.sql import quoted
from starwake.model.entities import Field
from tests.support.rows import parse_utc, evaluate_expression

VALID_VALUES = {
    "bigint": {"7": 7, '"-7"': -7, "9223372036854775807": 2**63 - 1},
    "smallint": {"32767": 32767, '"-32768"': -32768},
    "decimal(19,4)": {
        '"12.5"': Decimal("12.5"),
        '"-1.00005"': Decimal("-1.0001"),
        "1e2": Decimal(100),
        "123456789012345.6789": Decimal("123456789012345.6789"),
        "0.000049999999999999999999": Decimal(0),
    },
    "float": {"0.25": 0.25, '"0.5"': 0.5, "1": 1.0},
    "boolean": {"true": True, '"false"': False},
    "timestamp": {
        "-1": parse_utc("1969-12-31 23:59:59.999"),
        '"1740787200000"': parse_utc("2025-03-01"),
        "253402300799999": parse_utc("9999-12-31 23:59:59.999"),
    },
    "string": {
        '" a\\tb "': " a\tb ",
        '""': "",
        "true": "true",
        '"\\"V\\":1.50"': '"V":1.50',
    }
    | {number: number for number in ("12", "555.1200", "12E3", "-0", "1e999")},
}

INVALID_VALUES = {
    "bigint": [
        "1.0",
        '"1.5"',
        "9223372036854775808",
        '""',
        '"x"',
        "true",
        "[1]",
        '" 1"',
    ],
    "smallint": ["32768", '"40000"', "2.5"],
    "decimal(19,4)": ['"1,5"', '"999999999999999.99995"', '"NaN"', '""', '"12 "'],
    "float": ['"NaN"', '"Infinity"', "1e99", '"1f"'],
    "boolean": ['"TRUE"', "1", '"yes"'],
    "timestamp": ["253402300800000", "-62135596800001", "1.5", '"2025-03-01"'],
    "string": [],
}


@pytest.mark.parametrize("kind", VALID_VALUES)
def test_values_are_cast_or_nulled_without_affecting_other_fields(spark, kind):
    expected = {
        **VALID_VALUES[kind],
        **dict.fromkeys(INVALID_VALUES[kind]),
        "null": None,
    }
    fields = [Field("V", "v", kind), Field("Next", "next", "bigint")]
    documents = [f'{{"V": {text}, "Next": 1}}' for text in expected]
    expr = f"struct({parse_row_image('text', fields)} AS image, {matches_wire_schema('text', fields)} AS regular)"
    actual = dict(
        zip(expected, evaluate_expression(spark, expr, documents), strict=True)
    )
    assert {text: row["image"] for text, row in actual.items()} == {
        t: {"v": v, "next": 1} for t, v in expected.items()
    }
    assert not any(actual[text]["regular"] for text in INVALID_VALUES[kind])


def test_row_image_requires_single_complete_object(spark):
    invalid_images = [
        None,
        "",
        "null",
        "7",
        '"x"',
        '[{"V":1}]',
        '{"V":1',
        '{"V":1} x',
        '{"V":1}{"V":2}',
        "{'V':1}",
    ]
    valid_images = {
        "{}": None,
        ' {"v":2,"Other":{"V":3},"V":1}\n': 1,
        '{"V":1,"V":2}': 2,
        '{"corrupt":"x","V":4}': 4,
    }
    actual = evaluate_expression(
        spark,
        parse_row_image("text", [Field("V", "v", "bigint")]),
        [*invalid_images, *valid_images],
    )
    assert actual == [None] * len(invalid_images) + [
        {"v": value} for value in valid_images.values()
    ]


def test_flat_row_image_skips_number_quoting(spark):
    fields = [Field("V", "v", "string"), Field("Next", "next", "bigint")]
    expr = parse_row_image("text", fields).replace(
        with_quoted_numbers("text", fields), "string(raise_error(text))"
    )
    documents = [
        '{"V":"12 Elm Row","Next":1}',
        '{"Next": 2, "Other": [1.50], "V": 7}',
        "{}",
    ]
    expected = [
        {"v": "12 Elm Row", "next": 1},
        {"v": "7", "next": 2},
        {"v": None, "next": None},
    ]
    assert evaluate_expression(spark, expr, documents) == expected


def test_distinguishes_quoted_braces_from_trailing_braces(spark):
    expected = {
        '{"V":"}"}': {"v": "}"},
        '{"V":"{"}': {"v": "{"},
        '{"V":"a"}}': None,
        '{"V":"a}': None,
        "{} {}": None,
    }
    assert evaluate_expression(
        spark, parse_row_image("text", [Field("V", "v")]), [*expected]
    ) == [*expected.values()]


def test_invalid_json_is_wrapped_in_raw_field(spark):
    expected = {
        '{"a": 1.50}': '{"a": 1.50}',
        "7": "7",
        "id=7": '{"raw":"id=7"}',
        "": '{"raw":""}',
        "null": None,
    }
    assert evaluate_expression(spark, json_or_raw("text"), [*expected, None]) == [
        *expected.values(),
        None,
    ]


def test_sql_quoting_preserves_special_characters(spark):
    text = "it's \\ ${env:HOME} -- \n ü"
    assert evaluate_expression(spark, quoted(text), [""]) == [text]
