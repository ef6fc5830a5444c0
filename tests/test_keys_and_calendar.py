"""Tests for surrogate keys, address normalization and calendar functions."""

import sys
from datetime import date, timedelta

from starwake.functions.calendar import (
    calendar_columns,
    date_key,
    in_year,
    parse_iso_timestamp,
    storage_month,
)
from starwake.functions.keys import address_hash, address_identity, derive_surrogate_key
from starwake.model.star import ADDRESS_COLUMNS
from tests.support import brute_force as brute
from tests.support.rows import (
    parse_utc,
    evaluate_expression,
    frame,
    collect_dicts,
    collect_sorted_tuples,
)


def test_derived_surrogate_keys_are_negative_hashes(spark):
    ids = ["1", "", "Ünï 😀", "a" * 500]
    keys = evaluate_expression(
        spark, derive_surrogate_key("customer", "text"), [*ids, None]
    )
    assert keys == [
        *(brute.derived(f"customer:{business_id}") for business_id in ids),
        None,
    ]
    assert all(key < 0 for key in keys[:-1])


def test_address_normalization_ignores_only_case_and_surrounding_whitespace(spark):
    expected = {
        (None, "", " ", None, "Straße 1"): "||||strasse 1",
        (
            "\t",
            None,
            None,
            "\N{NO-BREAK SPACE}",
            "STRASSE 1\N{IDEOGRAPHIC SPACE}\n",
        ): "||||strasse 1",
        ("É", "a  b", "ΟΔΟΣ", "ﬁ", "Iı"): "é|a  b|οδοσ|fi|iı",
        ("a|b", "c", "", "", ""): "a\\|b|c|||",
        ("a\\", "b|c", "", "", ""): "a\\\\|b\\|c|||",
    }
    addresses_df = frame(
        spark, ", ".join(f"{name} string" for name in ADDRESS_COLUMNS), list(expected)
    )
    actual = collect_sorted_tuples(
        addresses_df.withColumn("identity", address_identity())
    )
    assert {row[:-1]: row[-1] for row in actual} == expected


def test_address_hash_is_invariant_under_unicode_case_folding(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if chr(code).casefold() != chr(code)
    ]
    texts = [
        text
        for character in characters
        for text in (character, f"a{character}", f"a{character}b")
    ]
    ddl = ", ".join(
        f"{prefix}{name} string" for prefix in ("", "ship_") for name in ADDRESS_COLUMNS
    )
    pairs_df = frame(
        spark,
        ddl,
        [{"city": text, "ship_city": f" {text.casefold()}"} for text in texts],
    )
    assert (
        collect_sorted_tuples(
            pairs_df.filter(address_hash() != address_hash("ship_")), "city"
        )
        == []
    )


def test_calendar_columns_over_a_leap_year(spark):
    days = [
        date(1900, 3, 1),
        *(date(2023, 12, 25) + timedelta(days=n) for n in range(380)),
        date(9999, 12, 31),
    ]
    seasons = ["Winter", "Spring", "Summer", "Autumn"]
    expected = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            seasons[(day.month - 1) // 3],
        )
        + (day.month, f"{day:%B}", day.day, day.isoweekday(), f"{day:%A}")
        for day in days
    ]
    assert (
        collect_sorted_tuples(
            frame(spark, "day date", zip(days)), *calendar_columns("day")
        )
        == expected
    )


def test_date_boundaries_use_utc_midnight(spark):
    timestamps = [
        None,
        parse_utc("1969-12-31 23:59:59.999999"),
        parse_utc("2024-12-31 23:59:59.999999"),
        parse_utc("2025-01-01"),
    ]
    result_df = frame(spark, "t timestamp", zip(timestamps)).select(
        date_key("t").alias("day"),
        storage_month("t").alias("month"),
        in_year("t", 2024).alias("in_2024"),
    )
    assert [tuple(row.values()) for row in collect_dicts(result_df)] == [
        (None, 197001, None),
        (19691231, 196912, False),
        (20241231, 202412, True),
        (20250101, 202501, False),
    ]


def test_parse_iso_timestamp_handles_format_variants(spark):
    valid_inputs = {
        "2025-03-04T05:06:07.080Z": parse_utc("2025-03-04 05:06:07.080"),
        "2025-03-04T07:06:07.08+02:00": parse_utc("2025-03-04 05:06:07.080"),
        "2025-03-04 05:06:07": parse_utc("2025-03-04 05:06:07"),
        "2025-03-04T00:06-0500": parse_utc("2025-03-04 05:06"),
        "2025-03-04": parse_utc("2025-03-04"),
    }
    invalid_inputs = ["unknown", "", "2025", "05:06:07", "2025-02-30", None]
    actual = evaluate_expression(
        spark, parse_iso_timestamp("text"), [*valid_inputs, *invalid_inputs]
    )
    assert actual == [*valid_inputs.values(), *[None] * len(invalid_inputs)]
