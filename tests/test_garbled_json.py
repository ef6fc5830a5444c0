"""Fuzz tests comparing JSON parsing in Spark and Python on randomly mutated synthetic documents."""

import json
import random

from starwake.functions.json_fields import parse_row_image
from starwake.model.entities import PRODUCTS
from starwake.model.staging import CHANGE_MESSAGES
from starwake.plans.messages import (
    filter_accepted_events,
    parse_message_headers,
    parse_messages,
)
from tests.support import brute_force as brute
from tests.support.builders import make_envelope, make_message, make_product
from tests.support.rows import (
    evaluate_expression,
    frame,
    collect_dicts,
    collect_sorted_tuples,
)

ROW_IMAGE = make_product(
    UnitPrice="12.50", UnitsInStock=30, Discontinued=False, QuantityPerUnit=None
)
JSON_FRAGMENTS = [
    "",
    "",
    *"{}[]\",:'\\ \t\n\0-.1xé",
    "null",
    "true",
    "{}",
    '""',
    "NaN",
    "/**/",
]


def mutate_documents(documents: list, count: int) -> list[str]:
    rng, results = random.Random(13), []
    for _ in range(count):
        text = json.dumps(
            rng.choice(documents), separators=rng.choice([(",", ":"), (", ", ": ")])
        )
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.choice([rng.randrange(len(text) + 1)] * 9 + [len(text)])
            text = (
                text[:start]
                + rng.choice(JSON_FRAGMENTS)
                + text[start + rng.choice([0, 0, 1, 1, 3, 12]) :]
            )
        results.append(text)
    return results


def test_message_parsing_matches_reference(spark):
    envelope = make_envelope(
        "Products",
        "u",
        ROW_IMAGE,
        {"ProductID": 5},
        ts_ms=1740787200000,
        snapshot="last",
    )
    values = mutate_documents(
        [
            envelope,
            {"schema": {}, "payload": envelope},
            {**envelope, "after": json.dumps(ROW_IMAGE)},
        ],
        10_000,
    )
    keys = mutate_documents(
        [{"OrderID": 10, "ProductID": 5}, {"CustomerID": "ANNA"}], len(values)
    )
    messages = [
        make_message(offset, value, key)
        for offset, (value, key) in enumerate(zip(values, keys, strict=True))
    ]
    messages_df = frame(spark, CHANGE_MESSAGES, messages)

    events = brute.parse_json_columns(
        collect_dicts(filter_accepted_events(parse_messages(messages_df)))
    )
    events_by_offset = {event["kafka_offset"]: event for event in events}
    mismatches = [
        msg
        for msg in messages
        if events_by_offset.get(msg["kafka_offset"]) != brute.decode(msg)
    ]
    assert [(msg["message_key"], msg["message_value"]) for msg in mismatches] == []
    assert 1000 < len(events_by_offset) < 9000
    assert collect_sorted_tuples(
        parse_message_headers(messages_df), "kafka_offset"
    ) == sorted(zip(events_by_offset))


def test_row_image_parsing_matches_reference(spark):
    def parse_expected_image(text: str) -> dict | None:
        image = brute.load_json(text)
        if isinstance(image, dict):
            return {
                field.column: brute.fit(image.get(field.name), field.type)
                for field in PRODUCTS.fields
            }
        return None

    texts = mutate_documents([ROW_IMAGE], 10_000)
    actual = evaluate_expression(spark, parse_row_image("text", PRODUCTS.fields), texts)
    assert [
        text
        for text, image in zip(texts, actual, strict=True)
        if image != parse_expected_image(text)
    ] == []
