"""Test data builders for CDC events, Kafka messages and warehouse rows."""

import json
from decimal import Decimal

from tests.support.rows import parse_utc

MARCH = parse_utc("2025-03-01")
RUN_TIME = parse_utc("2026-01-01")


def _to_json(image):
    return (
        image
        if image is None or isinstance(image, str)
        else json.dumps(image, ensure_ascii=False)
    )


def make_event(event_id, table, operation, after=None, before=None, **columns) -> dict:
    return {
        "event_id": event_id,
        "kafka_topic": "staged",
        "kafka_partition": 0,
        "kafka_offset": event_id,
        "before_data": _to_json(before),
        "after_data": _to_json(after),
        "operation": operation,
        "source_table": table,
        "source_timestamp": MARCH,
        "is_snapshot": False,
        "processed": False,
        "ingested_at": MARCH,
        **columns,
    }


def make_envelope(table, operation, after=None, before=None, **source) -> dict:
    return {
        "before": before,
        "after": after,
        "op": operation,
        "source": {"table": table, **source},
    }


def make_message(offset, value, key=None, topic="feed", partition=0) -> dict:
    def to_bytes(content):
        return (
            content
            if content is None or isinstance(content, bytes)
            else _to_json(content).encode()
        )

    return {
        "kafka_topic": topic,
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_timestamp": MARCH,
        "message_key": to_bytes(key),
        "message_value": to_bytes(value),
    }


def stored(insert_seq=None, **columns) -> dict:
    """Build a warehouse row that is active and dated 2025-01-01 by default."""
    timestamp = parse_utc("2025-01-01")
    return {
        "insert_seq": insert_seq,
        "start_date": timestamp,
        "updated_at": timestamp,
        "is_deleted": 0,
        **columns,
    }


def fact(insert_seq, order_id, product_key, price="10", quantity=1, **columns) -> dict:
    line = {
        "order_id": order_id,
        "product_key": product_key,
        "unit_price": Decimal(price),
        "quantity": quantity,
    }
    return stored(insert_seq, **line, **columns)


def make_customer(customer_id="ANNA", **fields) -> dict:
    return {
        "CustomerID": customer_id,
        "CompanyName": "Anna's Pantry",
        "City": "Ulm",
        "Country": "Germany",
        **fields,
    }


def make_product(product_id=5, **fields) -> dict:
    return {
        "ProductID": product_id,
        "ProductName": "Tea",
        "SupplierID": 1,
        "CategoryID": 1,
        **fields,
    }


def make_order(order_id=100, **fields) -> dict:
    header = {"OrderID": order_id, "CustomerID": "ANNA", "EmployeeID": 1, "ShipVia": 1}
    return {
        **header,
        "OrderDate": to_epoch_millis(MARCH),
        "ShipCity": "Ulm",
        "ShipCountry": "Germany",
        **fields,
    }


def make_order_line(order_id=100, product_id=5, **fields) -> dict:
    return {
        "OrderID": order_id,
        "ProductID": product_id,
        "UnitPrice": "10.0000",
        "Quantity": 2,
        **fields,
    }


def to_epoch_millis(dt) -> int:
    return int(dt.timestamp() * 1000)


def make_first_sale_events() -> list[dict]:
    """Build events 1 to 4, which insert a customer, a product, an order and its order line."""
    images = {
        "Customers": make_customer(),
        "Products": make_product(),
        "Orders": make_order(),
        "Order Details": make_order_line(),
    }
    return [
        make_event(event_id, table, "c", image)
        for event_id, (table, image) in enumerate(images.items(), start=1)
    ]


def events_to_messages(events: list[dict]) -> list[dict]:
    """Convert staged events back to their source messages, using event IDs as offsets."""

    def to_envelope(row: dict) -> dict:
        ts_ms = row["source_timestamp"] and to_epoch_millis(row["source_timestamp"])
        return make_envelope(
            row["source_table"],
            row["operation"],
            row["after_data"],
            row["before_data"],
            ts_ms=ts_ms,
        )

    return [make_message(row["event_id"], to_envelope(row)) for row in events]
