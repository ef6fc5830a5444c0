"""Pure Python reference implementations of ingest and load, for expected results that SQL cannot express."""

import json
import math
import re
import struct
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from hashlib import blake2b

from starwake.model.entities import CATEGORY_NAMES, ENTITIES
from starwake.model.staging import POSITION_COLUMNS
from starwake.model.star import ADDRESS_COLUMNS, ORDER_DATE_COLUMNS
from tests.support.builders import RUN_TIME

_ENTITY_BY_TABLE = {entity.table: entity for entity in ENTITIES}
_INVALID_JSON = object()
_SOURCE_STRING_FIELDS = ("schema", "table", "change_lsn", "commit_lsn")


def load_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        decoded = text.decode() if isinstance(text, bytes) else text
        return json.loads(decoded, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return _INVALID_JSON


def _dict_or_empty(value) -> dict:
    return value if isinstance(value, dict) else {}


def fit(value, data_type: str):
    """Cast a JSON value to its declared type, returning None if the cast fails."""
    if value is None:
        return None
    text = str(value).lower() if isinstance(value, bool) else str(value)
    try:
        if data_type == "string":
            return text
        if text != text.strip():
            return None
        if data_type == "boolean":
            return {"true": True, "false": False}.get(text)
        if data_type == "float":
            float32_value = struct.unpack("f", struct.pack("f", float(text)))[0]
            return float32_value if math.isfinite(float32_value) else None
        if data_type.startswith("decimal"):
            amount = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            return amount if abs(amount) < 10**15 else None
        if not re.fullmatch("[+-]?[0-9]+", text):
            return None
        if data_type == "timestamp":
            return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=int(text))
        limit = {"smallint": 2**15, "bigint": 2**63}[data_type]
        return int(text) if -limit <= int(text) < limit else None
    except (InvalidOperation, OverflowError, ValueError):
        return None


def position(row: dict) -> tuple:
    return tuple(row[column] for column in POSITION_COLUMNS)


def decode(message: dict) -> dict | None:
    """Decode a message into staging columns, parsing its key and row images as JSON. Return None if it is rejected."""

    def parse_content(value):
        if not isinstance(value, str | bytes):
            return value
        text = value if isinstance(value, str) else value.decode(errors="replace")
        return {"raw": text} if load_json(value) is _INVALID_JSON else load_json(value)

    value = _dict_or_empty(load_json(message["message_value"]))
    envelope = _dict_or_empty(
        value if value.get("payload") is None else value["payload"]
    )
    if envelope.get("op") not in ["r", "c", "u", "d", "t"]:
        return None
    source = _dict_or_empty(envelope.get("source"))
    return {
        **{
            column: message[column] for column in (*POSITION_COLUMNS, "kafka_timestamp")
        },
        "event_key": parse_content(message["message_key"]),
        "before_data": parse_content(envelope.get("before")),
        "after_data": parse_content(envelope.get("after")),
        "operation": envelope["op"],
        "source_database": fit(source.get("db"), "string"),
        **{
            f"source_{name}": fit(source.get(name), "string")
            for name in _SOURCE_STRING_FIELDS
        },
        "source_timestamp": fit(source.get("ts_ms"), "timestamp"),
        "is_snapshot": str(source.get("snapshot")).lower() in ("true", "last"),
    }


def parse_json_columns(rows: list[dict]) -> list[dict]:
    """Parse each row's JSON columns so that comparisons ignore formatting."""
    json_columns = ("event_key", "before_data", "after_data")
    return [
        {
            **row,
            **{c: load_json(row[c]) for c in json_columns if row.get(c) is not None},
        }
        for row in rows
    ]


def decode_unique_messages(messages: list[dict]) -> list[dict]:
    decoded = {position(message): decode(message) for message in messages}
    return [row for _, row in sorted(decoded.items()) if row]


def expected_staged_events(messages: list[dict], log: list[dict]) -> list[dict]:
    staged_positions = set(map(position, log))
    max_event_id = max((event["event_id"] for event in log), default=0)
    new_rows = [
        row
        for row in decode_unique_messages(messages)
        if position(row) not in staged_positions
    ]
    return [
        {"event_id": event_id, **row, "processed": False}
        for event_id, row in enumerate(new_rows, max_event_id + 1)
    ]


def _parse_row_images(event: dict) -> list[dict]:
    fields = _ENTITY_BY_TABLE[event["source_table"]].fields
    images = (_dict_or_empty(event["before_data"]), _dict_or_empty(event["after_data"]))
    return [
        {field.column: fit(image.get(field.name), field.type) for field in fields}
        for image in images
    ]


def row_key(event: dict) -> tuple[str, str] | None:
    """Return an event's source table and business key as strings, or None if it has no key."""
    if event["source_table"] not in _ENTITY_BY_TABLE:
        return None
    before, after = _parse_row_images(event)
    key = [
        before[c] if after[c] is None else after[c]
        for c in _ENTITY_BY_TABLE[event["source_table"]].key_columns
    ]
    return None if None in key else (event["source_table"], "/".join(map(str, key)))


def compute_current_state(events: list[dict], table: str) -> list[dict]:
    """Replay events and return the table's rows sorted by key. Events must be in log order, with JSON parsed."""
    key_columns = _ENTITY_BY_TABLE[table].key_columns
    rows = {}
    for event in (event for event in events if event["source_table"] == table):
        before, after = _parse_row_images(event)
        key = tuple(before[c] if after[c] is None else after[c] for c in key_columns)
        rows.pop(key, None)
        if event["operation"] not in ("d", None) and all(
            after[c] is not None for c in key_columns
        ):
            rows[key] = {**after, "at": event["source_timestamp"]}
    return [rows[key] for key in sorted(rows)]


def newest(rows: list[dict], *key_columns: str) -> list[dict]:
    sorted_rows = sorted(
        rows, key=lambda row: (row["updated_at"], row.get("insert_seq", 0))
    )
    return list(
        {
            tuple(row[column] for column in key_columns): row for row in sorted_rows
        }.values()
    )


def active_facts(versions: list[dict]) -> list[dict]:
    return [
        row
        for row in newest(versions, "order_id", "product_key")
        if row["is_deleted"] == 0
    ]


def compute_revenue(lines: list[dict]) -> float:
    return sum(
        (
            float(r["unit_price"] or 0)
            * (r["quantity"] or 0)
            * (1 - (r["discount"] or 0))
            for r in lines
        ),
        0.0,
    )


def derived(text: str) -> int:
    digest = blake2b(text.encode(), digest_size=8).digest()
    return struct.unpack(">q", bytes([digest[0] | 0x80]) + digest[1:])[0]


def build_address_key(row: dict, prefix: str = "") -> str:
    return "|".join(
        re.sub(r"[\\|]", r"\\\g<0>", (row[prefix + name] or "").strip().casefold())
        for name in ADDRESS_COLUMNS
    )


def _latest_timestamp(*rows: dict) -> datetime:
    return max((row["at"] for row in rows if row["at"]), default=RUN_TIME)


class ExpectedLoad:
    """Expected output of loading all pending events. ``events`` must have their JSON columns parsed."""

    def __init__(self, events: list[dict], tables: dict[str, list[dict]]):
        events = sorted(events, key=lambda event: event["event_id"])
        self.tables = tables
        self.watermark = max(
            (event["event_id"] for event in events if event["processed"]), default=0
        )
        self.pending = [event for event in events if event["event_id"] > self.watermark]
        self.affected = {
            (entity.subject, image[entity.key[0].column])
            for event in self.pending
            if (entity := _ENTITY_BY_TABLE.get(event["source_table"]))
            for image in _parse_row_images(event)
        }
        self.customers, self.products, orders, details = (
            [
                row
                for row in compute_current_state(events, e.table)
                if (e.subject, row[e.key[0].column]) in self.affected
            ]
            for e in ENTITIES
        )
        orders_by_id = {order["order_id"]: order for order in orders}
        self.lines = [
            (orders_by_id[line["order_id"]], line)
            for line in details
            if line["order_id"] in orders_by_id
        ]

        self.stored = {}
        for dimension in ("customer", "product", "supplier", "employee", "shipper"):
            rows = newest(
                tables.get(f"dim_{dimension}s", tables.get(f"dim_{dimension}", [])),
                f"{dimension}_key",
            )
            rows.sort(
                key=lambda row, key=f"{dimension}_key": (
                    row["updated_at"],
                    row.get("end_date") is None,
                    row[key],
                )
            )
            self.stored |= {
                (dimension, row[f"{dimension}_alternate_key"]): row for row in rows
            }
        self.keys = {
            lookup_key: row[f"{lookup_key[0]}_key"]
            for lookup_key, row in self.stored.items()
            if lookup_key[1] is not None
        }
        self.loadable = [
            row
            for row in self.products
            if not self._fails("supplier", row["supplier_id"])
        ]
        for dimension, rows in (
            ("customer", self.customers),
            ("product", self.loadable),
        ):
            for row in rows:
                self.keys.setdefault(
                    (dimension, row[f"{dimension}_id"]),
                    derived(f"{dimension}:{row[f'{dimension}_id']}"),
                )

        geographies = sorted(
            newest(tables.get("dim_geography", []), "geography_key"),
            key=lambda row: row["geography_key"],
        )
        self.places = {
            build_address_key(row): row["geography_key"]
            for row in geographies
            if row["is_deleted"] == 0
        }

    def _fails(self, dimension: str, business_id) -> bool:
        return (dimension, business_id) not in self.keys and (
            business_id is not None or dimension == "customer"
        )

    def failures(self, order: dict, line: dict) -> dict:
        ids = {"product": line["product_id"], "customer": order["customer_id"]}
        ids |= {"employee": order["employee_id"], "shipper": order["ship_via"]}
        return {
            dimension: business_id
            for dimension, business_id in ids.items()
            if self._fails(dimension, business_id)
        }

    def _place(self, row: dict, prefix: str = "") -> int:
        return self.places.get(
            build_address_key(row, prefix),
            derived(f"geography:{build_address_key(row, prefix)}"),
        )

    def _version(self, dimension: str, row: dict) -> dict:
        lookup_key = (dimension, row[f"{dimension}_id"])
        existing = self.stored.get(lookup_key, {})
        audit = {
            "start_date": existing.get("start_date", _latest_timestamp(row)),
            "end_date": None,
            "updated_at": _latest_timestamp(row),
        }
        keys = {
            f"{dimension}_alternate_key": lookup_key[1],
            f"{dimension}_key": self.keys[lookup_key],
        }
        return {**row, **audit, **keys, "is_deleted": 0, "old": existing}

    def business_key_map(self) -> list[dict]:
        return [
            {
                "entity": lookup_key[0],
                "business_id": str(lookup_key[1]),
                "surrogate_key": key,
                "is_new": lookup_key not in self.stored,
            }
            for lookup_key, key in self.keys.items()
        ]

    def customer_upserts(self) -> list[dict]:
        change_kinds = {None: "new", 0: "updated", 1: "restored"}
        return [
            {
                **version,
                "geography_key": self._place(version),
                "change_kind": change_kinds[version["old"].get("is_deleted")],
            }
            for version in (self._version("customer", row) for row in self.customers)
        ]

    def product_upserts(self) -> list[dict]:
        return [
            {
                **version,
                "supplier_key": self.keys.get(("supplier", version["supplier_id"])),
                "category_name": CATEGORY_NAMES.get(
                    version["category_id"], version["old"].get("category_name")
                ),
                "discontinued": {True: 1, False: 0}.get(version["discontinued"]),
            }
            for version in (self._version("product", row) for row in self.loadable)
        ]

    def deleted_ids(self, dimension: str) -> list:
        active_ids = {
            row[f"{dimension}_id"]
            for row in {"customer": self.customers, "product": self.products}[dimension]
        }
        deleted_keys = [
            key
            for key in self.affected
            if key[0] == dimension and key[1] not in active_ids
        ]
        return [
            key[1]
            for key in deleted_keys
            if key in self.stored and self.stored[key]["is_deleted"] == 0
        ]

    def new_geographies(self) -> list[dict]:
        candidates = [(row, "", _latest_timestamp(row)) for row in self.customers]
        candidates += [
            (order, "ship_", _latest_timestamp(order, line))
            for order, line in self.lines
        ]
        first_by_address = {
            build_address_key(row, prefix): (row, prefix, updated_at)
            for row, prefix, updated_at in reversed(candidates)
        }
        return [
            {
                "address_identity": address_key,
                "geography_key": self._place(row, prefix),
                "updated_at": updated_at,
                "is_deleted": 0,
            }
            | {field: row[prefix + field] for field in ADDRESS_COLUMNS}
            for address_key, (row, prefix, updated_at) in first_by_address.items()
            if address_key not in self.places
        ]

    def new_date_keys(self) -> set[int]:
        required_keys = {
            _date_key(order[column])
            for order, _ in self.lines
            for column in ORDER_DATE_COLUMNS
        }
        return (
            required_keys
            - {None}
            - {row["date_key"] for row in self.tables["dim_date"]}
        )

    def fact_upserts(self) -> list[dict]:
        return [
            {
                **order,
                **line,
                **{
                    f"{column}_key": _date_key(order[column])
                    for column in ORDER_DATE_COLUMNS
                },
                "product_key": self.keys["product", line["product_id"]],
                "customer_key": self.keys["customer", order["customer_id"]],
                "employee_key": self.keys.get(("employee", order["employee_id"])),
                "shipper_key": self.keys.get(("shipper", order["ship_via"])),
                "geography_key": self._place(order, "ship_"),
                "updated_at": _latest_timestamp(order, line),
                "is_deleted": 0,
            }
            for order, line in self.lines
            if not self.failures(order, line)
        ]

    def fact_tombstones(self) -> list[dict]:
        current_keys = {
            (line["order_id"], self.keys.get(("product", line["product_id"])))
            for _, line in self.lines
        }
        return [
            {**row, "updated_at": RUN_TIME, "is_deleted": 1}
            for row in active_facts(self.tables["fact_orders"])
            if ("order", row["order_id"]) in self.affected
            and (row["order_id"], row["product_key"]) not in current_keys
        ]

    def unresolved_lookups(self) -> list[dict]:
        unresolved = [
            (dimension, line, missing_id)
            for order, line in self.lines
            for dimension, missing_id in self.failures(order, line).items()
        ]
        unresolved += [
            ("supplier", row, row["supplier_id"])
            for row in self.products
            if row not in self.loadable
        ]
        return [
            {
                "entity": dimension,
                "order_id": row.get("order_id"),
                "product_id": row["product_id"],
            }
            | {"missing_id": fit(missing_id, "string")}
            for dimension, row, missing_id in unresolved
        ]

    def facts_afterwards(self) -> list[dict]:
        appended = [
            {**row, "insert_seq": math.inf}
            for row in self.fact_upserts() + self.fact_tombstones()
        ]
        return active_facts(self.tables["fact_orders"] + appended)


def _date_key(timestamp: datetime | None) -> int | None:
    return timestamp and timestamp.year * 10000 + timestamp.month * 100 + timestamp.day
