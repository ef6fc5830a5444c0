"""Generate synthetic tables with a high rate of edge cases.

Values are drawn from small pools to produce key collisions, version ties, deleted and reinserted rows, and failed
lookups. The malformed messages and row images are also synthetic.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from starwake.model.entities import ENTITIES
from starwake.model.star import ADDRESS_COLUMNS, ORDER_DATE_COLUMNS
from tests.support.brute_force import derived
from tests.support.builders import make_envelope, make_event, make_message
from tests.support.rows import parse_utc

_TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2023-12-31 23:59:59.999",
        "2024-01-01",
        "2024-02-29 23:30",
        "2024-07-04 12:00:00.000999",
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
        "2025-03-31 23:59:59.999",
        "2025-04-01",
        "2025-06-30 01:15",
    )
]
_EPOCH_MILLIS = [int(dt.timestamp() * 1000) for dt in _TIMESTAMPS] + [
    -1,
    -62135596800000,
    253402300799999,
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    "Straße",
    " STRASSE\t",
    "a|b",
    "a\\",
    "ΟΔΟΣ ",
    "οδος",
    "Iı İ",
    'say "hi"\n😀',
]
_CUSTOMER_IDS = ["A", "a", "A ", "B", "C/1", "Ç", "", "N1", "N2", "N3"]
_FIELD_POOLS = {
    "CustomerID": _CUSTOMER_IDS,
    "ProductID": list(range(1, 15)),
    "OrderID": [*range(1, 25), 2**40],
    "CategoryID": [1, 2, 8, 9],
    "bigint": [1, 1, 1, 2, 2, 3, 3, 77],
    "smallint": [0, 5, 10, -3, 32767],
    "decimal(19,4)": ["10.0000", "0.00005", "-1.00005", 7, 2.5, "999.9999"],
    "float": [0, 0.1, 0.25, "0.5"],
    "boolean": [True, False, "true"],
    "timestamp": _EPOCH_MILLIS,
    "string": [None, None, None, *_EDGE_CASE_STRINGS],
}
_INVALID_FIELD_VALUES = [
    "",
    "n/a",
    "1,5",
    "NaN",
    2.5,
    "99999999999999999999",
    40000,
    253402300800000,
    "TRUE",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe{}",
    '{"op":"c"',
    '{"op":"c"} x',
    "[]",
    "null",
]
_MALFORMED_PAYLOADS += ["{}", '{"op":"C"}', '{"payload":7,"op":"c"}']


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.last_images = {}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, values):
        return None if self.chance(0.12) else self.pick(list(values))

    def value(self, field):
        if field.type != "string" and self.chance(0.04):
            return self.pick(_INVALID_FIELD_VALUES)
        value = (
            None
            if self.chance(0.03)
            else self.pick(_FIELD_POOLS.get(field.name) or _FIELD_POOLS[field.type])
        )
        return str(value) if type(value) is int and self.chance(0.1) else value

    def change(self) -> tuple:
        """Generate a (table, operation, after, before) tuple. Most updates build on the row's previous image."""
        entity = self.pick([*ENTITIES, ENTITIES[-1]])
        key = {field.name: self.value(field) for field in entity.key}
        attributes = {
            field.name: self.value(field)
            for field in entity.attributes
            if self.chance(0.95)
        }
        before = self.last_images.get((entity.table, str(key)), {**attributes, **key})
        after = {
            **before,
            **{
                field.name: self.value(field)
                for field in entity.fields
                if self.chance(0.12)
            },
        }
        self.last_images[entity.table, str(key)] = after
        operation = self.pick("rcccuuuuuuuuuuudd")
        if self.chance(0.05):
            after = self.pick(
                [
                    None,
                    {"raw": "<lost>"},
                    {**after, "Added": [1], "added": None},
                    "[1]",
                    "cut {",
                ]
            )
        before = None if operation in "rc" else before
        after = None if operation == "d" and self.chance(0.9) else after
        table = (
            self.pick([None, "orders", "Suppliers"])
            if self.chance(0.03)
            else entity.table
        )
        return (
            (table, "t", None, None)
            if self.chance(0.005)
            else (table, operation, after, before)
        )

    def events(self, count: int) -> list[dict]:
        rows, event_id = [], 0
        for index in range(count):
            event_id += self.pick([1, 1, 2, 700, 5000])
            table, operation, after, before = self.change()
            processed = index < count * 0.7 and self.chance(0.95)
            columns = {
                "kafka_topic": self.pick(["feed", "Feed", "it's"]),
                "kafka_partition": self.pick([0, 0, 0, 1, -1]),
                "kafka_offset": self.random.randrange(-70, 140),
                "source_commit_lsn": self.maybe(
                    f"{index // 20 + shift:03}" for shift in (0, 0, 0, 4)
                ),
                "source_change_lsn": self.maybe("ab"),
                "source_timestamp": self.maybe(_TIMESTAMPS),
                "is_snapshot": operation == "r",
                "processed": processed,
                "processed_at": (
                    self.maybe(_TIMESTAMPS) if processed or self.chance(0.02) else None
                ),
                "ingested_at": self.pick(_TIMESTAMPS),
            }
            operation = self.pick([None, "x"]) if self.chance(0.03) else operation
            rows.append(
                make_event(event_id, table, operation, after, before, **columns)
            )
        return self.random.sample(rows, len(rows))

    def messages(self, count: int) -> list[dict]:
        by_position = {}
        for _ in range(count):
            table, operation, after, before = self.change()
            after = (
                json.dumps(after)
                if isinstance(after, dict) and self.chance(0.1)
                else after
            )
            source = {
                "ts_ms": self.maybe([*_EPOCH_MILLIS, "1750000000000", "soon"]),
                "snapshot": self.maybe([True, "LAST", "false"]),
            }
            value = make_envelope(table, operation, after, before, **source)
            value = self.pick(
                [
                    value,
                    value,
                    {"schema": {}, "payload": value},
                    {**value, "payload": None},
                ]
            )
            value = self.pick(_MALFORMED_PAYLOADS) if self.chance(0.12) else value
            topic_partition = (self.pick(["feed", "it's", "ünï"]), self.pick([0, 1]))
            offset = self.random.randrange(100, 200) + self.pick([0, 0, 32700, 2**33])
            by_position[topic_partition, offset] = make_message(
                offset,
                value,
                self.maybe([{"id": 1}, "id=1", b"\xff"]),
                *topic_partition,
            )
        rows = list(by_position.values())
        rows += self.random.choices(rows, k=count // 5)
        return self.random.sample(rows, len(rows))

    def audit(self, row_number: int) -> dict:
        return {
            "insert_seq": row_number * 3,
            "start_date": self.pick(_TIMESTAMPS),
            "end_date": self.pick([None, None, _TIMESTAMPS[-1]]),
            "updated_at": self.pick(
                [*_TIMESTAMPS, *_TIMESTAMPS, parse_utc("2026-06-01")]
            ),
            "is_deleted": int(self.chance(0.15)),
        }

    def versions(self, count: int, row_factory) -> list[dict]:
        return [
            {**self.audit(row_number), **row_factory(row_number)}
            for row_number in range(1, count + 1)
        ]

    def fact(self, _: int) -> dict:
        dates = {column: self.maybe(_TIMESTAMPS) for column in ORDER_DATE_COLUMNS}
        return {
            **dates,
            **{
                f"{column}_key": timestamp and int(f"{timestamp:%Y%m%d}")
                for column, timestamp in dates.items()
            },
            **{
                f"{name}_key": self.maybe(range(1, 14))
                for name in ("geography", "customer", "employee", "shipper")
            },
            "order_id": self.pick([*_FIELD_POOLS["OrderID"], *range(100, 108)]),
            "product_key": self.pick(
                [*range(1, 14), derived("product:12"), derived("product:13")]
            ),
            "freight": self.maybe([Decimal("0"), Decimal("12.3456")]),
            "ship_name": self.pick(_EDGE_CASE_STRINGS),
            "unit_price": self.maybe(
                [Decimal(self.random.randrange(-1000, 900000)) / 10000]
            ),
            "quantity": self.maybe(range(1, 40)),
            "discount": self.maybe([0, 0.1, 0.25]),
        }

    def warehouse(self) -> dict[str, list[dict]]:
        def make_dim_row(**columns) -> dict:
            name_columns = (
                "company_name",
                "product_name",
                "category_name",
                "territory_description",
            )
            return {
                **{column: self.pick(_EDGE_CASE_STRINGS) for column in name_columns},
                "geography_key": self.maybe(range(1, 14)),
                **columns,
            }

        def make_customer_row(_: int) -> dict:
            key = self.random.randrange(1, 12)
            return make_dim_row(
                customer_key=key,
                customer_alternate_key=_CUSTOMER_IDS[(key + self.chance(0.1)) % 7],
            )

        def make_product_row(_: int) -> dict:
            key = self.random.randrange(1, 13)
            business_id = 1 + (key + self.chance(0.1)) % 9
            return make_dim_row(
                product_key=key,
                product_alternate_key=business_id,
                supplier_key=self.maybe(range(9)),
            )

        def make_geography_row(_: int) -> dict:
            address = dict.fromkeys(ADDRESS_COLUMNS) | {
                "country": self.pick(_EDGE_CASE_STRINGS),
                "region": self.pick([None, " "]),
            }
            return {"geography_key": self.random.randrange(1, 13), **address}

        def make_row_factory(dimension: str):
            return lambda key: make_dim_row(
                **{
                    f"{dimension}_key": key,
                    f"{dimension}_alternate_key": self.maybe([1 + key % 3]),
                }
            )

        def make_employee_row(key: int) -> dict:
            return make_row_factory("employee")(key) | {
                "parent_employee_key": self.maybe(range(27))
            }

        bridge_rows = self.random.sample(
            [
                {"employee_key": e, "territory_key": t}
                for e in range(12)
                for t in range(7)
            ],
            30,
        )
        days = [date(2023, 12, 31) + timedelta(days=offset) for offset in range(400)]
        return {
            "fact_orders": self.versions(450, self.fact),
            "dim_customer": self.versions(30, make_customer_row),
            "dim_products": self.versions(35, make_product_row),
            "dim_geography": self.versions(30, make_geography_row),
            "dim_suppliers": self.versions(7, make_row_factory("supplier")),
            "dim_shippers": self.versions(7, make_row_factory("shipper")),
            "dim_employees": self.versions(25, make_employee_row),
            "dim_territories": self.versions(
                5, lambda key: make_dim_row(territory_key=key)
            ),
            "fact_employee_territories": self.versions(
                30, lambda n: bridge_rows[n - 1]
            ),
            "dim_date": [_make_dim_date_row(day) for day in days],
        }

    def runs(self, count: int) -> list[dict]:
        statuses = [
            "SUCCESS",
            "SUCCESS",
            "FAILED",
            "FAILED",
            "RUNNING",
            "success",
            " FAILED",
            "",
            None,
        ]
        return [
            {
                "run_id": run_id,
                "pipeline_name": "ingest",
                "started_at": self.pick(_TIMESTAMPS[2:]),
                "records_read": 9,
            }
            | {
                "status": self.pick(statuses),
                "error_message": self.pick([None, "", f"error {run_id}"]),
            }
            | {
                "records_written": self.random.randrange(9),
                "records_failed": self.random.randrange(9),
            }
            for run_id in self.random.sample(range(999), count)
        ]

    def wholesale(self) -> dict[str, list[tuple]]:
        numbers = [
            None,
            1.0,
            2.9,
            -2.9,
            0.00005,
            2e9,
            1e300,
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        timestamps = [None, *(dt.replace(tzinfo=None) for dt in _TIMESTAMPS)]
        return {
            "customer": [(key, self.pick(_EDGE_CASE_STRINGS)) for key in range(6)],
            "part": [
                (key, self.pick(_EDGE_CASE_STRINGS), price)
                for key, price in enumerate(numbers)
            ],
            "orders": [
                (key, self.maybe(range(8)), self.pick(timestamps)) for key in range(12)
            ],
            "lineitem": [
                (
                    self.pick(range(14)),
                    self.maybe(range(12)),
                    self.pick(numbers),
                    self.pick(numbers),
                    self.pick(timestamps),
                )
                for _ in range(400)
            ],
        }


def _make_dim_date_row(day: date) -> dict:
    quarter = (day.month + 2) // 3
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "full_date": day,
        "calendar_year": day.year,
        "calendar_season": quarter,
        "season_name": f"Season {quarter}",
        "month_number": day.month,
        "month_name": f"{day:%B}",
        "day_number": day.day,
        "day_of_week": day.isoweekday(),
        "day_of_week_name": f"{day:%A}",
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    cdc_tables = {
        "cdc_events": generator.events(900),
        "change_messages": generator.messages(400),
    }
    return {
        **cdc_tables,
        **generator.warehouse(),
        "pipeline_runs": generator.runs(90),
        **generator.wholesale(),
    }
