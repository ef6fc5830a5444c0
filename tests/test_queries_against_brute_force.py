"""Tests comparing queries that need BLAKE2b, case folding or JSON values with Python reference implementations."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from starwake.model.entities import ENTITIES
from starwake.model.star import FACT_ORDERS, STAR_TABLES
from tests.support import brute_force as brute
from tests.support.rows import (
    assert_same_rows,
    parse_utc,
    truncate_to_milliseconds,
    group_rows,
)

pytestmark = pytest.mark.parametrize("folder", ["sample", "tangled", "empty"])


def parametrize_query(*names):
    return pytest.mark.parametrize("query", names)


@pytest.fixture
def load(tables):
    return brute.ExpectedLoad(brute.parse_json_columns(tables["cdc_events"]), tables)


@pytest.fixture
def load_with_messages(tables):
    staged = brute.expected_staged_events(
        tables["change_messages"], tables["cdc_events"]
    )
    return brute.ExpectedLoad(
        brute.parse_json_columns(tables["cdc_events"]) + staged, tables
    )


def compute_totals(lines):
    return {
        "line_count": len(lines),
        "units": sum(line["quantity"] or 0 for line in lines),
        "distinct_orders": len({line["order_id"] for line in lines}),
        "net_revenue": brute.compute_revenue(lines),
    }


@parametrize_query("decoded_messages")
def test_decoded_messages(actual, tables):
    assert_same_rows(
        brute.parse_json_columns(actual),
        brute.decode_unique_messages(tables["change_messages"]),
    )


@parametrize_query("stream_ingest_to_staging")
def test_stream_ingest_to_staging(actual, tables):
    expected = brute.expected_staged_events(
        tables["change_messages"], tables["cdc_events"]
    )
    assert_same_rows(brute.parse_json_columns(actual), expected)


@parametrize_query("incremental_warehouse_load")
def test_incremental_load_reports_expected_counts_and_watermark(actual, load):
    changes = {
        "dim_geography": (load.new_geographies(), []),
        "dim_date": (load.new_date_keys(), []),
        "dim_customer": (load.customer_upserts(), load.deleted_ids("customer")),
        "dim_products": (load.product_upserts(), load.deleted_ids("product")),
        "fact_orders": (load.fact_upserts(), load.fact_tombstones()),
    }
    watermark = max(
        (event["event_id"] for event in load.pending), default=load.watermark
    )
    run_stats = {"events": len(load.pending), "watermark": watermark}
    expected = [
        {"table_name": n, "upserts": len(u), "tombstones": len(t), **run_stats}
        for n, (u, t) in changes.items()
    ]
    assert_same_rows(actual, expected)


@parametrize_query("scheduled_catch_up")
def test_catch_up_matches_single_load(actual, load):
    orders = group_rows(load.facts_afterwards(), lambda fact: fact["order_id"])
    assert_same_rows(
        actual,
        [
            {"order_id": order_id, **compute_totals(lines)}
            for order_id, lines in orders.items()
        ],
    )


@parametrize_query("messages_to_monthly_revenue")
def test_monthly_revenue_end_to_end(actual, load_with_messages):
    facts = load_with_messages.facts_afterwards()
    months = group_rows(
        facts,
        lambda fact: fact["order_date"] and fact["order_date"].date().replace(day=1),
    )
    assert_same_rows(
        actual,
        [
            {"order_month": month, **compute_totals(lines)}
            for month, lines in months.items()
        ],
    )


@parametrize_query("continuous_warehouse_sync")
def test_continuous_sync_applies_events_exactly_once(actual, load_with_messages):
    pending = load_with_messages.pending
    supported_tables = {entity.table for entity in ENTITIES}
    counts = Counter(
        event["source_table"] if event["source_table"] in supported_tables else None
        for event in pending
    )
    expected = [
        {
            "source_table": table,
            "events_due": event_count,
            "events_applied": event_count,
        }
        | {
            "events_skipped": 0,
            "events_pending": 0,
            "watermark": pending[-1]["event_id"],
        }
        for table, event_count in counts.items()
    ]
    assert_same_rows(actual, expected)


@parametrize_query("rebuild_warehouse_from_log")
def test_rebuild_warehouse_from_log(actual, tables):
    events = [
        {**event, "processed": False}
        for event in brute.parse_json_columns(tables["cdc_events"])
    ]
    retained_dimensions = {
        name: tables[name]
        for name in ("dim_suppliers", "dim_employees", "dim_shippers")
    }
    assert_same_rows(
        actual, brute.ExpectedLoad(events, retained_dimensions).fact_upserts()
    )


@parametrize_query("repair_drifted_orders")
def test_repair_leaves_only_pending_and_unresolvable_lines(
    actual, tables, load, result_of, folder
):
    drift = result_of("reconcile_log_with_facts", folder).to_pylist()
    events = brute.parse_json_columns(
        sorted(tables["cdc_events"], key=lambda event: event["event_id"])
    )
    headers = {
        order["order_id"]: order
        for order in brute.compute_current_state(events, "Orders")
    }
    baseline_load = brute.ExpectedLoad([], tables)

    def is_pending_or_unresolvable(line: dict) -> bool:
        if ("order", line["order_id"]) in load.affected:
            return True
        return line["problem"] != "extra" and bool(
            baseline_load.failures(headers[line["order_id"]], line)
        )

    assert Counter({row["problem"]: row["lines_before"] for row in actual}) == Counter(
        row["problem"] for row in drift
    )
    pending_count = sum(("order", line["order_id"]) in load.affected for line in drift)
    assert (
        pending_count
        <= sum(row["lines_after"] for row in actual)
        <= sum(map(is_pending_or_unresolvable, drift))
    )


@parametrize_query("duplicate_geographies")
def test_duplicate_geographies(actual, tables, load):
    fact_counts = Counter(
        fact["geography_key"] for fact in brute.active_facts(tables["fact_orders"])
    )
    active_rows = [
        row
        for row in brute.newest(tables["dim_geography"], "geography_key")
        if row["is_deleted"] == 0
    ]
    key_pairs = [
        (row["geography_key"], load.places[brute.build_address_key(row)])
        for row in active_rows
    ]
    expected = [
        {
            "geography_key": key,
            "preferred_key": preferred,
            "active_facts": fact_counts[key],
        }
        for key, preferred in key_pairs
        if key != preferred
    ]
    assert_same_rows(actual, expected)


@parametrize_query("stream_order_totals")
def test_stream_order_totals(actual, tables):
    events = brute.decode_unique_messages(tables["change_messages"])
    lines_by_order = group_rows(
        brute.compute_current_state(events, "Order Details"),
        lambda line: line["order_id"],
    )
    orders = brute.compute_current_state(events, "Orders")
    assert_same_rows(
        actual,
        [
            {**order, **compute_totals(lines_by_order[order["order_id"]])}
            for order in orders
        ],
    )


@parametrize_query("warehouse_column_profile")
def test_column_profile(actual, tables):
    expected = [
        {
            "table_name": table.name,
            "column_name": name,
            "column_number": ordinal,
            "data_type": data_type,
        }
        | {
            "row_count": len(tables[table.name]),
            "null_count": sum(row[name] is None for row in tables[table.name]),
        }
        for table in STAR_TABLES
        for ordinal, (name, data_type) in enumerate(table.types.items(), start=1)
    ]
    assert_same_rows(actual, expected)


def fact_from_json(text: str) -> dict:
    def cast_value(name, value):
        data_type = FACT_ORDERS.types[name]
        if value is None or data_type in ("string", "int", "bigint"):
            return value
        assert isinstance(value, str) or (
            data_type == "float" and isinstance(value, Decimal)
        )
        return (
            datetime.fromisoformat(value)
            if data_type == "timestamp"
            else brute.fit(value, data_type)
        )

    return {
        name: cast_value(name, value) for name, value in brute.load_json(text).items()
    }


@parametrize_query("export_facts_json_lines")
def test_json_lines_export_matches_active_facts(actual, tables):
    facts = {
        (fact["order_id"], fact["product_key"]): fact
        for fact in brute.active_facts(tables["fact_orders"])
    }
    for row in actual:
        fact = truncate_to_milliseconds(
            facts.pop((row["order_id"], row["product_key"]))
        )
        expected = {
            column: value
            for column, value in fact.items()
            if value is not None and column != "insert_seq"
        }
        assert fact_from_json(row["json_line"]) == expected
        assert all(
            char in row["json_line"]
            for char in fact["ship_name"] or ""
            if not char.isascii()
        )
    assert not facts


@parametrize_query("snapshot_to_change_events")
def test_snapshot_row_images_match_active_facts(actual, tables):
    facts = {
        (fact["order_id"], fact["product_key"]): fact
        for fact in brute.active_facts(tables["fact_orders"])
    }
    for event in brute.parse_json_columns(actual):
        (line,), fact = (
            brute.compute_current_state([event], "Order Details"),
            facts[event["order_id"], event["product_key"]],
        )
        assert list(event["after_data"]) == [
            "OrderID",
            "ProductID",
            "UnitPrice",
            "Quantity",
            "Discount",
        ]
        assert all(
            line[column] == fact[column]
            for column in ("order_id", "unit_price", "quantity", "discount")
        )


@parametrize_query("snapshot_diff_to_changes")
def test_applying_diff_reproduces_new_snapshot(actual, tables):
    def build_snapshot(versions):
        columns = FACT_ORDERS.columns_except("insert_seq", "updated_at", "is_deleted")
        return {
            (f["order_id"], f["product_key"]): {c: f[c] for c in columns}
            for f in brute.active_facts(versions)
        }

    state = build_snapshot(
        [
            version
            for version in tables["fact_orders"]
            if version["updated_at"] < parse_utc("2025-04-01")
        ]
    )
    for event in actual:
        key = (event["order_id"], event["product_key"])
        before, after = (
            event[field] and fact_from_json(event[field])
            for field in ("before_data", "after_data")
        )
        assert state.pop(key, None) == before != after
        assert event["operation"] == (
            "c" if before is None else "d" if after is None else "u"
        )
        changed = (
            before
            and after
            and ",".join(
                sorted(column for column in before if before[column] != after[column])
            )
        )
        assert event["changed_columns"] == changed
        assert event["before_quantity"] == (before and before["quantity"])
        assert event["after_quantity"] == (after and after["quantity"])
        if after:
            state[key] = after
    assert state == build_snapshot(tables["fact_orders"])
