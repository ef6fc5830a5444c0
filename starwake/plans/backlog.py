"""Queries over the backlog of events not yet applied to the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starwake.functions.json_fields import parse_row_image
from starwake.model.entities import ENTITIES, ORDER_DETAILS, ORDERS, Entity
from starwake.model.staging import ROW_KEY
from starwake.operators.frames import parse_expressions, from_records, union_all
from starwake.operators.joins import filter_by_keys
from starwake.operators.numbering import with_prefix_sum
from starwake.operators.sequences import with_window_columns, lead_column
from starwake.plans.events import (
    entity_filter_sql,
    get_keyed_events,
    extract_affected_ids,
)
from starwake.sources.scratch import materialize

DEFAULT_BATCH_SIZE = 1000


def get_pending_events(log: DataFrame, watermark: int) -> DataFrame:
    """Return events above the watermark, which is inlined as a literal for Parquet predicate pushdown."""
    return log.filter(f"event_id > {watermark}")


def summarize_unprocessed_events(log: DataFrame) -> DataFrame:
    """Count unprocessed events by table and operation, with the earliest and latest ingest times."""
    return (
        log.filter("NOT processed")
        .groupBy("source_table", "operation")
        .agg(
            *parse_expressions(
                "count(*) AS event_count",
                "min(ingested_at) AS oldest_event_at",
                "max(ingested_at) AS newest_event_at",
            )
        )
    )


def get_load_status(log: DataFrame, watermark: int) -> DataFrame:
    """Return a single-row summary of how far the load lags behind the log."""
    return log.selectExpr(
        f"bigint({watermark}) AS last_event_id",
        "coalesce(max(event_id), 0) AS latest_event_id",
        f"count_if(event_id > {watermark}) AS pending_events",
    ).selectExpr("*", "pending_events = 0 AS is_caught_up")


def summarize_affected_ids(
    events: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the event count and latest event ID for each affected customer, product and order."""
    return (
        extract_affected_ids(events, entities)
        .groupBy("entity", "business_id")
        .agg(*parse_expressions("count(*) AS events", "max(event_id) AS last_event_id"))
    )


def plan_batches(
    log: DataFrame, watermark: int, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Split the backlog into the batches that successive loads would process, returning one row per batch."""
    images = (
        parse_row_image(f"{side}_data", ORDERS.key) for side in ("after", "before")
    )
    order_ids = ", ".join(
        f"IF({entity_filter_sql([ORDERS, ORDER_DETAILS])}, {image}.order_id, NULL)"
        for image in images
    )
    events = get_pending_events(log, watermark).selectExpr(
        "event_id", f"array({order_ids}) AS order_ids"
    )
    numbered, _ = with_prefix_sum(
        materialize(events), ["event_id"], "1", "earlier", materialize
    )
    exploded = numbered.selectExpr(
        f"earlier DIV {batch_size} + 1 AS batch_number",
        "event_id",
        "posexplode_outer(order_ids) AS (side, order_id)",
    )
    batches = materialize(
        exploded.groupBy("batch_number").agg(
            *parse_expressions(
                "count_if(side = 0) AS events",
                "min(event_id) AS first_event_id",
                "max(event_id) AS last_event_id",
                "count(DISTINCT order_id) AS orders",
            )
        )
    )
    previous_batches = batches.selectExpr(
        "batch_number + 1 AS batch_number", "last_event_id AS previous_end"
    )
    return batches.join(previous_batches, "batch_number", "left").selectExpr(
        "* EXCEPT (orders, previous_end)",
        f"coalesce(previous_end, {watermark}) AS watermark_before",
        "orders",
    )


def find_skipped_events(log: DataFrame, watermark: int) -> DataFrame:
    """Return unprocessed events at or below the watermark, each with the next event ID for its key, if any.

    Only the event histories of the affected keys are shuffled.
    """
    is_skipped = f"NOT processed AND event_id <= {watermark}"
    skipped = log.filter(is_skipped)
    affected_keys = materialize(get_keyed_events(skipped).select(*ROW_KEY).distinct())
    histories = filter_by_keys(
        get_keyed_events(log).select("event_id", "processed", *ROW_KEY), affected_keys
    )
    with_next_event = with_window_columns(
        histories,
        ROW_KEY,
        "event_id",
        materialize,
        next_event_id=lead_column("event_id"),
    )
    return skipped.select("event_id", "source_table", "operation").join(
        with_next_event.filter(is_skipped).select(
            "event_id", "business_key", "next_event_id"
        ),
        "event_id",
        "left",
    )


def with_obsolete_flag(log: DataFrame) -> DataFrame:
    """Add ``obsolete``, which is true for processed events superseded by a later processed event with the same key.

    The flag is computed from IDs and keys only, then joined to the wide rows on the unique event ID, so a hot key
    cannot skew the join. Unprocessed events bypass the join and end up in separate files.
    """
    processed = log.filter("processed")
    keys = materialize(get_keyed_events(processed).select("event_id", *ROW_KEY))
    latest_per_key = keys.groupBy(*ROW_KEY).agg(
        *parse_expressions("max(event_id) AS event_id")
    )
    superseded = keys.join(latest_per_key, "event_id", "left_anti").selectExpr(
        "event_id", "true AS superseded"
    )
    flagged = processed.join(superseded, "event_id", "left")
    return flagged.selectExpr(*log.columns, "superseded IS NOT NULL AS obsolete").union(
        log.filter("NOT processed").selectExpr("*", "false AS obsolete")
    )


def compute_load_coverage(
    due_events: DataFrame, applied_counts: Mapping[str | None, int], watermark: int
) -> DataFrame:
    """Reconcile the events due for loading with the applied counts reported by the loads, per source table.

    A late-arriving event below the watermark is counted as skipped. Unsupported tables are grouped into
    a single row with a null ``source_table``.
    """
    applied_df = from_records(
        due_events.sparkSession,
        [
            {"source_table": table, "applied": event_count}
            for table, event_count in applied_counts.items()
            if event_count
        ],
        "source_table string, applied bigint",
    )
    events = due_events.selectExpr(
        f"IF({entity_filter_sql()}, source_table, NULL) AS source_table", "event_id"
    )
    return (
        union_all([events, applied_df])
        .groupBy("source_table")
        .agg(
            *parse_expressions(
                "count(event_id) AS events_due",
                "coalesce(sum(applied), 0) AS events_applied",
                f"count_if(event_id <= {watermark}) - coalesce(sum(applied), 0) AS events_skipped",
                f"count_if(event_id > {watermark}) AS events_pending",
                f"bigint({watermark}) AS watermark",
            )
        )
    )
