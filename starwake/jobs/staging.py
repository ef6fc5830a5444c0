"""Idempotent appends to the staging log, shared by backfills and streaming micro-batches."""

from datetime import datetime

from pyspark.sql import DataFrame

from starwake.concurrency import run_concurrently
from starwake.functions.calendar import as_utc, timestamp_literal
from starwake.model.staging import (
    ARCHIVED_EVENTS,
    CDC_EVENTS,
    MESSAGE_ERRORS,
    OFFSET_SPANS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from starwake.operators.frames import create_empty_df, parse_expressions, union_all
from starwake.operators.positions import (
    filter_by_bitmap,
    number_by_position,
    find_unseen_positions,
)
from starwake.plans.messages import (
    filter_accepted_events,
    deduplicate_messages,
    parse_messages,
    parse_envelopes,
    build_error_rows,
)
from starwake.sources.offsets import OffsetSpans
from starwake.sources.scratch import Materializer, scratch_tables
from starwake.sources.staging_log import StagingLog
from starwake.sources.store import Snapshot, Transaction

_LAST_EVENT_ID = "last_event_id"


def stage_messages(
    messages: DataFrame,
    log: StagingLog,
    job_name: str = "backfill",
    run_time: datetime | None = None,
) -> DataFrame:
    """Append new valid messages to the staging log and route rejected ones to its error table.

    New events get consecutive ids after the log's last id, ordered by topic, partition and offset. They are committed
    atomically with the log's high-water mark, so ids become visible strictly in order and a load cannot skip an
    uncommitted event. Staging the same messages again adds no events. Returns the new events.
    """
    spark, ingested_at = log.spark, as_utc(run_time)
    with scratch_tables(spark) as keep:
        with log.ledger.record_failure(job_name):
            transaction = log.store.begin()
            parsed, last_id, stored_ranges = run_concurrently(
                spark,
                lambda: keep(parse_messages(deduplicate_messages(messages))),
                lambda: _last_event_id(transaction.base),
                lambda: _get_stored_offset_ranges(transaction.base, keep),
            )
            (accepted_count, rejected_count), offsets = run_concurrently(
                spark,
                parsed.selectExpr(
                    "sum(IF(error_type IS NULL, deliveries, 0))", "count(error_type)"
                ).first,
                lambda: OffsetSpans.of_batch(parsed, stored_ranges, keep),
            )
        if not accepted_count and not rejected_count:
            return create_empty_df(spark, CDC_EVENTS)

        def append_events() -> tuple[DataFrame, int]:
            return _append_new_events(
                transaction,
                filter_accepted_events(parsed),
                offsets,
                last_id,
                ingested_at,
                keep,
            )

        def append_errors() -> None:
            if rejected_count:
                _append_new_errors(
                    transaction,
                    build_error_rows(parsed, job_name, ingested_at),
                    offsets,
                )

        with log.ledger.record(job_name, accepted_count) as run:
            (events, staged_count), _, _ = run_concurrently(
                spark,
                append_events,
                append_errors,
                lambda: transaction.replace(OFFSET_SPANS, offsets.spans),
            )
            transaction.set_mark(_LAST_EVENT_ID, last_id + staged_count)
            transaction.commit()
            run.records_written = staged_count
    return events


def write_dead_letters(
    messages: DataFrame,
    log: StagingLog,
    job_name: str = "dead_letters",
    run_time: datetime | None = None,
) -> DataFrame:
    """Append new rejected messages to the error table and return the full table. No events are staged."""
    transaction = log.store.begin()
    with scratch_tables(log.spark) as keep:
        rejected = build_error_rows(
            parse_envelopes(messages), job_name, as_utc(run_time)
        )
        errors = keep(rejected.dropDuplicates(list(POSITION_COLUMNS)))
        offsets = OffsetSpans.of_batch(
            errors, _get_stored_offset_ranges(transaction.base, keep), keep
        )
        _append_new_errors(transaction, errors, offsets)
        transaction.replace(OFFSET_SPANS, offsets.spans)
    return transaction.commit().read(MESSAGE_ERRORS)


def _append_new_events(
    transaction: Transaction,
    accepted: DataFrame,
    offsets: OffsetSpans,
    last_id: int,
    ingested_at: datetime,
    keep: Materializer,
) -> tuple[DataFrame, int]:
    """Append events whose Kafka position is not in the log or its archive, and return them with their count.

    The log is scanned only where its offset ranges overlap the batch's, which is rare. Deduplication and id
    assignment use a bitmap to avoid a global sort of the wide rows.
    """
    existing = offsets.shared(
        transaction.base.read(CDC_EVENTS).union(transaction.base.read(ARCHIVED_EVENTS))
    )
    numbered, new_count = number_by_position(
        accepted, find_unseen_positions(accepted, existing), "place", keep
    )
    if not new_count:
        return create_empty_df(transaction.base.spark, CDC_EVENTS), 0
    events = numbered.selectExpr(
        "*",
        f"place + {last_id} AS event_id",
        "false AS processed",
        "timestamp(NULL) AS processed_at",
        f"{timestamp_literal(ingested_at)} AS ingested_at",
    )
    return (
        transaction.append(CDC_EVENTS, events.sortWithinPartitions("event_id")),
        new_count,
    )


def _append_new_errors(
    transaction: Transaction, errors: DataFrame, offsets: OffsetSpans
) -> None:
    if offsets.bounds != "false" and transaction.base.parts_of(MESSAGE_ERRORS):
        errors = filter_by_bitmap(
            errors,
            find_unseen_positions(
                errors, offsets.shared(transaction.base.read(MESSAGE_ERRORS))
            ),
        )
    transaction.append(MESSAGE_ERRORS, errors.hint("rebalance"))


def _last_event_id(snapshot: Snapshot) -> int:
    """Return the highest event id. Each batch stores it, so only the first batch needs a table scan."""
    if _LAST_EVENT_ID in snapshot.marks:
        return snapshot.marks[_LAST_EVENT_ID]
    return (
        snapshot.read(CDC_EVENTS)
        .union(snapshot.read(ARCHIVED_EVENTS))
        .selectExpr("coalesce(max(event_id), 0)")
        .first()[0]
    )


def _get_stored_offset_ranges(snapshot: Snapshot, keep: Materializer) -> DataFrame:
    """Return the ingested offset ranges. Each batch stores them, so only the first batch needs a table scan."""
    if snapshot.parts_of(OFFSET_SPANS):
        return snapshot.read(OFFSET_SPANS)
    positions = union_all(
        snapshot.read(table).select(*POSITION_COLUMNS)
        for table in (CDC_EVENTS, ARCHIVED_EVENTS, MESSAGE_ERRORS)
    )
    offset_bounds = parse_expressions(
        "min(kafka_offset) AS first_offset", "max(kafka_offset) AS last_offset"
    )
    return keep(positions.groupBy(*PARTITION_COLUMNS).agg(*offset_bounds))
