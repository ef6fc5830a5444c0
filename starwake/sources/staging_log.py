"""The CDC staging log and its control data: watermarks, processed status, rejected messages and run history."""

from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.calendar import as_utc
from starwake.functions.sql import count_below
from starwake.model.staging import (
    CDC_EVENTS,
    LOAD_WATERMARKS,
    MESSAGE_ERRORS,
    PROCESSED_STEPS,
    RUN_LEDGER,
)
from starwake.operators.frames import from_records
from starwake.sources.ledger import RunLedger
from starwake.sources.store import ConcurrentChange, Snapshot, Store
from starwake.sources.tables import ParquetFolder

DEFAULT_LOAD_NAME = "warehouse"

_WATERMARK_PREFIX = "watermark:"
_PROCESSED_KEY = "processed"
_MAX_STEPS_PER_COMMIT = 32


def get_processed_watermark(events_df: DataFrame) -> int:
    """Return the highest processed event ID, or 0 if no event has been processed."""
    return (
        events_df.filter("processed")
        .selectExpr("coalesce(max(event_id), 0)")
        .first()[0]
    )


def get_max_event_id(events_df: DataFrame) -> int:
    """Return the highest event ID, or 0 if there are no positive IDs."""
    return events_df.selectExpr("greatest(max(event_id), 0)").first()[0]


class StagingLog:
    """An append-only log of CDC events, stored in its own directory.

    Marking events as processed does not rewrite any rows. The commit that advances a watermark also records the ID
    range and timestamp, and ``events`` applies those ranges at read time until compaction persists them in the rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Store(spark, root)
        self.ledger = RunLedger(spark, f"{self.store.folder.path}/{RUN_LEDGER.name}")

    def start_from(self, folder: ParquetFolder) -> "StagingLog":
        """Bootstrap a new log from the folder's ``cdc_events`` table without modifying that table."""
        self.store.start_from(folder, [CDC_EVENTS])
        return self

    def events(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return all events with their processed status, as of ``snapshot`` or the latest commit."""
        return _with_processed_status(snapshot or self.store.snapshot())

    def rejected_messages(self) -> DataFrame:
        """Read the error table: messages rejected during ingestion, with their offsets and rejection reasons."""
        return self.store.read(MESSAGE_ERRORS)

    def watermarks(self) -> DataFrame:
        """Return one row for each load that has a stored watermark."""
        records = [
            record
            for name, record in self.store.snapshot().marks.items()
            if name.startswith(_WATERMARK_PREFIX)
        ]
        return from_records(self.spark, records, LOAD_WATERMARKS.ddl)

    def watermark(
        self, load_name: str = DEFAULT_LOAD_NAME, snapshot: Snapshot | None = None
    ) -> int:
        """Return the load's stored watermark, falling back to the highest processed event ID."""
        snapshot = snapshot or self.store.snapshot()
        stored_watermark = snapshot.marks.get(_WATERMARK_PREFIX + load_name)
        return (
            stored_watermark["last_event_id"]
            if stored_watermark
            else get_processed_watermark(self.events(snapshot))
        )

    def advance_watermark(
        self,
        load_name: str,
        after_id: int | None,
        end_id: int,
        processed_at: datetime,
        only_if_unset: bool = False,
    ) -> None:
        """Advance the watermark to ``end_id`` and mark the covered events as processed in a single commit.

        The processed range is ``(after_id, end_id]``. If ``after_id`` is None, it starts at the beginning of the log.
        """
        timestamp = as_utc(processed_at).isoformat()

        def build_mark_updates(marks: Mapping[str, Any]) -> dict[str, Any]:
            stored_watermark = marks.get(_WATERMARK_PREFIX + load_name)
            if stored_watermark and only_if_unset:
                return {}
            record = stored_watermark or {
                "load_name": load_name,
                "last_event_id": 0,
                "created_at": timestamp,
            }
            record = {
                **record,
                "last_event_id": max(record["last_event_id"], end_id),
                "updated_at": timestamp,
            }
            return {
                _WATERMARK_PREFIX + load_name: record,
                _PROCESSED_KEY: _extend_ranges(
                    marks.get(_PROCESSED_KEY), after_id, end_id, timestamp
                ),
            }

        self._move_steps_to_table(self.store.update_marks(build_mark_updates))

    def forget_marks_of(self, compacted_snapshot: Snapshot) -> None:
        """Drop the processed ranges that were persisted in the rows when ``compacted_snapshot`` was rewritten."""
        persisted_ranges = compacted_snapshot.marks.get(_PROCESSED_KEY)

        def prune_persisted_ranges(marks: Mapping[str, Any]) -> dict[str, Any]:
            ranges = marks.get(_PROCESSED_KEY)
            if (
                not persisted_ranges
                or not ranges
                or ranges["after"] != persisted_ranges["after"]
            ):
                return {}
            last_persisted_id = persisted_ranges["steps"][-1][0]
            remaining_steps = [
                step for step in ranges["steps"] if step[0] > last_persisted_id
            ]
            return {
                _PROCESSED_KEY: (
                    {**ranges, "after": last_persisted_id, "steps": remaining_steps}
                    if remaining_steps
                    else None
                )
            }

        self.store.update_marks(prune_persisted_ranges)

    def _move_steps_to_table(self, snapshot: Snapshot) -> None:
        """Flush all but the last step to a table once the mark reaches the step limit, to keep commits small."""
        ranges = snapshot.marks.get(_PROCESSED_KEY)
        if not ranges or len(ranges["steps"]) < _MAX_STEPS_PER_COMMIT:
            return
        transaction = self.store.begin(snapshot)
        transaction.replace(
            PROCESSED_STEPS, _steps(snapshot, ranges, ranges["steps"][:-1]).coalesce(1)
        )
        transaction.set_mark(
            _PROCESSED_KEY,
            {**ranges, "steps": ranges["steps"][-1:], "more_in_table": True},
        )
        # A commit conflict is harmless: the steps stay in the mark until the next flush.
        with suppress(ConcurrentChange):
            transaction.commit()


def _extend_ranges(
    ranges: dict | None, after_id: int | None, end_id: int, processed_at: str
) -> dict:
    """Extend the contiguous processed ID ranges to cover ``(after_id, end_id]``. Each step is [last ID, timestamp]."""
    if not ranges:
        return {"after": after_id, "steps": [[end_id, processed_at]]}
    lower_bound = ranges["after"]
    steps = ranges["steps"]
    if lower_bound is not None and (after_id is None or after_id < lower_bound):
        lower_bound, steps = after_id, [[lower_bound, processed_at], *steps]
    if end_id > steps[-1][0]:
        steps = [*steps, [end_id, processed_at]]
    return {**ranges, "after": lower_bound, "steps": steps}


def _steps(snapshot: Snapshot, ranges: dict, recent_steps: list[list]) -> DataFrame:
    """Union ``recent_steps`` with the flushed steps that are still above the lower bound of ``ranges``."""
    steps_df = from_records(
        snapshot.spark,
        [dict(zip(PROCESSED_STEPS.columns, step)) for step in recent_steps],
        PROCESSED_STEPS.ddl,
    )
    if not ranges.get("more_in_table"):
        return steps_df
    above_lower_bound = (
        "true" if ranges["after"] is None else f"last_event_id > {ranges['after']}"
    )
    return steps_df.union(snapshot.read(PROCESSED_STEPS).filter(above_lower_bound))


def _with_processed_status(snapshot: Snapshot) -> DataFrame:
    events_df = snapshot.read(CDC_EVENTS)
    ranges = snapshot.marks.get(_PROCESSED_KEY)
    if not ranges:
        return events_df
    in_processed_range = f"event_id <= {ranges['steps'][-1][0]}"
    if ranges["after"] is not None:
        in_processed_range += f" AND event_id > {ranges['after']}"

    # Find each event's step by binary search. Spark prunes the search and the steps scan unless processed_at is read.
    sorted_steps_df = _steps(snapshot, ranges, ranges["steps"]).selectExpr(
        "sort_array(collect_list(struct(*))) AS steps"
    )
    steps_subquery = sorted_steps_df.selectExpr(
        "struct(steps.last_event_id AS ends, steps.processed_at AS times)"
    ).scalar()
    processed_at_expr = f"get(steps.times, {count_below('steps.ends', 'event_id')})"
    column_overrides = {
        "processed": f"processed OR ({in_processed_range}) AS processed",
        "processed_at": f"IF(NOT processed AND {in_processed_range}, {processed_at_expr}, processed_at) AS processed_at",
    }
    return events_df.withColumn("steps", steps_subquery).selectExpr(
        *(column_overrides.get(name, name) for name in CDC_EVENTS.columns)
    )
