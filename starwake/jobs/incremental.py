"""Incremental load that applies one batch of pending events as new row versions and tombstones."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starwake.concurrency import run_concurrently
from starwake.functions.calendar import as_utc
from starwake.functions.sql import quoted
from starwake.jobs.applying import append_changes, plan_changes
from starwake.jobs.source_state import log_end
from starwake.model.entities import ENTITIES
from starwake.model.star import CDC_TARGET_TABLES, UNSUPPORTED_EVENTS
from starwake.model.table import Table
from starwake.operators.frames import from_records
from starwake.operators.numbering import find_nth_smallest
from starwake.plans.backlog import DEFAULT_BATCH_SIZE, get_pending_events
from starwake.plans.changes import ChangeSet
from starwake.plans.checks import (
    ChecksFailed,
    describe_unresolved,
    describe_unsupported,
)
from starwake.plans.events import entity_filter_sql, extract_affected_ids
from starwake.plans.quarantine import not_answered_by
from starwake.sources.scratch import scratch_tables
from starwake.sources.staging_log import DEFAULT_LOAD_NAME, StagingLog, get_max_event_id
from starwake.sources.store import Snapshot, Store, Transaction
from starwake.sources.warehouse import WriteStats

_RANGE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for an incremental load.

    batch_size: maximum number of events per run; None loads all pending events.
    run_time: timestamp for tombstones and for changes without a source timestamp; defaults to the current time.
    strict: fail on unsupported events and unresolved lookups before writing to the warehouse, instead of
        quarantining them. A lookup may still be deferred if its customer or product arrives in a later batch.
    load_name: key under which the watermark is stored, one for each warehouse loaded from the log.
    last_write_wins: advance a new version's ``updated_at`` to that of the stored version where needed. Versions use
        source timestamps while tombstones use run times, so without this, a row recreated before the run that
        applied its delete stays masked by its tombstone.
    """

    batch_size: int | None = DEFAULT_BATCH_SIZE
    run_time: datetime | None = None
    strict: bool = False
    load_name: str = DEFAULT_LOAD_NAME
    last_write_wins: bool = False

    def __post_init__(self) -> None:
        if self.batch_size is not None and self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")


@dataclass(frozen=True)
class Batch:
    """The ``events`` processed by one run, up to and including event id ``end``.

    ``counts`` holds the event count per source table; unsupported events are counted under the key None.
    """

    events: DataFrame
    end: int
    counts: dict[str | None, int]

    @property
    def size(self) -> int:
        """The number of events."""
        return sum(self.counts.values())


@dataclass(frozen=True)
class Backlog:
    """The pending ``events`` in a ``log`` snapshot, with ids above ``watermark`` and up to ``end``."""

    log: Snapshot
    events: DataFrame
    watermark: int
    end: int

    @property
    def is_empty(self) -> bool:
        """Whether there are no pending events."""
        return self.end == self.watermark

    def first(self, size: int | None) -> Batch:
        """Return a batch of the first ``size`` events by id, or all events if ``size`` is None.

        To avoid scanning the whole backlog, the range starts at ``size`` ids and grows only as gaps in the ids require.
        """
        range_size = size or self.end - self.watermark
        batch = self._through(self.watermark + range_size)
        while self.watermark + range_size < self.end and batch.size < size:
            range_size *= _RANGE_GROWTH_FACTOR
            batch = self._through(self.watermark + range_size)
        if size is None or batch.size <= size:
            return batch
        return self._through(
            find_nth_smallest(
                batch.events, "event_id", size, self.watermark + 1, batch.end
            )
        )

    def _through(self, event_id: int) -> Batch:
        events = self.events.filter(f"event_id <= {min(event_id, self.end)}")
        predicates = {
            entity.table: f"source_table = {quoted(entity.table)}"
            for entity in ENTITIES
        }
        predicates[None] = f"NOT {entity_filter_sql()}"
        max_event_id, *counts = events.selectExpr(
            "max(event_id)",
            *(f"count_if({predicate})" for predicate in predicates.values()),
        ).first()
        return Batch(events, max_event_id, dict(zip(predicates, counts, strict=True)))


@dataclass(frozen=True)
class LoadResult:
    """The result of one run: the new ``watermark``, the observed ``log_end``, event counts and write statistics."""

    watermark: int
    log_end: int
    events: dict[str | None, int] = field(default_factory=dict)
    written: dict[Table, WriteStats] = field(default_factory=dict)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return a run summary with one row per CDC target table."""
        run_metrics = {"events": sum(self.events.values()), "watermark": self.watermark}
        stats_by_table = {
            table.name: self.written.get(table, WriteStats())
            for table in CDC_TARGET_TABLES
        }
        rows = [
            {
                "table_name": name,
                "upserts": stats.rows - stats.tombstones,
                "tombstones": stats.tombstones,
                **run_metrics,
            }
            for name, stats in stats_by_table.items()
        ]
        schema = "table_name string, upserts bigint, tombstones bigint, events bigint, watermark bigint"
        return from_records(spark, rows, schema)


def load_batch(
    log: StagingLog,
    warehouse: Store,
    options: LoadOptions | None = None,
    confirm: Callable[[], None] = lambda: None,
) -> LoadResult:
    """Apply the next batch of pending events to the warehouse, then advance the watermark.

    All tables are updated in one commit, so a failed run leaves the warehouse and the watermark unchanged and is
    safe to retry. A run with no pending events is a no-op. ``confirm`` is a pre-commit hook that can abort the
    commit by raising an exception.
    """
    options, transaction = options or LoadOptions(), warehouse.begin()
    backlog = find_backlog(log, transaction.base, options)
    if backlog.is_empty:
        return LoadResult(backlog.watermark, backlog.end)
    batch = backlog.first(options.batch_size)
    run_time_utc = as_utc(options.run_time)

    with log.ledger.record(options.load_name, batch.size) as run, scratch_tables(
        log.spark
    ) as materializer:
        changed_ids = extract_affected_ids(batch.events)
        more_pending = batch.end < backlog.end
        changes = plan_changes(
            changed_ids,
            backlog.log,
            backlog.end,
            transaction.base,
            run_time_utc,
            materializer,
            more_pending,
        )
        if options.strict:
            _validate_batch(batch, backlog, changes)
        write_stats, _ = run_concurrently(
            log.spark,
            lambda: append_changes(transaction, changes, options.last_write_wins),
            lambda: _quarantine_unsupported(transaction, batch),
        )
        transaction.set_mark(applied_watermark_key(options.load_name), batch.end)
        confirm()
        transaction.commit()
        run.records_written = sum(stats.rows for stats in write_stats.values())
        log.advance_watermark(
            options.load_name, backlog.watermark, batch.end, run_time_utc
        )
    return LoadResult(batch.end, backlog.end, batch.counts, write_stats)


def applied_watermark_key(load_name: str) -> str:
    """Return the warehouse metadata key for the last applied event id, which is committed atomically with the rows."""
    return f"applied:{load_name}"


def find_backlog(log: StagingLog, warehouse: Snapshot, options: LoadOptions) -> Backlog:
    """Return the backlog of unapplied events. The warehouse's applied watermark takes precedence over the log's.

    It is ahead if a run stopped after committing but before advancing the log's watermark, which is then advanced here.
    It is behind if the warehouse was restored from a backup, in which case the events since that backup are replayed.
    """
    snapshot = log.store.snapshot()
    log_watermark = log.watermark(options.load_name, snapshot)
    applied_watermark = warehouse.marks.get(
        applied_watermark_key(options.load_name), log_watermark
    )
    if applied_watermark > log_watermark:
        if applied_watermark > get_max_event_id(log.events(snapshot)):
            raise ChecksFailed(
                f"The warehouse holds event {applied_watermark}, which this log lacks: it was fed by another one."
            )
        log.advance_watermark(
            options.load_name,
            log_watermark,
            applied_watermark,
            as_utc(options.run_time),
        )
    return Backlog(
        snapshot,
        get_pending_events(log.events(snapshot), applied_watermark),
        applied_watermark,
        log_end(snapshot, applied_watermark),
    )


def _quarantine_unsupported(transaction: Transaction, batch: Batch) -> None:
    if batch.counts[None]:
        transaction.append(
            UNSUPPORTED_EVENTS, batch.events.filter(f"NOT {entity_filter_sql()}")
        )


def _validate_batch(batch: Batch, backlog: Backlog, changes: ChangeSet) -> None:
    unresolved = changes.unresolved_lookups()
    if changes.more_pending and not unresolved.isEmpty():
        unresolved = not_answered_by(
            unresolved,
            extract_affected_ids(get_pending_events(backlog.events, batch.end)),
        )
    error_message = f"{describe_unsupported(batch.events)} {describe_unresolved(unresolved)}".strip()
    if error_message:
        raise ChecksFailed(error_message)
