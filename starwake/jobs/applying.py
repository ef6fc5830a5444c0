"""Change set planning and writing, shared by the incremental load, repair and rebuild jobs."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starwake.concurrency import memoize, run_concurrently
from starwake.jobs.dimension_index import extend_index, get_candidate_versions
from starwake.jobs.source_state import get_latest_events, refresh_source_state
from starwake.model.entities import ORDERS
from starwake.model.star import (
    FACT_ORDERS,
    CDC_TARGET_TABLES,
    NON_CDC_DIMENSIONS,
    UNRESOLVED_LOOKUPS,
)
from starwake.model.table import Table
from starwake.operators.ranges import Range, in_ranges_sql, compute_ranges_by_group
from starwake.plans.changes import ChangeSet
from starwake.plans.quarantine import answered_by, ids_to_rebuild
from starwake.plans.state import NUMERIC_ID_SQL, get_current_source_rows
from starwake.sources.scratch import Materializer
from starwake.sources.store import Snapshot, Transaction
from starwake.sources.tables import DataFrameSnapshot
from starwake.sources.warehouse import (
    GENERATION,
    LAST_INSERT_SEQ,
    WriteStats,
    append_versions,
    last_insert_seq,
    record_insert_seq,
    collect_write_stats,
)

_LAST_RETRY_CONTEXT = "lookups_tried_under"
_BACKLOG_START = "backlog_started_after"


def plan_changes(
    changed_ids: DataFrame,
    log: Snapshot,
    log_end: int,
    warehouse: Snapshot,
    run_time: datetime,
    keep: Materializer,
    more_pending: bool,
) -> ChangeSet:
    """Plan the changes that rebuild ``changed_ids`` from the current source rows of the entire log.

    A quarantined lookup is retried when the batch contains its missing reference. All quarantined lookups are retried
    if any of their other dependencies changed since the previous load.
    """
    retry_lookups = warehouse.read(UNRESOLVED_LOOKUPS)
    if warehouse.marks.get(_LAST_RETRY_CONTEXT) == _get_retry_context(
        warehouse, more_pending
    ):
        retry_lookups = answered_by(retry_lookups, changed_ids)

    def find_affected_ids() -> tuple[DataFrame, dict[str, list[Range]]]:
        ids = keep(ids_to_rebuild(changed_ids, retry_lookups))
        return ids, compute_ranges_by_group(ids, "entity", NUMERIC_ID_SQL)

    state, (affected_ids, id_ranges) = run_concurrently(
        log.spark, partial(refresh_source_state, log, log_end), find_affected_ids
    )
    source_rows = keep(
        get_current_source_rows(get_latest_events(state, affected_ids, id_ranges))
    )
    facts = warehouse.read(FACT_ORDERS).filter(
        in_ranges_sql("order_id", id_ranges.get(ORDERS.subject, []))
    )
    candidates = DataFrameSnapshot(
        log.spark,
        {
            FACT_ORDERS.name: facts,
            **get_candidate_versions(warehouse, affected_ids, source_rows, keep),
        },
    )
    generation, backlog_seq = warehouse.marks.get(_BACKLOG_START) or (None, None)
    backlog_seq = backlog_seq if generation == warehouse.marks.get(GENERATION) else None
    return ChangeSet(
        affected_ids,
        source_rows,
        warehouse,
        run_time,
        keep,
        more_pending,
        candidates,
        backlog_seq,
    )


def append_changes(
    transaction: Transaction, changes: ChangeSet, last_write_wins: bool
) -> dict[Table, WriteStats]:
    """Append the changes as new row versions with later insert sequence numbers; see ``write_changes``."""
    get_last_seq = memoize(lambda: last_insert_seq(transaction.base))

    def append(table: Table) -> DataFrame:
        return append_versions(
            transaction, table, changes.versions(table, last_write_wins), get_last_seq()
        )

    write_stats, _ = run_concurrently(
        transaction.base.spark,
        partial(write_changes, transaction, changes, append),
        partial(extend_index, transaction),
    )
    for table, stats in write_stats.items():
        if not stats.rows:
            transaction.discard(table)
    record_insert_seq(transaction, write_stats, get_last_seq())
    backlog_seq = get_last_seq() if changes.backlog_seq is None else changes.backlog_seq
    backlog_start = [transaction.base.marks.get(GENERATION), backlog_seq]
    transaction.set_mark(
        _BACKLOG_START, backlog_start if changes.more_pending else None
    )
    transaction.set_mark(
        _LAST_RETRY_CONTEXT,
        _get_retry_context(transaction.preview(), changes.more_pending),
    )
    return write_stats


def write_changes(
    transaction: Transaction, changes: ChangeSet, write: Callable[[Table], DataFrame]
) -> dict[Table, WriteStats]:
    """Write the dimensions, then the dependent facts and the quarantine table, and return write statistics.

    The fact lookups run concurrently with the dimension writes.
    """
    spark = transaction.base.spark
    dimensions = [table for table in CDC_TARGET_TABLES if table != FACT_ORDERS]
    _, _, *dimension_dfs = run_concurrently(
        spark,
        changes.orders,
        changes.lines,
        *(partial(write, table) for table in dimensions)
    )
    facts, _ = run_concurrently(
        spark,
        lambda: write(FACT_ORDERS),
        lambda: transaction.replace(UNRESOLVED_LOOKUPS, changes.quarantine()),
    )
    return collect_write_stats(
        {**dict(zip(dimensions, dimension_dfs, strict=True)), FACT_ORDERS: facts}
    )


def _get_retry_context(warehouse: Snapshot, more_pending: bool) -> list:
    """Return the state outside the batch that determines the outcome of retrying a quarantined row.

    It covers the rows written by other jobs and whether a later batch may still supply the missing reference.
    """
    non_cdc_parts = [
        part for table in NON_CDC_DIMENSIONS for part in warehouse.parts_of(table)
    ]
    return [non_cdc_parts, warehouse.marks.get(LAST_INSERT_SEQ), more_pending]
