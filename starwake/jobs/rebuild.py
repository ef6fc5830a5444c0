"""Warehouse recovery using only the staging log."""

from datetime import datetime

from starwake.concurrency import run_concurrently
from starwake.functions.calendar import as_utc
from starwake.jobs.applying import write_changes
from starwake.jobs.incremental import applied_watermark_key
from starwake.model.star import FACT_KEYS, NON_CDC_DIMENSIONS
from starwake.plans.changes import ChangeSet
from starwake.plans.checks import ChecksFailed, find_orphan_keys
from starwake.plans.state import get_current_source_rows, latest_events
from starwake.sources.json_lines import clear_import_history
from starwake.sources.scratch import scratch_tables
from starwake.sources.staging_log import DEFAULT_LOAD_NAME, StagingLog, get_max_event_id
from starwake.sources.store import Snapshot, Store
from starwake.sources.tables import DataFrameSnapshot
from starwake.sources.warehouse import (
    record_insert_seq,
    replace_table,
    start_generation,
)


def rebuild_from_log(
    log: StagingLog,
    warehouse: Store,
    run_time: datetime | None = None,
    load_name: str = DEFAULT_LOAD_NAME,
) -> Snapshot:
    """Rebuild addresses, dates, customers, products and facts from the log's current source rows.

    Only suppliers, employees and shippers are read from the warehouse, so all other surrogate keys are derived.
    Products and order lines with unresolved lookups are quarantined. The tables are published only if no fact has
    an orphan key, after which the watermark advances to the end of the log.
    """
    spark = log.spark
    run_time_utc = as_utc(run_time)
    events = log.events()
    transaction = warehouse.begin()
    non_cdc_snapshot = DataFrameSnapshot(
        spark,
        {table.name: transaction.base.read(table) for table in NON_CDC_DIMENSIONS},
    )
    with scratch_tables(spark) as materializer:
        source_rows, max_event_id = run_concurrently(
            spark,
            lambda: materializer(get_current_source_rows(latest_events(events))),
            lambda: get_max_event_id(events),
        )
        changes = ChangeSet.from_scratch(
            source_rows, non_cdc_snapshot, run_time_utc, materializer
        )
        write_stats = write_changes(
            transaction,
            changes,
            lambda t: replace_table(transaction, t, changes.versions(t)),
        )
    for table, stats in write_stats.items():
        transaction.mark_compacted(table, stats.last_update)

    orphan = find_orphan_keys(transaction.preview(), FACT_KEYS).first()
    if orphan:
        raise ChecksFailed(
            f"Rebuilt facts use {orphan.column_name} {orphan.missing_key}, which its dimension lacks."
        )
    record_insert_seq(transaction, write_stats)
    start_generation(transaction)
    clear_import_history(transaction, write_stats)
    transaction.set_mark(applied_watermark_key(load_name), max_event_id)
    rebuilt_snapshot = transaction.commit()
    log.advance_watermark(load_name, None, max_event_id, run_time_utc)
    return rebuilt_snapshot
