"""Compaction of the append-only tables. These jobs can run concurrently with ingestion and loading."""

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starwake.concurrency import run_concurrently
from starwake.functions.calendar import timestamp_literal, storage_month
from starwake.model.staging import ARCHIVED_EVENTS, CDC_EVENTS, MESSAGE_ERRORS
from starwake.model.star import (
    FACT_ORDERS,
    CDC_TARGET_TABLES,
    ORDER_MONTH,
    UNSUPPORTED_EVENTS,
    VALIDATION_REPORTS,
)
from starwake.model.table import Table
from starwake.operators.frames import parse_expressions, union_all
from starwake.operators.versions import get_latest_versions
from starwake.plans.backlog import with_obsolete_flag
from starwake.sources.staging_log import StagingLog
from starwake.sources.store import ConcurrentChange, Store
from starwake.sources.warehouse import replace_table, collect_write_stats


def merge_small_parts(store: Store, tables: Iterable[Table]) -> None:
    """Merge the small files produced by frequent batches, without changing rows or rewriting large parts."""

    def merge(table: Table) -> None:
        transaction = store.begin()
        if parts := transaction.base.small_parts(table):
            transaction.retire(table, parts)
            transaction.append(
                table, store.read_parts(table, parts).orderBy(*table.stored_order)
            )
            # If a concurrent job has already replaced these parts, the merge is no longer needed.
            with suppress(ConcurrentChange):
                transaction.commit()

    run_concurrently(store.spark, *(partial(merge, table) for table in tables))


def tidy_log(log: StagingLog) -> None:
    """Merge the small files written by ingestion. This is cheap enough to run after every load."""
    merge_small_parts(log.store, [CDC_EVENTS, MESSAGE_ERRORS])


def tidy_warehouse(warehouse: Store) -> None:
    """Merge the small files written by loads. This is cheap enough to run after every load."""
    merge_small_parts(
        warehouse, [*CDC_TARGET_TABLES, UNSUPPORTED_EVENTS, VALIDATION_REPORTS]
    )


def compact_log(log: StagingLog) -> DataFrame:
    """Archive superseded processed events and return the events that remain in the log.

    The watermark, pending events and current source rows are unchanged. Both tables are written in a single pass
    and published in a single commit.
    """
    store = log.store
    transaction = store.begin()
    part = transaction.new_part(CDC_EVENTS)
    flagged_events = with_obsolete_flag(
        log.events(transaction.base)
    ).sortWithinPartitions("obsolete", "event_id")
    flagged_events.write.partitionBy("obsolete").parquet(store.location(part))
    transaction.retire(CDC_EVENTS)
    for table, partition_path in (
        (CDC_EVENTS, f"{part}/obsolete=false"),
        (ARCHIVED_EVENTS, f"{part}/obsolete=true"),
    ):
        if store.folder.exists(partition_path):
            transaction.attach(table, partition_path)
    transaction.commit()
    log.forget_marks_of(transaction.base)
    return log.events()


def compact_table(warehouse: Store, table: Table) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a warehouse table to the latest version per key and return its rows before and after.

    Tombstones are retained because they must still supersede older versions that arrive late.
    """
    transaction = warehouse.begin()
    compacted_df = replace_table(transaction, table, transaction.base.newest(table))
    transaction.mark_compacted(
        table, collect_write_stats({table: compacted_df})[table].last_update
    )
    transaction.commit()
    return transaction.base.read(table), compacted_df


def compact_facts_before(warehouse: Store, cutoff: datetime) -> None:
    """Compact the fact versions older than ``cutoff``. All later versions are appended after the month partitions."""
    transaction = warehouse.begin()
    versions = transaction.base.read(FACT_ORDERS)
    is_before_cutoff = f"updated_at < {timestamp_literal(cutoff)}"
    compacted_df = replace_table(
        transaction,
        FACT_ORDERS,
        get_latest_versions(versions.filter(is_before_cutoff), FACT_ORDERS),
    )
    transaction.mark_compacted(
        FACT_ORDERS,
        collect_write_stats({FACT_ORDERS: compacted_df})[FACT_ORDERS].last_update,
    )
    transaction.append(
        FACT_ORDERS,
        versions.filter(f"NOT {is_before_cutoff}").sortWithinPartitions(
            *FACT_ORDERS.key
        ),
    )
    transaction.commit()


def compact_warehouse(warehouse: Store) -> None:
    """Compact every CDC target table."""
    run_concurrently(
        warehouse.spark,
        *(partial(compact_table, warehouse, table) for table in CDC_TARGET_TABLES),
    )


def compact_facts(warehouse: Store) -> DataFrame:
    """Compact the fact table into one partition per order month and return monthly row counts before and after.

    Versions are deduplicated across partitions because an order's date can change.
    """
    before_df, after_df = compact_table(warehouse, FACT_ORDERS)
    return (
        union_all(
            [
                before_df.selectExpr("order_date"),
                after_df.selectExpr("order_date", "is_deleted"),
            ]
        )
        .groupBy(storage_month("order_date").alias(ORDER_MONTH))
        .agg(
            *parse_expressions(
                "count_if(is_deleted IS NULL) AS versions_before",
                "count(is_deleted) AS rows_kept",
                "count_if(is_deleted = 1) AS tombstones_kept",
            )
        )
    )
