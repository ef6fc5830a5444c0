"""Full refresh of the warehouse from a source snapshot."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.concurrency import memoize, run_concurrently
from starwake.functions.calendar import as_utc, timestamp_literal
from starwake.jobs.validation import save_report
from starwake.model.star import (
    CDC_TARGET_TABLES,
    STAR_TABLES,
    UNRESOLVED_LOOKUPS,
    UNSUPPORTED_EVENTS,
    get_star_tables,
)
from starwake.model.table import Table
from starwake.operators.frames import from_records
from starwake.plans.checks import (
    ChecksFailed,
    require_checks_passed,
    validate_initial_load,
)
from starwake.sources.json_lines import clear_import_history
from starwake.sources.mapped import ColumnMap, MappedSnapshot
from starwake.sources.scratch import Materializer, scratch_tables
from starwake.sources.snapshots import SourceSnapshot
from starwake.sources.store import Store
from starwake.sources.tables import TableSnapshot
from starwake.sources.warehouse import (
    WriteStats,
    last_insert_seq,
    record_insert_seq,
    replace_table,
    start_generation,
    collect_write_stats,
)


def full_refresh(
    source: TableSnapshot,
    target: Store,
    run_time: datetime | None = None,
    expected_rows: Mapping[str, int] | None = None,
    strict: bool = False,
    tables: Sequence[Table] = STAR_TABLES,
) -> DataFrame:
    """Overwrite ``tables`` (all ten by default) with the source's active rows, stamped with the run time.

    Each source table is read once into a scratch table that is used for both counting and writing, so concurrent source
    changes cannot fail the reconciliation. Nothing is written if a source row count differs from ``expected_rows``, and
    nothing is published if a target row count differs from its source. The initial-load checks run on the new
    warehouse and their report is saved; with ``strict``, a failed check also prevents publishing. Readers switch to
    the new warehouse atomically. Returns the source and target row counts of each table.
    """
    spark = target.spark
    run_time_utc = as_utc(run_time)
    transaction = target.begin()
    expected_counts = {
        table: expected_rows[table.name]
        for table in get_star_tables(expected_rows or {})
    }
    if unloaded_tables := [
        table.name for table in expected_counts if table not in tables
    ]:
        raise ValueError(
            f"rows are expected of tables that are not loaded: {', '.join(unloaded_tables)}"
        )

    def validate() -> DataFrame:
        snapshot = transaction.preview()
        checks = validate_initial_load(snapshot, expected_rows)
        return save_report(
            transaction, "initial", checks, snapshot.version, run_time_utc
        )

    with scratch_tables(spark) as materializer:
        readers = {
            table: memoize(
                partial(_read_source_table, source, table, run_time_utc, materializer)
            )
            for table in tables
        }
        get_source_stats = memoize(
            lambda: collect_write_stats(
                dict(
                    zip(tables, run_concurrently(spark, *readers.values()), strict=True)
                )
            )
        )
        if expected_counts:
            _validate_row_counts("source", get_source_stats(), expected_counts)

        def write(table: Table) -> DataFrame:
            return replace_table(transaction, table, readers[table]())

        source_stats, *written_dfs = run_concurrently(
            spark, get_source_stats, *(partial(write, table) for table in tables)
        )
    target_stats, report = run_concurrently(
        spark,
        lambda: collect_write_stats(dict(zip(tables, written_dfs, strict=True))),
        validate,
    )
    _validate_row_counts(
        "target",
        target_stats,
        {table: stats.rows for table, stats in source_stats.items()},
    )
    if strict:
        require_checks_passed(report)

    check_passed = {check.check_name: check.passed for check in report.collect()}
    for table in tables:
        if check_passed[f"rows:{table.name}"]:
            transaction.mark_compacted(table, target_stats[table].last_update)
    covers_cdc_tables = set(tables).issuperset(CDC_TARGET_TABLES)
    if covers_cdc_tables:
        transaction.retire(UNRESOLVED_LOOKUPS)
        transaction.retire(UNSUPPORTED_EVENTS)
    record_insert_seq(
        transaction,
        target_stats,
        at_least=0 if covers_cdc_tables else last_insert_seq(transaction.base),
    )
    start_generation(transaction)
    clear_import_history(transaction, tables)
    transaction.commit()

    counts = [
        {
            "table_name": table.name,
            "source_rows": source_stats[table].rows,
            "target_rows": target_stats[table].rows,
        }
        for table in tables
    ]
    summary = from_records(
        spark, counts, "table_name string, source_rows bigint, target_rows bigint"
    )
    return summary.selectExpr("*", "source_rows = target_rows AS is_valid")


def load_mapped_tables(
    source: SourceSnapshot,
    target: Store,
    mappings: Mapping[str, ColumnMap | str],
    run_time: datetime | None = None,
    expected_rows: Mapping[str, int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run ``full_refresh`` on only the tables with a query or column map in ``mappings``; see ``MappedSnapshot``."""
    run_time_utc = as_utc(run_time)
    mapped_source = MappedSnapshot(source, mappings, run_time_utc)
    return full_refresh(
        mapped_source, target, run_time_utc, expected_rows, strict, mapped_source.tables
    )


def _read_source_table(
    source: TableSnapshot, table: Table, at: datetime, keep: Materializer
) -> DataFrame:
    df = source.active(table)
    return keep(
        df.withColumn("updated_at", F.expr(timestamp_literal(at)))
        if table.audited
        else df
    )


def _validate_row_counts(
    side: str, actual: Mapping[Table, WriteStats], expected: Mapping[Table, int]
) -> None:
    mismatches = [
        f"{t.name} has {actual[t].rows} rows instead of {n}"
        for t, n in expected.items()
        if actual[t].rows != n
    ]
    if mismatches:
        raise ChecksFailed(f"In the {side}, {'; '.join(mismatches)}.")
