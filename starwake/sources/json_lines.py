"""Import and export warehouse rows as JSON Lines, the format used to exchange data with other systems."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from starwake.concurrency import run_concurrently
from starwake.functions.calendar import as_utc, timestamp_literal, parse_iso_timestamp
from starwake.functions.json_fields import to_json_object
from starwake.functions.sql import quoted_list
from starwake.model.entities import Field
from starwake.model.star import IMPORTED_FILES, QUARANTINED_LINES
from starwake.model.table import Table
from starwake.operators.frames import create_empty_df
from starwake.operators.images import typed_field_sql, with_raw_fields
from starwake.operators.joins import lookup_join
from starwake.operators.versions import latest_per_key
from starwake.sources.scratch import scratch_tables
from starwake.sources.store import Store, Transaction
from starwake.sources.warehouse import (
    last_insert_seq,
    next_insert_seq_sql,
    record_insert_seq,
    start_generation,
    collect_write_stats,
)

EXPORTED_LINES = Table("json_lines", "json_line string")


def export_lines(rows: DataFrame, table: Table, target: Store) -> DataFrame:
    """Export the rows as UTF-8 JSON Lines, replacing any previous export, and return the lines written.

    All columns except ``insert_seq`` are exported. Nulls are omitted, decimals are serialized as strings, and
    timestamps are in UTC with millisecond precision.
    """
    column_types = {
        column: table.types[column] for column in table.columns_except("insert_seq")
    }
    transaction = target.begin()
    part = transaction.new_part(EXPORTED_LINES)
    rows.selectExpr(to_json_object(column_types)).write.text(target.location(part))
    transaction.retire(EXPORTED_LINES)
    transaction.attach(EXPORTED_LINES, part)
    transaction.set_mark("export", part)
    transaction.commit()
    return read_exported_lines(target)


def get_latest_export_folder(target: Store) -> str:
    """Return the directory of the latest export, which contains only that export's files."""
    return target.location(target.snapshot().marks["export"])


def read_exported_lines(target: Store) -> DataFrame:
    """Read the lines of the latest export."""
    return target.spark.read.schema(EXPORTED_LINES.ddl).text(
        get_latest_export_folder(target)
    )


def parse_lines(lines_df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Parse each ``json_line`` into the table's schema, setting ``reason`` for invalid lines.

    Timestamps may use any format that ``parse_iso_timestamp`` accepts. ``updated_at`` defaults to ``run_time``
    and ``is_deleted`` to 0. The raw text is retained only for invalid lines.
    """

    def parse_field_sql(field: Field) -> str:
        if field.type == "timestamp":
            return parse_iso_timestamp(f"members.{field.name}")
        return typed_field_sql(field, "members", "json_line")

    fields = [Field(name, name, data_type) for name, data_type in table.types.items()]
    parsed_df = with_raw_fields(
        lines_df.filter("trim(json_line) != ''"), "json_line", fields, "members"
    )
    parsed_df = parsed_df.selectExpr(
        "*", *(f"{parse_field_sql(field)} AS {field.column}" for field in fields)
    )

    error_cases = ["WHEN members IS NULL THEN 'not a JSON object'"]
    error_cases += [
        f"WHEN {c} IS NULL AND members.{c} IS NOT NULL THEN 'unreadable {c}'"
        for c in table.columns
    ]
    error_cases += [f"WHEN {c} IS NULL THEN 'missing {c}'" for c in table.key]
    defaults = {"updated_at": timestamp_literal(run_time), "is_deleted": "0"}
    return parsed_df.selectExpr(
        "*", f"CASE {' '.join(error_cases)} END AS reason"
    ).selectExpr(
        *(
            f"coalesce({c}, {defaults[c]}) AS {c}" if c in defaults else c
            for c in table.columns
        ),
        "reason",
        "IF(reason IS NULL, NULL, json_line) AS json_line",
        *(column for column in lines_df.columns if column != "json_line"),
    )


def import_lines(
    path: str, table: Table, target: Store, run_time: datetime | None = None
) -> DataFrame:
    """Load the JSON Lines files under ``path`` into the table, quarantine invalid lines, and return the new rows.

    Each file's path, size and modification time are recorded in the same commit, so later imports skip it.
    """
    spark = target.spark
    run_time_utc = as_utc(run_time)
    transaction = target.begin()
    write_rows = _append_versions if table.versioned else _upsert_rows
    metadata_exprs = [
        f"'{table.name}' AS table_name",
        *(f"_metadata.{c}" for c in IMPORTED_FILES.columns_except("table_name")),
    ]
    lines_df = (
        spark.read.schema(EXPORTED_LINES.ddl)
        .text(path)
        .selectExpr("json_line", *metadata_exprs)
    )
    new_lines_df = lookup_join(
        lines_df,
        transaction.base.read(IMPORTED_FILES),
        IMPORTED_FILES.columns,
        "left_anti",
    )
    with scratch_tables(spark) as materialize:
        parsed_df = materialize(parse_lines(new_lines_df, table, run_time_utc))
        if parsed_df.isEmpty():
            return create_empty_df(spark, table)
        invalid_df = parsed_df.filter("reason IS NOT NULL").selectExpr(
            "*", f"{timestamp_literal(run_time_utc)} AS created_at"
        )
        loaded_df, _, _ = run_concurrently(
            spark,
            lambda: write_rows(transaction, table, parsed_df.filter("reason IS NULL")),
            lambda: transaction.append(QUARANTINED_LINES, invalid_df),
            lambda: transaction.append(
                IMPORTED_FILES, parsed_df.select(*IMPORTED_FILES.columns).distinct()
            ),
        )
    start_generation(transaction)
    transaction.commit()
    return loaded_df


def clear_import_history(transaction: Transaction, tables: Iterable[Table]) -> None:
    """Clear the import history of tables that are being replaced, so their files can be imported again."""
    if transaction.base.parts_of(IMPORTED_FILES):
        other_tables_filter = (
            f"table_name NOT IN ({quoted_list(table.name for table in tables)})"
        )
        transaction.replace(
            IMPORTED_FILES,
            transaction.base.read(IMPORTED_FILES).filter(other_tables_filter),
        )


def _append_versions(
    transaction: Transaction, table: Table, rows: DataFrame
) -> DataFrame:
    """Append row versions. Those without an ``insert_seq``, such as exported rows, are treated as the latest writes."""
    last_seq = last_insert_seq(transaction.base)
    sequenced_df = rows.selectExpr(
        "* EXCEPT (insert_seq)",
        f"coalesce(insert_seq, {next_insert_seq_sql(last_seq)}) AS insert_seq",
    )
    written_df = transaction.append(table, sequenced_df)
    record_insert_seq(
        transaction, collect_write_stats({table: written_df}), at_least=last_seq + 1
    )
    return written_df


def _upsert_rows(transaction: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Upsert into an unversioned table, replacing existing rows with the latest incoming row for each key."""
    order_columns = sorted(table.columns, key=lambda column: column != "updated_at")
    keys_df = rows.select(*table.key).distinct()
    transaction.replace(
        table,
        lookup_join(transaction.base.read(table), keys_df, table.key, "left_anti"),
    )
    return transaction.append(table, latest_per_key(rows, table.key, order_columns))
