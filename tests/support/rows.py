"""Helpers to convert, read, write and compare tables represented as lists of dictionaries."""

import math
import os
import time
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starwake.model.staging import CDC_EVENTS, CHANGE_MESSAGES, PIPELINE_RUNS
from starwake.model.star import STAR_TABLES
from starwake.model.table import Table

PIPELINE_TABLES = (CHANGE_MESSAGES, CDC_EVENTS, *STAR_TABLES)
ALL_TABLES = (
    *PIPELINE_TABLES,
    PIPELINE_RUNS,
    Table("customer", "c_custkey bigint, c_name string"),
    Table("part", "p_partkey bigint, p_type string, p_retailprice double"),
    Table("orders", "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"),
    Table(
        "lineitem",
        "l_orderkey bigint, l_partkey bigint, l_quantity double, l_discount double, l_shipdate timestamp_ntz",
    ),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "decimal(19,4)": pa.decimal128(19, 4),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(table: Table | str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using a ``Table`` or DDL string as schema. Omitted columns are null."""
    table = Table("rows", table) if isinstance(table, str) else table
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in table.types.items()]
        ),
    )


def frame(spark, table: Table | str, rows):
    return spark.createDataFrame(to_arrow_table(table, rows))


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(spark, expression, inputs: list[str | None]) -> list:
    """Evaluate a Column or SQL expression for each input string, provided in the ``text`` column."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    return [
        row["value"]
        for row in collect_dicts(
            frame(spark, "text string", zip(inputs)).select(column.alias("value"))
        )
    ]


def group_rows(rows, key) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def truncate_to_milliseconds(row: dict) -> dict:
    def truncate(value):
        return (
            value.replace(microsecond=value.microsecond // 1000 * 1000)
            if isinstance(value, datetime)
            else value
        )

    return {column: truncate(value) for column, value in row.items()}


def deliver(input_dir: Path, table: Table, rows, days_old: int = 0) -> None:
    """Write a Parquet file to a stream's input directory with the latest mtime, unless backdated by ``days_old``."""
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    temp_path = input_dir / ".arriving"
    mtime = time.time() + file_index - days_old * 86400
    pq.write_table(to_arrow_table(table, rows), temp_path)
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(input_dir / f"{file_index}.parquet")


def write_dataset(path: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``path`` as Parquet. Tables missing from ``tables`` are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow_table(table, tables.get(table.name, [])),
            path / f"{table.name}.parquet",
        )
    return str(path)


def read_dataset(path: str) -> dict[str, list[dict]]:
    return {
        table.name: pq.read_table(f"{path}/{table.name}.parquet").to_pylist()
        for table in PIPELINE_TABLES
    }


def run_sql(path: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{path}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict], columns=None) -> None:
    """Assert that rows match in any order, with a float tolerance. Compares all columns of ``actual`` by default."""
    columns = list(columns or (actual or expected or [{}])[0])

    def project_and_sort(rows):
        projected = [[row[column] for column in columns] for row in rows]
        return sorted(
            projected,
            key=lambda row: (
                [str(v) for v in row if not isinstance(v, float)],
                str(row),
            ),
        )

    for actual_row, expected_row in zip(
        project_and_sort(actual), project_and_sort(expected), strict=False
    ):
        assert all(
            map(_approx_equal, actual_row, expected_row)
        ), f"in {columns}\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)
