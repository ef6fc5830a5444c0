"""Sequence numbering and storage layout for warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starwake.functions.calendar import storage_month
from starwake.model.star import FACT_ORDERS, ORDER_MONTH, STAR_TABLES
from starwake.model.table import Table
from starwake.operators.frames import parse_expressions, union_all
from starwake.sources.files import unique_name
from starwake.sources.store import Snapshot, Transaction

LAST_INSERT_SEQ = "last_insert_seq"
# Within a generation, new rows in versioned tables always have a higher insert_seq than existing rows.
GENERATION = "generation"


@dataclass(frozen=True)
class WriteStats:
    """Statistics for written rows. ``last_update`` is the maximum ``updated_at`` in microseconds."""

    rows: int = 0
    tombstones: int = 0
    last_insert_seq: int = 0
    last_update: int = 0


def collect_write_stats(
    dfs_by_table: Mapping[Table, DataFrame],
) -> dict[Table, WriteStats]:
    """Collect write statistics for multiple tables in a single Spark job."""
    combined_df = union_all(
        df.selectExpr(
            f"'{table.name}' AS name",
            f"{'is_deleted' if table.audited else 0} AS is_deleted",
            f"{'insert_seq' if table.versioned else '0L'} AS insert_seq",
            f"{'unix_micros(updated_at)' if table.audited else '0L'} AS updated_at",
        )
        for table, df in dfs_by_table.items()
    )
    aggs = parse_expressions(
        "count(*)", "count_if(is_deleted = 1)", "max(insert_seq)", "max(updated_at)"
    )
    stats = {
        name: WriteStats(*values)
        for name, *values in combined_df.groupBy("name").agg(*aggs).collect()
    }
    return {table: stats.get(table.name, WriteStats()) for table in dfs_by_table}


def last_insert_seq(warehouse: Snapshot) -> int:
    """Return the warehouse's maximum ``insert_seq``, scanning the tables only if no commit has recorded it."""
    recorded_seq = warehouse.marks.get(LAST_INSERT_SEQ)
    if recorded_seq is not None:
        return recorded_seq
    seq_df = union_all(
        warehouse.read(table).select("insert_seq")
        for table in STAR_TABLES
        if table.versioned
    )
    return seq_df.selectExpr("greatest(max(insert_seq), 0)").first()[0]


def record_insert_seq(
    transaction: Transaction, write_stats: Mapping[Table, WriteStats], at_least: int = 0
) -> None:
    """Record the highest ``insert_seq`` used. If two jobs write versions concurrently, this also makes one fail."""
    transaction.set_mark(
        LAST_INSERT_SEQ,
        max(at_least, *(stats.last_insert_seq for stats in write_stats.values())),
    )


def start_generation(transaction: Transaction) -> None:
    """Start a new generation to tell incremental readers that this job writes out of ``insert_seq`` order."""
    transaction.set_mark(GENERATION, unique_name())


def next_insert_seq_sql(after_seq: int) -> str:
    """Return SQL for unique sequence numbers above ``after_seq``. Allowing gaps avoids coordination between tasks."""
    return f"{after_seq}L + 1 + monotonically_increasing_id()"


def append_versions(
    transaction: Transaction, table: Table, df: DataFrame, after_seq: int
) -> DataFrame:
    """Append rows sequenced after all existing rows, sorted by key so that key filters can skip pages."""
    df = df.sortWithinPartitions(*table.key)
    if table.versioned:
        df = df.selectExpr("*", f"{next_insert_seq_sql(after_seq)} AS insert_seq")
    return transaction.append(table, df)


def replace_table(transaction: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table. Facts are partitioned by order month and sorted by key.

    Range partitioning on month and key splits large months across files without fragmenting small ones.
    """
    partition_cols = [ORDER_MONTH] if table == FACT_ORDERS else []
    if partition_cols:
        df = df.withColumn(ORDER_MONTH, storage_month("order_date")).repartitionByRange(
            *partition_cols, *table.key
        )
    df = df.sortWithinPartitions(*partition_cols, *table.key)
    if table.versioned and "insert_seq" not in df.columns:
        df = df.selectExpr("*", f"{next_insert_seq_sql(0)} AS insert_seq")
    return transaction.replace(table, df, partition_cols)
