"""Incrementally updated tables with one row per key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starwake.model.table import Table
from starwake.operators.joins import filter_by_keys
from starwake.operators.ranges import compute_covering_ranges, in_ranges_sql
from starwake.operators.versions import latest_per_key
from starwake.sources.store import Snapshot, Transaction


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table in which ``combine`` reduces the rows for each key to one.

    To avoid a full table rewrite per batch, each batch is appended as a separate part and parts are merged at read
    time. Once enough small parts accumulate, they are compacted into a later batch.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_latest(cls, table: Table, *order_by: str) -> "LiveTable":
        """Create a table that keeps the row with the highest ``order_by`` values for each key."""
        return cls(table, lambda df: latest_per_key(df, table.key, order_by))

    def read(
        self,
        snapshot: Snapshot,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return one row per key. ``key_filter`` runs before the shuffle and must keep or drop all rows of a key."""
        stored_df = key_filter(snapshot.read(self.table))
        return (
            self.combine(stored_df)
            if len(snapshot.parts_of(self.table)) > 1
            else stored_df
        )

    def stored_for(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged stored rows that match ``keys_df``, whose last column must be an integer.

        Parts are sorted by key, so range predicates on that column let Parquet skip most of a large table.
        """
        stored_df = snapshot.read(self.table)
        range_column = keys_df.columns[-1]
        if not snapshot.parts_of(self.table):
            return stored_df
        return filter_by_keys(
            stored_df.filter(
                in_ranges_sql(
                    range_column, compute_covering_ranges(keys_df, range_column)
                )
            ),
            keys_df.distinct(),
        )

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Merge in ``batch_df``, which must have unique keys. If two jobs merge concurrently, one fails to commit."""
        snapshot = transaction.base
        batch_count_key = f"batches:{self.table.name}"
        parts_to_compact = snapshot.small_parts(self.table)
        batch_df = batch_df.selectExpr(*self.table.columns)
        if parts_to_compact:
            batch_df = self.combine(
                batch_df.union(snapshot.store.read_parts(self.table, parts_to_compact))
            )
        transaction.retire(self.table, parts_to_compact)
        transaction.append(
            self.table, batch_df.sortWithinPartitions(*self.table.stored_order)
        )
        transaction.set_mark(
            batch_count_key, snapshot.marks.get(batch_count_key, 0) + 1
        )
