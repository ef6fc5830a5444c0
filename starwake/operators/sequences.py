"""Skew-resistant window functions: lag, lead and running aggregates per key.

A window partitioned by key sends all rows of a hot key to one task. Here, hash sampling selects about one row in every
few thousand as a block boundary within its key, so blocks have similar row counts however sparse the sort values are.
Rows are shuffled once, by key and block. Values carried across blocks are computed from one summary row per block
and joined back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.sql import count_below
from starwake.operators.frames import parse_expressions

ROWS_PER_BLOCK = 2048

# Larger tables get larger blocks rather than more blocks, which bounds the size of both broadcast tables.
_MAX_BLOCK_BOUNDARIES = 8192

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


@dataclass(frozen=True)
class WindowColumn:
    """A column specification for ``with_window_columns``.

    The ``window`` function is applied to ``value`` within each block, and to the per-block ``summary`` across blocks.
    ``merge`` combines the two results.
    """

    value: str
    summary: str
    window: str
    merge: str
    frame: str = ""


def lag_column(value: str) -> WindowColumn:
    """Define a column with the SQL expression ``value`` from the key's previous row, or null for its first row."""
    return WindowColumn(
        f"struct({value} AS value)",
        "max_by({0}, {1})",
        "lag",
        "coalesce({0}, {1}).value",
    )


def lead_column(value: str) -> WindowColumn:
    """Define a column with the SQL expression ``value`` from the key's next row, or null for its last row."""
    return WindowColumn(
        f"struct({value} AS value)",
        "min_by({0}, {1})",
        "lead",
        "coalesce({0}, {1}).value",
    )


def preceding_aggregate(aggregate: str, value: str) -> WindowColumn:
    """Define a ``sum``, ``max`` or ``min`` of ``value`` over the key's preceding rows.

    With no preceding rows, the result is 0 for ``sum`` and null otherwise.
    """
    return WindowColumn(
        value,
        f"{aggregate}({{0}})",
        aggregate,
        _MERGE_TEMPLATES[aggregate],
        _PRECEDING_ROWS_FRAME,
    )


def with_window_columns(
    df: DataFrame,
    key: Sequence[str],
    order_column: str,
    materialize: Callable[[DataFrame], DataFrame],
    rows_per_block: int = ROWS_PER_BLOCK,
    **columns: WindowColumn,
) -> DataFrame:
    """Add window ``columns`` partitioned by ``key`` and ordered by ``order_column``, which must be unique per key."""

    def window_sql(
        partition_by: Sequence[str], order_by: str, column: WindowColumn, value: str
    ) -> str:
        return f"{column.window}({value}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {column.frame})"

    df, block_key = materialize(df), [*key, "_block"]
    block_size = max(rows_per_block, df.count() // _MAX_BLOCK_BOUNDARIES)
    sampled = df.filter(F.pmod(F.xxhash64(*key, order_column), block_size) == 0)
    boundaries = sampled.groupBy(*key).agg(
        F.sort_array(F.collect_list(order_column)).alias("_cuts")
    )
    with_blocks = _broadcast_left_join(df, boundaries, key).selectExpr(
        *df.columns,
        f"IF(_cuts IS NULL, NULL, {count_below('_cuts', order_column)}) AS _block",
    )

    summary_exprs = (
        f"{column.summary.format(column.value, order_column)} AS _{name}"
        for name, column in columns.items()
    )
    block_summaries = (
        with_blocks.filter("_block IS NOT NULL")
        .groupBy(*block_key)
        .agg(*parse_expressions(*summary_exprs))
    )
    carry_exprs = (
        f"{window_sql(key, '_block', column, f'_{name}')} AS _carried_{name}"
        for name, column in columns.items()
    )
    carry_values = block_summaries.selectExpr(*block_key, *carry_exprs)
    local_results = with_blocks.selectExpr(
        "*",
        *(
            f"{window_sql(block_key, order_column, c, c.value)} AS _{name}"
            for name, c in columns.items()
        ),
    )
    merge_exprs = (
        f"{column.merge.format(f'_{name}', f'_carried_{name}')} AS {name}"
        for name, column in columns.items()
    )
    return _broadcast_left_join(local_results, carry_values, block_key).selectExpr(
        *df.columns, *merge_exprs
    )


def _broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    key_aliases = {name: f"_small_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(
        F.broadcast(lookup_df.withColumnsRenamed(key_aliases)), condition, "left"
    )
