"""Convert sets of integer keys to range filters for Parquet predicate pushdown.

A semi join requires a full table scan even for a few keys. A range filter is pushed down to the scan, where it skips
row groups and pages if the table is sorted by that key.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.sql import quoted

# A longer filter makes the generated scan method too large for the JVM to compile, which costs more than it saves.
MAX_RANGES = 16

_BLOCK_BITS = 12
_MAX_BLOCKS = 10_000

Range = tuple[int, int]


def compute_covering_ranges(
    df: DataFrame, key_expr: str, max_ranges: int = MAX_RANGES
) -> list[Range]:
    """Return at most ``max_ranges`` ranges covering every non-null value of the SQL expression ``key_expr``.

    The widest gaps are excluded, so one old order among many new ones does not force a scan of all orders in between.
    Falls back to a single range if the values span too many blocks to collect.
    """
    return compute_ranges_by_group(df, "''", key_expr, max_ranges).get("", [])


def compute_ranges_by_group(
    df: DataFrame, group_expr: str, key_expr: str, max_ranges: int = MAX_RANGES
) -> dict[str, list[Range]]:
    """Like ``compute_covering_ranges``, for each value of the low-cardinality string ``group_expr``, in one job."""
    values = df.selectExpr(f"{group_expr} AS name", f"{key_expr} AS value").filter(
        "value IS NOT NULL"
    )
    min_max = (F.min("value"), F.max("value"))
    bounds = (
        values.groupBy("name", F.shiftright("value", _BLOCK_BITS))
        .agg(*min_max)
        .take(_MAX_BLOCKS + 1)
    )
    if len(bounds) > _MAX_BLOCKS:
        bounds = values.groupBy("name").agg(*min_max).collect()
    ranges_by_group = defaultdict(list)
    for name, *_, low, high in sorted(bounds):
        ranges_by_group[name].append((low, high))
    return {
        name: _merge_closest_ranges(ranges, max_ranges)
        for name, ranges in ranges_by_group.items()
    }


def in_ranges_sql(column: str, ranges: Sequence[Range]) -> str:
    """Return a SQL predicate that checks whether ``column`` is in any of the inclusive ranges."""
    return (
        "("
        + (
            " OR ".join(
                f"{column} >= {low} AND {column} <= {high}" for low, high in ranges
            )
            or "false"
        )
        + ")"
    )


def in_grouped_ranges_sql(
    group_expr: str, column: str, ranges_by_group: Mapping[str, Sequence[Range]]
) -> str:
    """Return a SQL predicate covering a ``compute_ranges_by_group`` result, splitting ``MAX_RANGES`` across groups."""
    max_per_group = max(MAX_RANGES // max(len(ranges_by_group), 1), 1)
    predicates = (
        f"{group_expr} = {quoted(name)} AND {in_ranges_sql(column, _merge_closest_ranges(ranges, max_per_group))}"
        for name, ranges in ranges_by_group.items()
    )
    return "(" + (" OR ".join(predicates) or "false") + ")"


def _merge_closest_ranges(ranges: Sequence[Range], max_ranges: int) -> list[Range]:
    """Merge ascending ranges into at most ``max_ranges``, preserving the widest gaps."""
    widest_gaps = sorted(
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
        reverse=True,
    )
    boundaries = [0, *sorted(widest_gaps[: max_ranges - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]
