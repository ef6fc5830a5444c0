"""Global prefix sums and order statistics without moving all rows to a single partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HISTOGRAM_BITS = 14


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value_expr: str,
    alias: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Return ``df`` with the exclusive prefix sum of the integer ``value_expr`` as ``alias``, and the grand total.

    ``order_by`` must be unique. Summing a constant 1 gives 0-based row numbers.

    Rows are range-partitioned about evenly, regardless of gaps in their values, and materialized so that task retries
    cannot change the boundaries. Only one subtotal per shuffle partition is collected to the driver. These give each
    partition's starting offset, to which a window adds the running sum within the partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    subtotals = dict(
        partitioned.groupBy("_range").agg(F.expr(f"sum({value_expr})")).collect()
    )
    offsets = list(
        accumulate(
            (
                subtotals.get(partition_id, 0)
                for partition_id in range(max(subtotals, default=0) + 1)
            ),
            initial=0,
        )
    )
    local_sum_sql = f"sum({value_expr}) OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    prefix_sum_sql = f"from_json('{offsets}', 'array<bigint>')[_range] + {local_sum_sql} - ({value_expr})"
    return (
        partitioned.selectExpr(*df.columns, f"{prefix_sum_sql} AS {alias}"),
        offsets[-1],
    )


def find_nth_smallest(df: DataFrame, column: str, n: int, low: int, high: int) -> int:
    """Return the ``n``-th smallest value (1-based) of an integer column within ``[low, high]``.

    Returns ``high`` if there are fewer than ``n`` values. Instead of sorting, each pass builds a histogram with
    thousands of buckets and narrows to the bucket containing the result, so two passes cover a range of 250 million.
    """
    while low < high:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        in_range = df.filter(f"{column} >= {low} AND {column} <= {high}")
        for bucket, count in sorted(
            in_range.groupBy(F.shiftright(column, shift)).count().collect()
        ):
            if n <= count:
                low = max(low, bucket << shift)
                high = min(high, ((bucket + 1) << shift) - 1)
                break
            n -= count
        else:
            break
    return high
