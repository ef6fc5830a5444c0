"""Global row numbering with a single range sort. The sort key must be unique so that task retries are consistent."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.sources.scratch import Materializer

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def with_monotonic_id(df: DataFrame, order_by: Sequence[str], alias: str) -> DataFrame:
    """Add an id that increases in ``order_by`` order. Ids have gaps and may differ between evaluations."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(alias, F.monotonically_increasing_id())


def with_row_index(
    df: DataFrame, order_by: Sequence[str], alias: str, keep: Materializer
) -> DataFrame:
    """Materialize ``df`` and add a zero-based row index in ``order_by`` order. Collects one count per partition."""
    materialized_df = keep(with_monotonic_id(df, order_by, alias))
    counts = dict(
        materialized_df.groupBy(F.shiftright(alias, _ROW_BITS)).count().collect()
    )
    offsets = list(
        accumulate(
            (counts.get(partition, 0) for partition in range(max(counts, default=0))),
            initial=0,
        )
    )
    offset_sql = (
        f"from_json('{offsets}', 'array<bigint>')[shiftright({alias}, {_ROW_BITS})]"
    )
    return materialized_df.withColumn(
        alias, F.expr(f"{offset_sql} + {alias} % {1 << _ROW_BITS}")
    )
