"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwake.model.table import Table


def parse_expressions(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [F.expr(expression) for expression in expressions]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Move ``columns`` to the front of the schema."""
    return df.selectExpr(*columns, f"* EXCEPT ({', '.join(columns)})")


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema that the optimizer prunes from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of static or control records, using a literal to avoid starting a Python worker."""
    literal = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{ddl}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(literal))


def rank_top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based rank in ``place``.

    Each task keeps only its local top ``n``, and the window runs only on the global top ``n``.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
