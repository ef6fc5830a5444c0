"""Derive change events by comparing two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Return one change event per key that differs in ``compare_columns``, using null-safe equality.

    The result has the key, ``operation`` (c, u or d), the ``before`` and ``after`` structs and, for updates,
    a sorted, comma-separated ``changed_columns``. Keys must be unique and non-null in each snapshot.
    """
    image_sql = f"struct({', '.join(compare_columns)})"
    joined = old.selectExpr(*key, f"{image_sql} AS before").join(
        new.selectExpr(*key, f"{image_sql} AS after"), list(key), "full"
    )
    changed_sql = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in sorted(compare_columns)
    )
    return joined.filter("NOT before <=> after").selectExpr(
        *key,
        "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS operation",
        f"IF(before IS NULL OR after IS NULL, NULL, concat_ws(',', {changed_sql})) AS changed_columns",
        "before",
        "after",
    )
