"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` on same-named columns, allowing Spark to split skewed partitions.

    There is no broadcast hint, because lookup tables grow with the data. Spark broadcasts ``lookup_df`` when
    it is below the session's broadcast threshold. Otherwise it shuffles, and adaptive query execution (AQE)
    splits skewed partitions across tasks.

    AQE only does so when each input comes directly from its own shuffle and nothing downstream relies on
    the join's partitioning. A plain join rarely qualifies here, as ``lookup_df`` has usually just been
    aggregated by the same key. The null-safe comparison hashes on a different expression, so it always
    qualifies. Null keys still never match, since they are filtered out of ``lookup_df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    right = lookup_df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    ).withColumnsRenamed(key_aliases)
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(right, condition, how).drop(*key_aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, whose rows must be distinct."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")
