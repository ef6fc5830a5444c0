"""Deduplication and version resolution for append-only tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.model.table import Table
from starwake.operators.joins import filter_by_keys, lookup_join

VERSION_ORDER = ("updated_at", "insert_seq")


def _first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return (
        df.selectExpr("*", f"{rank_sql} AS _place").filter("_place = 1").drop("_place")
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle: every map task emits one
    row per key, so hot keys are reduced map-side and do not overload a single task. Unlike
    ``max_by`` over a struct, it also lets unused columns be pruned from the scan.
    """
    return _first_per_key(
        df, key, ", ".join(f"{expression} DESC" for expression in order_by)
    )


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key; planned like ``latest_per_key``."""
    return _first_per_key(df, key, ", ".join(order_by))


def get_latest_versions(df: DataFrame, table: Table) -> DataFrame:
    """Return each key's latest version by ``updated_at``, then ``insert_seq``, including tombstones."""
    return latest_per_key(df, table.key, VERSION_ORDER) if table.versioned else df


def merge_latest_versions(
    compacted: DataFrame, updates: DataFrame, table: Table
) -> DataFrame:
    """Return the latest versions across ``updates`` and ``compacted``, which must already have one row per key.

    Only keys present in ``updates`` need deduplication. As long as they are few enough for Spark to broadcast,
    ``compacted`` is never shuffled, and filters on it are pushed down to the scan.
    """
    updated_keys = updates.select(*table.key).distinct()
    candidates = filter_by_keys(compacted, updated_keys).unionByName(updates)
    return lookup_join(compacted, updated_keys, table.key, "left_anti").unionByName(
        get_latest_versions(candidates, table)
    )


def drop_tombstones(latest_versions: DataFrame, table: Table) -> DataFrame:
    """Drop soft-deleted rows from the latest versions. Filtering before deduplication would restore stale versions."""
    return (
        latest_versions.filter("is_deleted = 0") if table.audited else latest_versions
    )


def business_id_precedence(table: Table) -> list[str]:
    """Return sort expressions that rank keys sharing a business ID: latest update, then open row, then highest key."""
    is_open = ["(end_date IS NULL)"] if "end_date" in table.types else []
    return ["updated_at", *is_open, *table.key]


def deduplicate_by_business_id(
    latest_versions: DataFrame, table: Table, priority_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-precedence row in ``latest_versions`` for each business ID, including tombstones."""
    with_id = latest_versions.filter(f"{table.alternate_key} IS NOT NULL")
    return latest_per_key(
        with_id,
        [table.alternate_key],
        [*priority_columns, *business_id_precedence(table)],
    )


def deduplicate_by_business_id_since(
    versions: DataFrame, table: Table, insert_seq: int
) -> DataFrame:
    """Like ``deduplicate_by_business_id``, but prefer the key that each ID resolved to as of ``insert_seq``."""
    baseline = deduplicate_by_business_id(
        get_latest_versions(versions.filter(f"insert_seq <= {insert_seq}"), table),
        table,
    )
    flagged = lookup_join(
        get_latest_versions(versions, table),
        baseline.selectExpr(*table.key, "true AS _stood"),
        table.key,
    )
    return deduplicate_by_business_id(flagged, table, ["_stood"]).drop("_stood")


def get_versions_of_matching_keys(
    versions: DataFrame, table: Table, lookup_df: DataFrame
) -> DataFrame:
    """Return all versions of each key that has any version matching a row of ``lookup_df``, by column name.

    The table is not shuffled as long as ``lookup_df`` is small. A key's latest version may no longer match.
    """
    return filter_by_keys(
        versions,
        filter_by_keys(versions, lookup_df.distinct()).select(*table.key).distinct(),
    )


def clamp_updated_at(
    new_versions: DataFrame, stored_versions: DataFrame, table: Table
) -> DataFrame:
    """Raise ``updated_at`` to at least the key's latest stored value, so stored versions cannot supersede new ones."""
    max_updated_at = stored_versions.groupBy(*table.key).agg(
        F.max("updated_at").alias("_stored_at")
    )
    joined = new_versions.join(max_updated_at, list(table.key), "left")
    return joined.withColumn("updated_at", F.greatest("updated_at", "_stored_at")).drop(
        "_stored_at"
    )
