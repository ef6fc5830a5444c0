"""As-of join for point-in-time lookups."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.frames import union_all
from starwake.operators.joins import lookup_join
from starwake.operators.sequences import with_window_columns, preceding_aggregate


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time_column: str,
    history_time_column: str,
    value_columns: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``value_columns`` from the latest ``history`` entry for each row's key at or before ``time_column``.

    Timestamp ties are broken by the greatest ``value_columns``. Null timestamps never match, and unmatched
    rows get nulls. To avoid a many-to-many join per key, both sides are reduced to a single timeline of
    distinct timestamps, which is forward-filled with the latest entry and joined back to ``df``.
    ``df`` is read twice.
    """
    timestamped = df.selectExpr("*", f"unix_micros({time_column}) AS _at")
    entries = history.selectExpr("*", f"unix_micros({history_time_column}) AS _at")
    timeline = (
        union_all(
            [
                entries.selectExpr(
                    *key, "_at", f"struct(_at, {', '.join(value_columns)}) AS _entry"
                ),
                timestamped.selectExpr(*key, "_at", "true AS _asked"),
            ]
        )
        .filter("_at IS NOT NULL")
        .groupBy(*key, "_at")
        .agg(F.max("_entry").alias("_entry"), F.max("_asked").alias("_asked"))
    )
    with_previous = with_window_columns(
        timeline, key, "_at", materialize, _earlier=preceding_aggregate("max", "_entry")
    )
    forward_filled = with_previous.filter("_asked").selectExpr(
        *key, "_at", "coalesce(_entry, _earlier) AS _entry"
    )
    joined = lookup_join(timestamped, forward_filled, [*key, "_at"])
    return joined.select(*df.columns, *(f"_entry.{column}" for column in value_columns))
