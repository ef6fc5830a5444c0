"""Date, timestamp and calendar helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwake.functions.sql import quoted_list

# Season names for quarters 1 to 4.
SEASON_NAMES = ("Winter", "Spring", "Summer", "Autumn")

# Default partition month for fact rows without an order date.
UNDATED_MONTH = 197001


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` (default: now) to UTC, truncated to milliseconds. Naive datetimes are treated as UTC."""
    dt = dt or datetime.now(UTC)
    dt = dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
    return dt.replace(microsecond=dt.microsecond // 1000 * 1000)


def timestamp_literal(dt: datetime) -> str:
    """Format ``dt`` as a SQL timestamp literal."""
    return f"TIMESTAMP'{as_utc(dt).isoformat()}'"


def _utc_date_sql(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, 86400000000)) DIV 86400000000))"


def _date_key_sql(date_expr: str) -> str:
    return f"year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr})"


def utc_day(timestamp: str) -> Column:
    """Return the timestamp's UTC date."""
    return F.expr(_utc_date_sql(timestamp))


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.expr(f"trunc({_utc_date_sql(timestamp)}, 'month')")


def utc_year(timestamp: str) -> Column:
    """Return the timestamp's UTC year."""
    return F.expr(f"year({_utc_date_sql(timestamp)})")


def in_year(timestamp: str, year: int) -> Column:
    """Check whether the timestamp falls in ``year``, using a range filter to allow Parquet predicate pushdown."""
    start, end = (
        f"make_timestamp({int(boundary_year)}, 1, 1, 0, 0, 0, 'UTC')"
        for boundary_year in (year, year + 1)
    )
    return F.expr(f"{timestamp} >= {start} AND {timestamp} < {end}")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def date_key(timestamp: str) -> Column:
    """Return the timestamp's UTC date as a yyyymmdd integer key."""
    return F.expr(_date_key_sql(_utc_date_sql(timestamp)))


def storage_month(timestamp: str) -> Column:
    """Return the timestamp's partition month as a yyyymm integer, or ``UNDATED_MONTH`` if it is null."""
    date_expr = _utc_date_sql(timestamp)
    return F.expr(
        f"coalesce(year({date_expr}) * 100 + month({date_expr}), {UNDATED_MONTH})"
    )


def calendar_columns(date_col: str) -> list[str]:
    """Build the SQL expressions that derive each date dimension column from ``date_col``."""
    return [
        f"{_date_key_sql(date_col)} AS date_key",
        f"{date_col} AS full_date",
        f"year({date_col}) AS calendar_year",
        f"quarter({date_col}) AS calendar_season",
        f"elt(quarter({date_col}), {quoted_list(SEASON_NAMES)}) AS season_name",
        f"month({date_col}) AS month_number",
        f"date_format({date_col}, 'MMMM') AS month_name",
        f"day({date_col}) AS day_number",
        f"weekday({date_col}) + 1 AS day_of_week",
        f"date_format({date_col}, 'EEEE') AS day_of_week_name",
    ]


def parse_iso_timestamp(text: str) -> str:
    """Build SQL that parses an ISO date with an optional time and offset, defaulting to UTC.

    Any other input yields null, including the year-only and time-only strings that a plain cast would accept.
    """
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    minutes_pattern = f"{date_pattern}[T ][0-9]{{2}}:[0-9]{{2}}"
    seconds_pattern = rf"{minutes_pattern}:[0-9]{{2}}(\.[0-9]+)?"
    offset_pattern = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A{seconds_pattern} ?{offset_pattern}\z' THEN {text}
        WHEN {text} RLIKE r'\A{seconds_pattern}\z' THEN concat({text}, 'Z')
        WHEN {text} RLIKE r'\A{minutes_pattern}{offset_pattern}\z' THEN overlay({text} PLACING ':00' FROM 17 FOR 0)
        WHEN {text} RLIKE r'\A{minutes_pattern}\z' THEN concat({text}, ':00Z')
        WHEN {text} RLIKE r'\A{date_pattern}\z' THEN concat({text}, 'T00:00:00Z')
    END AS timestamp)"""
