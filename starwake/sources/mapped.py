"""Map a source with different names, types or grain to the warehouse schema, using a query or column map per table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starwake.functions.calendar import as_utc, timestamp_literal, parse_iso_timestamp
from starwake.model.star import get_star_tables
from starwake.model.table import Table
from starwake.sources.snapshots import VERSION_COLUMNS, SourceSnapshot, strict_cast_sql
from starwake.sources.tables import TableSnapshot


@dataclass(frozen=True)
class ColumnMap:
    """Maps each populated warehouse column to a column or SQL expression from a single source ``table``."""

    table: str
    columns: Mapping[str, str]

    def as_query(self) -> str:
        return f"SELECT {', '.join(f'{expr} AS {name}' for name, expr in self.columns.items())} FROM {{{self.table}}}"


class MappedSnapshot(TableSnapshot):
    """A snapshot of the warehouse tables in ``mappings``, each read from ``source`` through a ``ColumnMap`` or query.

    Queries reference source tables in braces, as in ``FROM {orders}``, and must return one row per key using warehouse
    column names. Values are cast to the declared types; failed casts yield null, and timestamps without a time zone
    are treated as UTC. Unmapped columns are null, except that rows default to active and effective from the run time.
    """

    def __init__(
        self,
        source: SourceSnapshot,
        mappings: Mapping[str, ColumnMap | str],
        run_time: datetime | None = None,
    ):
        super().__init__(source.spark)
        self.tables = get_star_tables(mappings)
        self._source = source
        self._mappings = mappings
        self._run_time = as_utc(run_time)

    def read(self, table: Table) -> DataFrame:
        mapping = self._mappings[table.name]
        source_df = self._source.query(
            mapping.as_query() if isinstance(mapping, ColumnMap) else mapping, table
        )
        source_types = {name.lower(): data_type for name, data_type in source_df.dtypes}
        if invalid_columns := sorted(
            source_types.keys() - table.types.keys()
            | set(table.key) - source_types.keys()
        ):
            raise ValueError(
                f"the mapping of {table.name} has unknown columns or lacks keys: {', '.join(invalid_columns)}"
            )
        defaults = {
            **VERSION_COLUMNS,
            **dict.fromkeys(
                ("start_date", "updated_at"), timestamp_literal(self._run_time)
            ),
        }

        def build_column_sql(column: str, target_type: str) -> str:
            if column in source_types:
                return _safe_cast_sql(column, source_types[column], target_type)
            return f"CAST({defaults.get(column, 'NULL')} AS {target_type})"

        return source_df.selectExpr(
            *(
                f"{build_column_sql(column, target_type)} AS {column}"
                for column, target_type in table.types.items()
            )
        )

    def newest(self, table: Table) -> DataFrame:
        return self.read(table)


def _safe_cast_sql(column: str, source_type: str, target_type: str) -> str:
    if target_type == "timestamp" and source_type == "timestamp_ntz":
        return strict_cast_sql(column, source_type, target_type)
    if target_type == "timestamp" and source_type in ("string", "date"):
        return parse_iso_timestamp(f"string({column})")
    cast_expr = f"try_cast({column} AS {target_type})"
    return (
        f"IF(abs({cast_expr}) < double('Infinity'), {cast_expr}, NULL)"
        if target_type == "float"
        else cast_expr
    )
