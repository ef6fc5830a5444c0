"""Read source warehouse snapshots from a database or exported files and map them to the target schema."""

from abc import abstractmethod
from collections.abc import Mapping
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.calendar import parse_iso_timestamp
from starwake.model.table import Table
from starwake.sources.tables import TableSnapshot

# Source names are the target names in PascalCase (dim_date -> DimDate), except for these columns.
SOURCE_NAME_OVERRIDES = {
    "full_date": "FullDateAlternateKey",
    "month_number": "MonthNumberOfYear",
    "day_number": "DayNumberOfMonth",
    "start_date": "Startdate",
    "end_date": "Enddate",
    "order_id": "OrderID",
    "order_date_key": "OrderdateKey",
}

# Defaults for the versioning columns, which a snapshot lacks because it has one row per key.
VERSION_COLUMNS = {
    "insert_seq": "monotonically_increasing_id() + 1",
    "updated_at": "current_timestamp()",
    "is_deleted": "0",
}


def to_source_name(name: str) -> str:
    """Convert a warehouse table or column name to its name in the source."""
    return SOURCE_NAME_OVERRIDES.get(name) or name.title().replace("_", "")


def strict_cast_sql(expr: str, source_type: str | None, target_type: str) -> str:
    """Build a SQL cast that fails on invalid source values. Timestamps without a time zone are treated as UTC."""
    if (source_type, target_type) == ("string", "timestamp"):
        error_expr = f"raise_error(concat('{expr} is not a time: ', {expr}))"
        return f"coalesce({parse_iso_timestamp(expr)}, IF({expr} IS NULL, NULL, {error_expr}))"
    if (source_type, target_type) == ("timestamp_ntz", "timestamp"):
        return f"timestamp(concat(string({expr}), 'Z'))"
    if (source_type, target_type) == ("string", "int"):
        return (
            f"CASE {expr} WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE int({expr}) END"
        )
    return f"CAST({expr} AS {target_type})"


def _extract_table_names(statement: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(statement) if name}


class SourceSnapshot(TableSnapshot):
    """Source tables, renamed and cast to the declared schema. Undeclared columns are never fetched."""

    @abstractmethod
    def fetch(self, table: Table) -> DataFrame:
        """Read the raw table with its source column names and types."""

    @abstractmethod
    def query(self, statement: str, table: Table) -> DataFrame:
        """Run a query that produces the rows for ``table``. Source tables are referenced as ``{name}`` placeholders."""

    def read(self, table: Table) -> DataFrame:
        source_df = self.fetch(table)
        source_types = {name.lower(): data_type for name, data_type in source_df.dtypes}

        def build_column_sql(column: str, target_type: str) -> str:
            expr = VERSION_COLUMNS.get(column, to_source_name(column))
            return f"{strict_cast_sql(expr, source_types.get(expr.lower()), target_type)} AS {column}"

        return source_df.selectExpr(
            *(
                build_column_sql(column, target_type)
                for column, target_type in table.types.items()
            )
        )

    def newest(self, table: Table) -> DataFrame:
        return self.read(table)


class DatabaseSnapshot(SourceSnapshot):
    """A JDBC source. Each table is read in ``connections`` range partitions on its first key column.

    ``options`` are passed to Spark's JDBC data source: the URL, credentials and so on.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        schema: str = "dbo",
        connections: int = 16,
    ):
        super().__init__(spark)
        self._options = {"fetchsize": "1000", "preferTimestampNTZ": "true", **options}
        self._schema = schema
        self._connections = connections

    def fetch(self, table: Table) -> DataFrame:
        return self._in_key_ranges(
            f"{self._schema}.{to_source_name(table.name)}", to_source_name(table.key[0])
        )

    def query(self, statement: str, table: Table) -> DataFrame:
        """Push the query down to the database. It must use that database's SQL dialect."""
        qualified_sql = statement.format(
            **{
                name: f"{self._schema}.{name}"
                for name in _extract_table_names(statement)
            }
        )
        return self._in_key_ranges(f"({qualified_sql}) source_rows", table.key[0])

    def _in_key_ranges(self, dbtable: str, partition_column: str) -> DataFrame:
        bounds_query = f"SELECT MIN({partition_column}) AS low_key, MAX({partition_column}) AS high_key FROM {dbtable}"
        lower_bound, upper_bound = self.load(
            {**self._options, "query": bounds_query}
        ).first()
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self._connections,
        }
        return self.load(
            {
                **self._options,
                "dbtable": dbtable,
                **({} if lower_bound is None else partition_options),
            }
        )

    def load(self, options: Mapping[str, object]) -> DataFrame:
        """Load a DataFrame through Spark's JDBC data source."""
        return self.spark.read.format("jdbc").options(**options).load()


class FileSnapshot(SourceSnapshot):
    """An export in any file format, with one file or directory per source table, such as ``DimDate`` + ``suffix``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        suffix: str = "",
    ):
        super().__init__(spark)
        self._path = path
        self._suffix = suffix
        self._format = file_format
        self._options = {
            "header": "true",
            "escape": '"',
            "mode": "FAILFAST",
            **(options or {}),
        }

    def fetch(self, table: Table) -> DataFrame:
        reader = self.spark.read.format(self._format).options(**self._options)
        if self._format == "json":
            columns = table.columns_except(*VERSION_COLUMNS)
            reader = reader.schema(
                ", ".join(f"{to_source_name(column)} string" for column in columns)
            )
        return reader.load(f"{self._path}/{to_source_name(table.name)}{self._suffix}")

    def query(self, statement: str, table: Table) -> DataFrame:
        """Run the query as Spark SQL over the exported files."""
        reader = self.spark.read.format(self._format).options(**self._options)
        source_dfs = {
            name: reader.load(f"{self._path}/{name}{self._suffix}")
            for name in _extract_table_names(statement)
        }
        return self.spark.sql(statement, **source_dfs)
