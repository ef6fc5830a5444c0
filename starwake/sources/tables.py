"""A source-agnostic interface to named tables, used as the input to plans that read multiple tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.calendar import storage_month
from starwake.model.star import FACT_ORDERS
from starwake.model.table import Table
from starwake.operators.frames import create_empty_df
from starwake.operators.versions import (
    get_latest_versions,
    deduplicate_by_business_id,
    drop_tombstones,
)


class TableSnapshot(ABC):
    """An immutable, point-in-time view of a set of tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read all stored rows, including old versions and tombstones."""

    def newest(self, table: Table) -> DataFrame:
        """Return the latest version of each key, including tombstones."""
        return get_latest_versions(self.read(table), table)

    def active(self, table: Table) -> DataFrame:
        """Return the latest version of each key, excluding keys whose latest version is a tombstone."""
        return drop_tombstones(self.newest(table), table)

    def is_compacted(self, table: Table) -> bool:
        """Check whether most of the table is deduplicated by key, so its latest versions can be read without a shuffle."""
        return False

    def facts_in_months(self, start_month: int, end_month: int) -> DataFrame:
        """Return active facts whose order month (yyyymm) is in the inclusive range. Null dates count as January 1970."""
        return self.active(FACT_ORDERS).filter(
            storage_month("order_date").between(start_month, end_month)
        )

    def by_business_id(self, table: Table) -> DataFrame:
        """Return the latest versions deduplicated by business ID, including tombstones."""
        return deduplicate_by_business_id(self.newest(table), table)


class ParquetFolder(TableSnapshot):
    """A directory that stores each table as a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.path = str(path).rstrip("/")

    def location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.location(table))


class DataFrameSnapshot(TableSnapshot):
    """A snapshot backed by DataFrames keyed by table name, e.g. from a catalog. Missing tables are read as empty."""

    def __init__(self, spark: SparkSession, dfs_by_table: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = dfs_by_table

    def read(self, table: Table) -> DataFrame:
        return (
            self._frames[table.name]
            if table.name in self._frames
            else create_empty_df(self.spark, table)
        )
