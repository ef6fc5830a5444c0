"""A scratch workspace for running jobs without modifying the input tables."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starwake.model.staging import CDC_EVENTS, CHANGE_MESSAGES
from starwake.model.star import FACT_ORDERS
from starwake.model.table import Table
from starwake.sources.replay import replay_as_stream
from starwake.sources.scratch import new_scratch_path
from starwake.sources.staging_log import StagingLog
from starwake.sources.store import Store
from starwake.sources.tables import ParquetFolder

# The built-in queries use a fixed run timestamp so that their results are reproducible and comparable.
RUN_TIME = datetime(2026, 1, 1, tzinfo=UTC)

STREAM_BATCHES = 3


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging log from ``data_dir``."""
    return ParquetFolder(spark, data_dir).read(CDC_EVENTS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw change messages from ``data_dir``."""
    return ParquetFolder(spark, data_dir).read(CHANGE_MESSAGES)


def active_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each order line from ``data_dir``, unless that version is a tombstone."""
    return ParquetFolder(spark, data_dir).active(FACT_ORDERS)


class Workspace:
    """A new scratch directory with shallow table clones, which reference the original files and add their own."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = ParquetFolder(spark, data_dir)
        self._root = new_scratch_path(spark, "workspace")

    def path(self, name: str) -> str:
        """Return the path of the named workspace subdirectory."""
        return f"{self._root}/{name}"

    def store(self, name: str) -> Store:
        """Return the named store, which is initially empty."""
        return Store(self.spark, self.path(name))

    @cached_property
    def log(self) -> StagingLog:
        """The workspace's shallow clone of the staging log."""
        return StagingLog(self.spark, self.path("staging")).start_from(self.tables)

    def warehouse(self, *tables: Table) -> Store:
        """Return a warehouse initialized with shallow clones of the given tables."""
        return self.store("warehouse").start_from(self.tables, tables)

    def stream(self, table: Table, ordered: bool = True) -> DataFrame:
        """Replay the full table as a stream of micro-batches, in ascending key order if ``ordered`` is true."""
        order_by = table.key if ordered else ()
        return replay_as_stream(
            self.tables,
            table,
            self.path(f"{table.name}_feed"),
            STREAM_BATCHES,
            order_by,
        )
