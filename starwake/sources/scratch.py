"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative plan, and gives Spark
accurate size statistics for deciding whether to broadcast it.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starwake.sources.files import TemporaryFolder, unique_name

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Commit files and scratch tables make Hadoop's _SUCCESS markers redundant.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

Materializer = Callable[[DataFrame], DataFrame]

_application_dirs: dict[str, str] = {}
_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside a directory that is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_dirs:
            folder = TemporaryFolder(spark, get_checkpoint_root(spark))
            folder.remove_at_exit()
            _application_dirs[app_id] = folder.path
    return f"{_application_dirs[app_id]}/{prefix}-{unique_name()}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a scratch table that is retained until the application exits."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "table"))


def noop_materializer(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, for plans that use each intermediate result only once."""
    return rows


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted when the block exits, so long-running jobs do not leak files."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    try:
        yield lambda rows: _write_and_read(rows, f"{folder.path}/{unique_name()}")
    finally:
        folder.remove()
