"""Replay a stored table as a stream of micro-batches, to run a streaming job over historical data."""

import json
import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starwake.model.table import Table
from starwake.sources.feeds import read_file_stream
from starwake.sources.files import Folder, unique_name
from starwake.sources.scratch import NO_SUCCESS_MARKER
from starwake.sources.tables import ParquetFolder

_MIN_ROWS_PER_FILE = 2_500
_MAX_ROWS_PER_FILE = 2_000_000
_LAYOUT_FILE = "layout.json"


def compute_batch_size(num_items: int, num_batches: int) -> int:
    """Return a batch size that splits the items evenly into at least ``num_batches`` batches, given enough items."""
    batch_size = math.ceil(num_items / num_batches)
    return max(
        batch_size if batch_size * (num_batches - 1) < num_items else batch_size - 1, 1
    )


def replay_as_stream(
    tables: ParquetFolder,
    table: Table,
    path: str,
    num_batches: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Stream the whole table in roughly ``num_batches`` micro-batches, in ascending ``order_by`` order if given.

    A file stream consumes whole files. If no ordering is required and the table has enough files, they are read in
    place. Otherwise the rows are rewritten once under ``path``, and a restarted stream reuses those files.
    """
    spark, df = tables.spark, tables.read(table)
    if not order_by and (num_files := len(df.inputFiles())) >= num_batches:
        return read_file_stream(
            spark,
            tables.location(table),
            table,
            compute_batch_size(num_files, num_batches),
        )

    folder = Folder(spark, path)
    if not folder.exists(_LAYOUT_FILE):
        attempt_id = unique_name()
        written_files = _write_files(
            df, f"{folder.path}/{attempt_id}/written", num_batches, order_by
        )
        # The file source orders files by modification time, so assign increasing times to preserve their order.
        inbox = Folder(spark, f"{folder.path}/{attempt_id}/inbox")
        start_ms = int(time.time() * 1000)
        for index, file_uri in enumerate(written_files):
            inbox.deliver(file_uri, f"{index:09d}.parquet", start_ms + index)
        folder.create_text(
            _LAYOUT_FILE,
            json.dumps({"inbox": f"{attempt_id}/inbox", "files": len(written_files)}),
        )
    layout = json.loads(folder.read_text(_LAYOUT_FILE))
    return read_file_stream(
        spark,
        f"{folder.path}/{layout['inbox']}",
        table,
        compute_batch_size(layout["files"], num_batches),
    )


def _write_files(
    df: DataFrame, path: str, num_batches: int, order_by: Sequence[str]
) -> list[str]:
    """Write enough files for each batch to use the cluster's parallelism, and return their sorted URIs."""
    spark = df.sparkSession
    rows_per_batch = df.count() / num_batches
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows_per_batch / _MIN_ROWS_PER_FILE
    )
    files_per_batch = max(
        1, int(parallelism), math.ceil(rows_per_batch / _MAX_ROWS_PER_FILE)
    )
    if order_by:
        # A row ID tiebreaker lets range partitioning split a large group of rows with the same sort key.
        indexed_df = df.selectExpr("*", "monotonically_increasing_id() AS _number")
        writer = (
            indexed_df.repartitionByRange(
                num_batches * files_per_batch, *order_by, "_number"
            )
            .drop("_number")
            .write
        )
    else:
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        )
    writer.options(**NO_SUCCESS_MARKER).parquet(path)
    return sorted(spark.read.schema(df.schema).parquet(path).inputFiles())
