"""Shared CLI arguments, and helpers that build sources and options from their parsed values."""

import json
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs.incremental import LoadOptions
from starwake.model.staging import CHANGE_MESSAGES
from starwake.model.table import Table
from starwake.sources import feeds
from starwake.sources.mapped import ColumnMap
from starwake.sources.snapshots import DatabaseSnapshot, FileSnapshot
from starwake.sources.staging_log import DEFAULT_LOAD_NAME
from starwake.sources.tables import ParquetFolder, TableSnapshot

ArgumentGroup = Callable[[ArgumentParser], object]


def argument(*names: str, **kwargs: Any) -> ArgumentGroup:
    """Create a single-argument group. Accepts the same parameters as ``add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def folder(name: str, description: str, required: bool = True) -> ArgumentGroup:
    """Create an option for a folder path on any file system that Spark can access."""
    return argument(name, required=required, metavar="FOLDER", help=description)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_row_count(text: str) -> tuple[str, int]:
    table_name, row_count = _parse_key_value(text)
    return table_name, int(row_count)


def _parse_batch_size(text: str) -> int | None:
    if text == "all":
        return None
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"expected a positive number or 'all', not {text!r}")
    return int(text)


def _read_options_file(path: str) -> dict[str, Any]:
    """Read options from a JSON file, which keeps credentials out of the process list and shell history."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"cannot read {path}: {error}") from error


def _read_mappings_file(path: str) -> dict[str, ColumnMap | str]:
    """Read each warehouse table's source mapping: a query, or an object with ``table`` and ``columns``."""
    entries = _read_options_file(path).items()
    return {
        name: entry if isinstance(entry, str) else ColumnMap(**entry)
        for name, entry in entries
    }


staging = folder("--staging", "the staging log")
warehouse = folder("--warehouse", "the warehouse")
target = folder("--target", "where the result is published")
strict = argument(
    "--strict", action="store_true", help="end with an error if there is any problem"
)
run_time = argument(
    "--run-time",
    type=datetime.fromisoformat,
    metavar="TIME",
    help="ISO text in UTC (default: now)",
)
load_name = argument(
    "--load-name",
    default=DEFAULT_LOAD_NAME,
    help="the name of the watermark (default: %(default)s)",
)
expected_rows = argument(
    "--expect",
    type=_parse_row_count,
    action="append",
    default=[],
    metavar="TABLE=ROWS",
    help="a required row count",
)


def common(parser: ArgumentParser) -> None:
    """Add the Spark session and result output arguments."""
    group = parser.add_argument_group("session and result")
    group.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    group.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    group.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    group.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new folder instead",
    )
    group.add_argument(
        "--output-format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )


def feed(parser: ArgumentParser) -> None:
    """Add the streaming source and checkpoint arguments; see ``read_feed_stream``."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPICS"),
        help="two lists, separated by commas",
    )
    source_group.add_argument(
        "--files", metavar="FOLDER", help="a folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--kafka-options",
        type=_read_options_file,
        default={},
        metavar="FILE",
        help="further source options, as JSON",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        metavar="N",
        help="the most Kafka messages or files in a batch",
    )
    parser.add_argument(
        "--progress",
        required=True,
        metavar="FOLDER",
        help="where the stream keeps its progress",
    )


def read_feed_stream(
    spark: SparkSession, args: Namespace, table: Table = CHANGE_MESSAGES
) -> DataFrame:
    """Return a streaming DataFrame of ``table`` rows from the source selected by the ``feed`` arguments."""
    if args.files:
        return feeds.read_file_stream(
            spark, args.files, table, args.batch_limit or feeds.DEFAULT_FILES_PER_BATCH
        )
    if table != CHANGE_MESSAGES:
        raise SystemExit(
            f"Kafka carries change messages; rows of {table.name} must come from --files"
        )
    servers, topics = args.kafka
    options = feeds.kafka_options(
        servers, topics.split(","), args.batch_limit or feeds.DEFAULT_MESSAGES_PER_BATCH
    )
    return feeds.read_kafka_stream(spark, {**options, **args.kafka_options})


def trigger(parser: ArgumentParser) -> None:
    """Add the streaming trigger arguments. ``--once`` sets ``interval`` to None."""
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--interval",
        default=feeds.DEFAULT_INTERVAL,
        help="between batches (default: %(default)s)",
    )
    group.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="read what is there and end",
    )


def load_argument_group(defaults: LoadOptions) -> ArgumentGroup:
    """Create the argument group for incremental loads; see ``load_options``."""

    def add_load_arguments(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--batch-size",
            type=_parse_batch_size,
            default=defaults.batch_size,
            metavar="EVENTS",
            help=f"the most events in one run, or 'all' (default: {defaults.batch_size or 'all'})",
        )
        parser.add_argument(
            "--last-write-wins",
            action=BooleanOptionalAction,
            default=defaults.last_write_wins,
            help="never let a stored version with a later time hide a new one (default: %(default)s)",
        )
        for add_arguments in (strict, run_time, load_name):
            add_arguments(parser)

    return add_load_arguments


def load_options(args: Namespace) -> LoadOptions:
    """Build ``LoadOptions`` from the arguments defined by ``load_argument_group``."""
    return LoadOptions(
        args.batch_size,
        args.run_time,
        args.strict,
        args.load_name,
        args.last_write_wins,
    )


def snapshot(parser: ArgumentParser) -> None:
    """Add the source arguments for a full refresh; see ``open_snapshot``."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc",
        type=_read_options_file,
        metavar="FILE",
        help="a database's JDBC options, as JSON",
    )
    source_group.add_argument(
        "--export",
        metavar="FOLDER",
        help="files under the source's names, such as DimDate",
    )
    source_group.add_argument(
        "--tables",
        metavar="FOLDER",
        help="files under the target's names, such as dim_date.parquet",
    )
    parser.add_argument(
        "--export-format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    parser.add_argument(
        "--mappings",
        type=_read_mappings_file,
        metavar="FILE",
        help="a query or column map per table to load, as JSON",
    )
    parser.add_argument(
        "--schema", default="dbo", help="the database schema (default: %(default)s)"
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=16,
        help="parallel reads per table (default: %(default)s)",
    )


def open_snapshot(spark: SparkSession, args: Namespace) -> TableSnapshot:
    """Open the source tables selected by the ``snapshot`` arguments."""
    if args.tables and args.mappings:
        return FileSnapshot(spark, args.tables, suffix=".parquet")
    if args.tables:
        return ParquetFolder(spark, args.tables)
    if args.export:
        return FileSnapshot(spark, args.export, args.export_format)
    return DatabaseSnapshot(spark, args.jdbc, args.schema, args.connections)
