"""Subcommand handlers. Each calls the library with its parsed arguments and returns a DataFrame to output, if any."""

import logging
import time
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwake.cli import arguments
from starwake.cli.arguments import (
    ArgumentGroup,
    argument,
    folder,
    load_options,
    read_feed_stream,
    open_snapshot,
)
from starwake.jobs import compaction, publishing
from starwake.jobs.catch_up import catch_up
from starwake.jobs.control import initialize_load_control
from starwake.jobs.full_refresh import full_refresh, load_mapped_tables
from starwake.jobs.incremental import LoadOptions, load_batch
from starwake.jobs.rebuild import rebuild_from_log
from starwake.jobs.repair import repair_drift
from starwake.jobs.staging import stage_messages
from starwake.model.staging import CDC_EVENTS, CHANGE_MESSAGES
from starwake.model.star import FACT_ORDERS, STAR_TABLES, get_star_tables
from starwake.plans import backlog, checks
from starwake.plans.health import check_platform_health
from starwake.plans.reports import Filters
from starwake.plans.warehouse_audit import summarize_row_health
from starwake.queries.catalog import QUERIES
from starwake.sources import json_lines
from starwake.sources.staging_log import StagingLog
from starwake.sources.store import Store
from starwake.sources.tables import ParquetFolder
from starwake.streaming import platform
from starwake.streaming.fact_views import MonthlyRevenue
from starwake.streaming.ingest import start_ingest
from starwake.streaming.log_views import CurrentState, LowStockAlerts
from starwake.streaming.message_views import HourlyChangeCounts, OrderTotals
from starwake.views import register_staging_views, register_warehouse_views

Command = Callable[[SparkSession, Namespace], DataFrame | None]

COMMANDS: dict[str, tuple[Command, tuple[ArgumentGroup, ...]]] = {}

_LIVE_VIEWS = {
    "current-state": (CurrentState, CDC_EVENTS),
    "low-stock-alerts": (LowStockAlerts, CDC_EVENTS),
    "order-totals": (OrderTotals, CHANGE_MESSAGES),
    "hourly-changes": (HourlyChangeCounts, CHANGE_MESSAGES),
    "monthly-revenue": (MonthlyRevenue, FACT_ORDERS),
}
_STORES = (arguments.staging, arguments.warehouse)
_OPTIONAL_STORES = (
    folder("--staging", "the staging log", False),
    folder("--warehouse", "the warehouse", False),
)
_TABLES = folder("--tables", "a folder with one <table>.parquet for each table")
_TABLE = argument(
    "--table",
    default=FACT_ORDERS.name,
    choices=[table.name for table in STAR_TABLES],
    metavar="TABLE",
)

_logger = logging.getLogger(__name__)


def _register_command(
    name: str, *argument_groups: ArgumentGroup
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, argument_groups)
        return handler

    return register


def _require_existing_store(store: Store) -> Store:
    """Exit if the store has no commits, so a mistyped path is not treated as an empty store that passes all checks."""
    if not store.snapshot().version:
        raise SystemExit(f"nothing has been written to {store.folder.path}")
    return store


def _open_staging_log(spark: SparkSession, args: Namespace) -> StagingLog:
    log = StagingLog(spark, args.staging)
    _require_existing_store(log.store)
    return log


def _open_warehouse(spark: SparkSession, args: Namespace) -> Store:
    return _require_existing_store(Store(spark, args.warehouse))


@_register_command("adopt", _TABLES, *_OPTIONAL_STORES)
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a staging log or warehouse from existing Parquet tables without moving them."""
    tables = ParquetFolder(spark, args.tables)
    if args.staging:
        StagingLog(spark, args.staging).start_from(tables)
    if args.warehouse:
        Store(spark, args.warehouse).start_from(tables, STAR_TABLES)


@_register_command("ingest", arguments.feed, arguments.trigger, arguments.staging)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream change messages into the staging log, deduplicating by source position."""
    log = StagingLog(spark, args.staging)
    start_ingest(
        read_feed_stream(spark, args), log, args.progress, args.interval
    ).awaitTermination()


@_register_command(
    "backfill",
    folder("--messages", "an archive of messages in Parquet"),
    arguments.staging,
    arguments.run_time,
)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage an archive of messages in one batch."""
    messages_df = spark.read.schema(CHANGE_MESSAGES.ddl).parquet(args.messages)
    staged_df = stage_messages(
        messages_df, StagingLog(spark, args.staging), run_time=args.run_time
    )
    return backlog.summarize_unprocessed_events(staged_df)


@_register_command(
    "full-refresh",
    arguments.snapshot,
    arguments.warehouse,
    arguments.expected_rows,
    arguments.strict,
    arguments.run_time,
)
def _full_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload all ten warehouse tables, or only the mapped ones, and reconcile them against the source."""
    source = open_snapshot(spark, args)
    target = Store(spark, args.warehouse)
    if args.mappings:
        return load_mapped_tables(
            source, target, args.mappings, args.run_time, dict(args.expect), args.strict
        )
    return full_refresh(source, target, args.run_time, dict(args.expect), args.strict)


@_register_command(
    "init-control", arguments.staging, arguments.run_time, arguments.load_name
)
def _init_control(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set the watermark to the end of the staging log after a full refresh."""
    return initialize_load_control(
        StagingLog(spark, args.staging), args.run_time, args.load_name
    )


@_register_command("load", *_STORES, arguments.load_argument_group(LoadOptions()))
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply one batch of pending events to the warehouse and advance the watermark."""
    return load_batch(
        _open_staging_log(spark, args), _open_warehouse(spark, args), load_options(args)
    ).summary(spark)


@_register_command("catch-up", *_STORES, arguments.load_argument_group(LoadOptions()))
def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load and validate batches until no events are pending."""
    catch_up(
        _open_staging_log(spark, args), _open_warehouse(spark, args), load_options(args)
    )
    return _status(spark, args)


@_register_command(
    "run",
    arguments.feed,
    *_STORES,
    arguments.load_argument_group(platform.END_TO_END_OPTIONS),
)
def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, load and validate the available messages, then report monthly sales."""
    log = StagingLog(spark, args.staging)
    warehouse = _open_warehouse(spark, args)
    return platform.run_end_to_end(
        read_feed_stream(spark, args), log, warehouse, args.progress, load_options(args)
    )


@_register_command(
    "sync",
    arguments.feed,
    arguments.trigger,
    *_STORES,
    arguments.load_argument_group(platform.CONTINUOUS_OPTIONS),
    argument(
        "--pause",
        type=int,
        default=platform.DEFAULT_LOAD_PAUSE_SECONDS,
        help="seconds between loads",
    ),
)
def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest continuously, and periodically load and validate the staged events."""
    messages_df = read_feed_stream(spark, args)
    log = StagingLog(spark, args.staging)
    warehouse = _open_warehouse(spark, args)
    options = load_options(args)
    for run in platform.keep_in_sync(
        messages_df, log, warehouse, args.progress, options, args.interval, args.pause
    ):
        _logger.info("events applied by table: %s", run.events)
    return _status(spark, args)


@_register_command("status", arguments.staging, arguments.load_name)
def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how far the load lags behind the staging log."""
    log = _open_staging_log(spark, args)
    snapshot = log.store.snapshot()
    return backlog.get_load_status(
        log.events(snapshot), log.watermark(args.load_name, snapshot)
    )


@_register_command(
    "validate-initial", arguments.warehouse, arguments.expected_rows, arguments.strict
)
def _validate_initial(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate row counts, key uniqueness and fact foreign keys after the initial load."""
    return checks.validate_initial_load(
        _open_warehouse(spark, args).snapshot(), dict(args.expect), args.strict
    )


@_register_command("validate", arguments.warehouse, arguments.strict)
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the versioned warehouse for duplicate active keys and orphaned rows."""
    return checks.validate_incremental_load(
        _open_warehouse(spark, args).snapshot(), args.strict
    )


@_register_command(
    "validate-staging", arguments.staging, arguments.load_name, arguments.strict
)
def _validate_staging(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the staging log for backlog, unsupported tables, truncate events and out-of-domain values."""
    log = _open_staging_log(spark, args)
    return checks.check_staging_health(
        log.events(), log.watermark(args.load_name), args.strict
    )


@_register_command("health", *_STORES, arguments.load_name, arguments.strict)
def _health(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run health checks on the staging log, ledger and warehouse, and verify that the dashboard has data."""
    log = _open_staging_log(spark, args)
    warehouse = _open_warehouse(spark, args).snapshot()
    return check_platform_health(
        log.events(),
        log.ledger.runs(),
        log.watermark(args.load_name),
        warehouse,
        args.strict,
    )


@_register_command("repair", *_STORES, arguments.run_time, arguments.load_name)
def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload orders whose fact rows have drifted from the staging log."""
    return repair_drift(
        _open_staging_log(spark, args),
        _open_warehouse(spark, args),
        args.run_time,
        args.load_name,
    )


@_register_command("rebuild", *_STORES, arguments.run_time, arguments.load_name)
def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the customer, product, address, date and fact tables using only the staging log."""
    return summarize_row_health(
        rebuild_from_log(
            _open_staging_log(spark, args),
            _open_warehouse(spark, args),
            args.run_time,
            args.load_name,
        )
    )


@_register_command(
    "compact",
    *_OPTIONAL_STORES,
    argument("--small-files", action="store_true", help="only merge small files"),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Archive superseded events and compact the warehouse to one version per key."""
    if args.staging:
        (compaction.tidy_log if args.small_files else compaction.compact_log)(
            _open_staging_log(spark, args)
        )
    if args.warehouse:
        (
            compaction.tidy_warehouse
            if args.small_files
            else compaction.compact_warehouse
        )(_open_warehouse(spark, args))


@_register_command(
    "unused-folders",
    folder("--store", "a staging log, a warehouse or any other target"),
)
def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the store's unused folders and obsolete commit files without deleting them."""
    store = _require_existing_store(Store(spark, args.store))
    for path in (*store.snapshot().unused_folders(), *store.old_commits()):
        print(path)


@_register_command(
    "dashboard",
    arguments.warehouse,
    arguments.target,
    argument("--year", type=int, help="only orders of this year"),
    argument("--country", help="only orders shipped to this country"),
    argument("--category", help="only products of this category"),
)
def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and publish all thirteen dashboard panels."""
    filters = Filters(args.year, args.country, args.category)
    panels_df = publishing.refresh_dashboard(
        _open_warehouse(spark, args).snapshot(), Store(spark, args.target), filters
    )
    return panels_df.orderBy("panel", "label")


@_register_command(
    "live",
    argument("view", choices=_LIVE_VIEWS),
    arguments.feed,
    arguments.trigger,
    arguments.target,
)
def _live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a live view up to date from a stream."""
    if (
        args.files
        and Store(spark, args.files.rstrip("/").rpartition("/")[0] or ".")
        .snapshot()
        .version
    ):
        raise SystemExit(
            f"{args.files} is a table of a staging log or a warehouse; the command follow reads those"
        )
    view_class, table = _LIVE_VIEWS[args.view]
    view = view_class(Store(spark, args.target))
    view.start(
        read_feed_stream(spark, args, table), args.progress, args.interval
    ).awaitTermination()
    return view.result()


@_register_command(
    "follow",
    argument(
        "view",
        choices=[
            name for name, (_, table) in _LIVE_VIEWS.items() if table != CHANGE_MESSAGES
        ],
    ),
    folder("--store", "the staging log, or for monthly-revenue the warehouse"),
    arguments.target,
    argument(
        "--pause",
        type=float,
        metavar="SECONDS",
        help="go on without end, with this pause between passes",
    ),
)
def _follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a live view to the latest commit of a staging log or warehouse."""
    view_class, table = _LIVE_VIEWS[args.view]
    view = view_class(Store(spark, args.target))
    source = _require_existing_store(Store(spark, args.store))
    view.follow(source, table)
    while args.pause is not None:
        time.sleep(args.pause)
        view.follow(source, table)
    return view.result()


@_register_command(
    "facts",
    arguments.warehouse,
    argument("--months", type=int, nargs=2, required=True, metavar="YYYYMM"),
)
def _read_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the active fact rows for a range of order months, pruning compacted partitions outside the range."""
    return _open_warehouse(spark, args).snapshot().facts_in_months(*args.months)


@_register_command("export", arguments.warehouse, _TABLE, arguments.target)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table's active rows as JSON Lines and print the output folder."""
    (table,), target = get_star_tables([args.table]), Store(spark, args.target)
    json_lines.export_lines(
        _open_warehouse(spark, args).snapshot().active(table), table, target
    )
    print(json_lines.get_latest_export_folder(target))


@_register_command(
    "import",
    folder("--lines", "JSON-lines files"),
    _TABLE,
    arguments.warehouse,
    arguments.run_time,
)
def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load JSON Lines files into a warehouse table and quarantine malformed records."""
    (table,) = get_star_tables([args.table])
    loaded_df = json_lines.import_lines(
        args.lines, table, Store(spark, args.warehouse), args.run_time
    )
    return loaded_df.selectExpr("count(*) AS loaded_rows")


@_register_command(
    "seed-feed", arguments.warehouse, arguments.target, arguments.run_time
)
def _seed_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the active fact rows as snapshot (read) messages to seed a new change log."""
    messages_df = publishing.publish_order_line_snapshot(
        _open_warehouse(spark, args).snapshot(), args.target, args.run_time
    )
    return messages_df.selectExpr("count(*) AS messages")


@_register_command("sql", argument("statement"), *_OPTIONAL_STORES, arguments.load_name)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL against the staging log and warehouse views. Use SHOW VIEWS to list them."""
    if args.staging:
        register_staging_views(_open_staging_log(spark, args), args.load_name)
    if args.warehouse:
        register_warehouse_views(_open_warehouse(spark, args).snapshot())
    return spark.sql(args.statement)


@_register_command(
    "query",
    argument("name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"),
    _TABLES,
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables without modifying them."""
    return QUERIES[args.name](spark, args.tables)
