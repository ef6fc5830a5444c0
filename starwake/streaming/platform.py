"""Orchestration of ingestion and loading, as a single end-to-end run or a continuous sync."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from starwake.jobs.catch_up import catch_up
from starwake.jobs.compaction import tidy_log, tidy_warehouse
from starwake.jobs.incremental import LoadOptions, LoadResult, find_backlog
from starwake.model.star import FACT_ORDERS
from starwake.plans.checks import ChecksFailed
from starwake.plans.reports import monthly_sales
from starwake.sources.feeds import DEFAULT_INTERVAL
from starwake.sources.staging_log import StagingLog
from starwake.sources.store import Store
from starwake.streaming.ingest import ingest_available, start_ingest

DEFAULT_LOAD_PAUSE_SECONDS = 120

END_TO_END_OPTIONS = LoadOptions(batch_size=None)
CONTINUOUS_OPTIONS = LoadOptions(batch_size=None, last_write_wins=True)


def run_end_to_end(
    messages: DataFrame,
    log: StagingLog,
    warehouse: Store,
    checkpoint_path: str,
    options: LoadOptions = END_TO_END_OPTIONS,
) -> DataFrame:
    """Stage the available messages, load and validate all pending events, and return monthly sales.

    Each stage tracks its own progress, so a rerun resumes where it stopped without creating duplicates.
    """
    ingest_available(messages, log, checkpoint_path)
    catch_up(log, warehouse, options)
    snapshot = warehouse.snapshot()
    if not find_backlog(log, snapshot, options).is_empty:
        raise ChecksFailed(
            "Events are pending after the load: another job is writing to the log."
        )
    return monthly_sales(snapshot.active(FACT_ORDERS))


def keep_in_sync(
    messages: DataFrame,
    log: StagingLog,
    warehouse: Store,
    checkpoint_path: str,
    options: LoadOptions = CONTINUOUS_OPTIONS,
    ingest_interval: str | None = DEFAULT_INTERVAL,
    load_pause_seconds: int = DEFAULT_LOAD_PAUSE_SECONDS,
) -> Iterator[LoadResult]:
    """Run ingestion in the background and periodically load the staged events, yielding each load result.

    Running the two concurrently never skips an event: ingestion commits IDs in order, one batch at a time, and each
    load reads a single snapshot of the log, so no event can later appear below a watermark. Small files are compacted
    between loads. Without an ``ingest_interval``, ingestion drains its source and the job ends after a final load.
    """
    ingest_query = start_ingest(messages, log, checkpoint_path, ingest_interval)
    try:
        yield from catch_up(log, warehouse, options)
        ingest_terminated = False
        while not ingest_terminated:
            ingest_terminated = ingest_query.awaitTermination(load_pause_seconds)
            yield from catch_up(log, warehouse, options)
            tidy_log(log)
            tidy_warehouse(warehouse)
    finally:
        ingest_query.stop()
