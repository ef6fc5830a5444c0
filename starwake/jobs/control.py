"""Initialization of incremental loading after a full refresh."""

from datetime import datetime

from pyspark.sql import DataFrame

from starwake.functions.calendar import as_utc
from starwake.operators.frames import parse_expressions, union_all
from starwake.sources.staging_log import DEFAULT_LOAD_NAME, StagingLog, get_max_event_id


def initialize_load_control(
    log: StagingLog,
    run_time: datetime | None = None,
    load_name: str = DEFAULT_LOAD_NAME,
) -> DataFrame:
    """Set a new load's watermark to the end of the log and mark all events up to it as processed.

    The refreshed warehouse already contains those changes. An existing watermark is left unchanged. Returns a
    summary of the resulting log state, with one row per source table.
    """
    events_before = log.events()
    max_event_id = get_max_event_id(events_before)
    log.advance_watermark(
        load_name, None, max_event_id, as_utc(run_time), only_if_unset=True
    )

    unprocessed_before = events_before.filter("NOT processed").selectExpr(
        "source_table", "true AS was_unprocessed"
    )
    events_after = (
        log.events()
        .filter(f"event_id <= {max_event_id}")
        .select("source_table", "processed", "processed_at")
    )
    return (
        union_all([events_after, unprocessed_before])
        .groupBy("source_table")
        .agg(
            *parse_expressions(
                "count(processed) AS events",
                "count(was_unprocessed) - count_if(NOT processed) AS newly_marked",
                "count_if(NOT processed) AS unprocessed",
                "min(processed_at) AS first_processed_at",
                "max(processed_at) AS last_processed_at",
                f"bigint({log.watermark(load_name)}) AS watermark",
            )
        )
    )
