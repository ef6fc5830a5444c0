"""Temporary views for querying the staging log and the warehouse with SQL.

Views are pinned to the latest commit at registration time. Register them again to pick up newer commits.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starwake.model.entities import ENTITIES
from starwake.model.staging import (
    ARCHIVED_EVENTS,
    CDC_EVENTS,
    LOAD_WATERMARKS,
    MESSAGE_ERRORS,
    RUN_LEDGER,
)
from starwake.model.star import (
    QUARANTINED_LINES,
    STAR_TABLES,
    UNRESOLVED_LOOKUPS,
    UNSUPPORTED_EVENTS,
    VALIDATION_REPORTS,
)
from starwake.plans.backlog import get_load_status, summarize_unprocessed_events
from starwake.plans.state import get_current_rows
from starwake.sources.staging_log import DEFAULT_LOAD_NAME, StagingLog
from starwake.sources.store import Snapshot


def register_staging_views(
    log: StagingLog, load_name: str = DEFAULT_LOAD_NAME
) -> list[str]:
    """Register the log, its control tables, its backlog and a ``current_`` view per entity; return their names."""
    snapshot = log.store.snapshot()
    events_df = log.events(snapshot)
    return _register_views(
        {
            CDC_EVENTS.name: events_df,
            **{
                table.name: snapshot.read(table)
                for table in (ARCHIVED_EVENTS, MESSAGE_ERRORS)
            },
            RUN_LEDGER.name: log.ledger.runs(),
            LOAD_WATERMARKS.name: log.watermarks(),
            "load_status": get_load_status(
                events_df, log.watermark(load_name, snapshot)
            ),
            "pending_event_summary": summarize_unprocessed_events(events_df),
            **{
                f"current_{entity.name}": get_current_rows(events_df, entity)
                for entity in ENTITIES
            },
        }
    )


def register_warehouse_views(warehouse: Snapshot) -> list[str]:
    """Register views for the star schema, quarantine tables and validation reports; return their names.

    ``<table>`` holds the latest version of each key, including tombstones, so that historical facts still join to
    their dimensions. ``active_<table>`` excludes tombstones, and ``<table>_versions`` holds every stored row.
    """
    auxiliary_tables = (
        UNRESOLVED_LOOKUPS,
        UNSUPPORTED_EVENTS,
        QUARANTINED_LINES,
        VALIDATION_REPORTS,
    )
    return _register_views(
        {
            **{table.name: warehouse.newest(table) for table in STAR_TABLES},
            **{
                f"active_{table.name}": warehouse.active(table)
                for table in STAR_TABLES
                if table.audited
            },
            **{
                f"{table.name}_versions": warehouse.read(table)
                for table in STAR_TABLES
                if table.versioned
            },
            **{table.name: warehouse.read(table) for table in auxiliary_tables},
        }
    )


def _register_views(views: Mapping[str, DataFrame]) -> list[str]:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
