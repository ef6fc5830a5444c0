"""The staging log's state table, which holds the latest event for each source row.

A load needs the current rows for the ids in its batch, some of which were last changed long ago. With this table
it parses only the events added since the previous load, regardless of the size of the log.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame

from starwake.model.staging import CDC_EVENTS, SOURCE_STATE, SUBJECT_KEY
from starwake.operators.joins import filter_by_keys
from starwake.operators.ranges import Range, in_grouped_ranges_sql
from starwake.plans.backlog import get_pending_events
from starwake.plans.state import latest_events
from starwake.sources.live_table import LiveTable
from starwake.sources.store import ConcurrentChange, Snapshot

LATEST_EVENTS = LiveTable.of_latest(SOURCE_STATE, "source_event_id")

_STATE_WATERMARK = "source_state_through"


def log_end(log: Snapshot, watermark: int) -> int:
    """Return the greater of the last event id and ``watermark``, scanning only events that no load has seen yet."""
    last_seen_id = max(watermark, log.marks.get(_STATE_WATERMARK, watermark))
    return (
        get_pending_events(log.read(CDC_EVENTS), last_seen_id)
        .selectExpr(f"coalesce(max(event_id), {last_seen_id})")
        .first()[0]
    )


def refresh_source_state(log: Snapshot, end: int) -> Snapshot:
    """Upsert new events into the state table and return the updated snapshot. ``end`` is the log's last event id."""
    state_watermark = log.marks.get(_STATE_WATERMARK)
    events = log.read(CDC_EVENTS)
    if state_watermark is not None and state_watermark >= end:
        return log
    transaction = log.store.begin(log)
    LATEST_EVENTS.merge(
        transaction,
        latest_events(
            events
            if state_watermark is None
            else get_pending_events(events, state_watermark)
        ),
    )
    transaction.set_mark(_STATE_WATERMARK, end)
    # If another warehouse's load refreshed the state first, its commit wins and this version is used only for this run.
    with suppress(ConcurrentChange):
        transaction.commit()
    return transaction.preview()


def get_latest_events(
    log: Snapshot, subject_keys: DataFrame, id_ranges: Mapping[str, Sequence[Range]]
) -> DataFrame:
    """Return the state rows for distinct ``subject_keys``. Each numeric id must be in its entity's ``id_ranges``."""
    # id_number is null only in state written before string ids were hashed. Parquet skips pages with no nulls.
    range_filter = f"id_number IS NULL OR {in_grouped_ranges_sql('entity', 'id_number', id_ranges)}"
    # Large batches use a sort-merge join, which sorts much faster by id than by entity (only three distinct values).
    join_keys = subject_keys.select(*reversed(SUBJECT_KEY))
    return LATEST_EVENTS.read(
        log, lambda state_df: filter_by_keys(state_df.filter(range_filter), join_keys)
    )
