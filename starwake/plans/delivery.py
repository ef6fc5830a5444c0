"""Audit delivery from the source to the staging log for missing, duplicate, out-of-order and late events."""

from pyspark.sql import DataFrame

from starwake.functions.calendar import utc_day
from starwake.model.entities import ENTITIES, Entity, all_fields
from starwake.model.staging import PARTITION_COLUMNS, POSITION_COLUMNS, ROW_KEY
from starwake.operators.frames import parse_expressions, union_all
from starwake.operators.images import with_parsed_image
from starwake.operators.joins import lookup_join
from starwake.operators.positions import (
    WORD_KEY,
    extract_offset_ranges,
    build_position_bitmap,
    with_position_bit,
)
from starwake.operators.sequences import (
    with_window_columns,
    preceding_aggregate,
    lead_column,
    lag_column,
)
from starwake.plans.events import get_keyed_events, entity_case_sql
from starwake.plans.messages import parse_envelopes
from starwake.sources.scratch import materialize


def audit_partition_delivery(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Count the delivered offsets that are already staged, rejected or awaiting staging, per topic partition."""
    delivered = with_position_bit(parse_envelopes(messages)).selectExpr(
        *WORD_KEY,
        "kafka_offset",
        "bit AS delivered",
        "IF(error_type IS NULL, bit, 0) AS accepted",
        "0L AS staged",
    )
    staged = with_position_bit(log).selectExpr(*WORD_KEY, "bit AS staged")
    bitmap_words = (
        union_all([delivered, staged])
        .groupBy(*WORD_KEY)
        .agg(
            *parse_expressions(
                "count(kafka_offset) AS deliveries",
                "min(kafka_offset) AS first_offset",
                "max(kafka_offset) AS last_offset",
                *(
                    f"bit_or({name}) AS {name}"
                    for name in ("delivered", "accepted", "staged")
                ),
            )
        )
    )
    return (
        bitmap_words.filter("deliveries > 0")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            *parse_expressions(
                "sum(deliveries) AS deliveries",
                "sum(bit_count(delivered)) AS positions",
                "min(first_offset) AS first_offset",
                "max(last_offset) AS last_offset",
                "sum(bit_count(delivered & staged)) AS already_staged",
                "sum(bit_count(delivered & ~staged & ~accepted)) AS rejected",
                "sum(bit_count(accepted & ~staged)) AS to_stage",
            )
        )
    )


def find_offset_gaps(*tables: DataFrame) -> DataFrame:
    """Return offset ranges missing from all the tables, between each partition's first and last observed offsets."""
    offset_ranges = extract_offset_ranges(
        build_position_bitmap(
            union_all(table.select(*POSITION_COLUMNS) for table in tables)
        )
    )
    offset_ranges = with_window_columns(
        offset_ranges,
        PARTITION_COLUMNS,
        "first_offset",
        materialize,
        seen_before=lag_column("last_offset"),
    )
    return offset_ranges.filter("seen_before + 1 < first_offset").selectExpr(
        *PARTITION_COLUMNS,
        "seen_before + 1 AS first_missing",
        "first_offset - 1 AS last_missing",
        "first_offset - 1 - seen_before AS missing_offsets",
    )


def find_resent_changes(log: DataFrame) -> DataFrame:
    """Return events that duplicate an earlier source change at a new offset, each with the original event ID."""
    change_key = ["source_table", "source_commit_lsn", "source_change_lsn", "operation"]
    events = log.select("event_id", *change_key).filter(
        " AND ".join(f"{column} IS NOT NULL" for column in change_key)
    )
    originals = events.groupBy(*change_key).agg(
        *parse_expressions("min(event_id) AS original_event_id", "count(*) AS sent")
    )
    duplicates = lookup_join(
        events, originals.filter("sent > 1"), change_key, "inner"
    ).filter("event_id > original_event_id")
    duplicates = duplicates.select("event_id", "source_table", "original_event_id")
    numbered = with_window_columns(
        duplicates,
        ["original_event_id"],
        "event_id",
        materialize,
        earlier_copies=preceding_aggregate("sum", "1L"),
    )
    return numbered.selectExpr(*duplicates.columns, "earlier_copies + 2 AS copy_number")


def find_out_of_order_events(log: DataFrame) -> DataFrame:
    """Return events staged after a newer commit for the same key. ``decides_state`` flags the key's last event."""
    events = get_keyed_events(log).select("event_id", *ROW_KEY, "source_commit_lsn")
    max_preceding_lsn = preceding_aggregate("max", "source_commit_lsn")
    has_next_event = lead_column("true")
    events = with_window_columns(
        events,
        ROW_KEY,
        "event_id",
        materialize,
        newer_commit_lsn=max_preceding_lsn,
        followed=has_next_event,
    )
    out_of_order = events.filter("source_commit_lsn < newer_commit_lsn")
    return out_of_order.selectExpr(
        "* EXCEPT (followed)", "followed IS NULL AS decides_state"
    )


def find_broken_change_chains(log: DataFrame) -> DataFrame:
    """Return updates and deletes whose before image does not match the previous after image for the same key.

    Images are compared by a SHA-256 digest of their typed fields, so only 32 bytes per image are shuffled.
    """

    def digest_sql(image: str) -> str:
        def image_json_sql(entity: Entity) -> str:
            return f"to_json(struct({', '.join(f'{image}.{field.column}' for field in entity.fields)}))"

        return f"unhex(sha2({entity_case_sql(ENTITIES, image_json_sql)}, 256))"

    is_update_or_delete = "operation IN ('u', 'd')"
    events = get_keyed_events(log, ENTITIES)
    events = with_parsed_image(
        events, "before_data", all_fields(ENTITIES), "before", where=is_update_or_delete
    ).selectExpr(
        "event_id",
        *ROW_KEY,
        f"IF({is_update_or_delete}, {digest_sql('before')}, NULL) AS found",
        f"IF(is_live, {digest_sql('after')}, NULL) AS left_behind",
    )
    events = with_window_columns(
        events,
        ROW_KEY,
        "event_id",
        materialize,
        previous=lag_column("struct(event_id, left_behind)"),
    )
    problem = """CASE WHEN previous IS NULL THEN 'no_predecessor'
                      WHEN previous.left_behind IS NULL THEN 'predecessor_not_live'
                      ELSE 'image_mismatch' END"""
    return events.filter(
        "found IS NOT NULL AND NOT found <=> previous.left_behind"
    ).selectExpr(
        "event_id",
        *ROW_KEY,
        "previous.event_id AS previous_event_id",
        f"{problem} AS problem",
    )


def ledger_against_log(
    runs: DataFrame, log: DataFrame, order_column: str = "run_id"
) -> DataFrame:
    """Count ingest runs by status and staged events not accounted for by a successful run, per UTC day.

    Runs are grouped by start date and events by ingest date, so a run spanning midnight shows as a surplus on
    one day and a deficit on the next. Statuses must match exactly. ``last_error`` comes from the day's last
    failed run, ordered by ``order_column``. Both tables are reduced to daily totals before being compared.
    """
    dated_runs = runs.withColumn("run_day", utc_day("started_at"))
    staged_counts = log.groupBy(utc_day("ingested_at").alias("run_day")).count()
    records_written_sql = (
        "coalesce(sum(records_written) FILTER (WHERE status = 'SUCCESS'), 0)"
    )
    aggregations = parse_expressions(
        "count(run_id) AS runs",
        "count_if(status = 'SUCCESS') AS succeeded",
        "count_if(status = 'FAILED') AS failed",
        "count_if(status = 'RUNNING') AS unclosed",
        f"{records_written_sql} AS records_written",
        "coalesce(sum(records_failed) FILTER (WHERE status = 'FAILED'), 0) AS records_failed",
        "coalesce(sum(count), 0) AS staged_events",
        f"coalesce(sum(count), 0) - {records_written_sql} AS unaccounted",
        f"max_by(error_message, {order_column}) FILTER (WHERE status = 'FAILED') AS last_error",
    )
    return union_all([dated_runs, staged_counts]).groupBy("run_day").agg(*aggregations)
