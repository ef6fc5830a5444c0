"""Reconstruct the current state of the source tables from the change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.json_fields import parse_row_image
from starwake.functions.sql import quoted, quoted_list
from starwake.model.entities import ENTITIES, ORDER_DETAILS, ORDERS, Entity
from starwake.model.staging import ROW_KEY, SOURCE_STATE, SUBJECT_KEY
from starwake.operators.joins import filter_by_keys, lookup_join
from starwake.operators.versions import latest_per_key
from starwake.plans.events import get_keyed_events, with_subject

_NUMERIC_ID_SUBJECTS = dict.fromkeys(
    entity.subject for entity in ENTITIES if entity.id_field.type != "string"
)

# Numeric form of a subject's id, used to sort and search the state table. String ids are hashed.
NUMERIC_ID_SQL = f"IF(entity IN ({quoted_list(_NUMERIC_ID_SUBJECTS)}), bigint(business_id), xxhash64(business_id))"


def get_current_rows(log: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's current rows: the event with the highest id for each key, if that event is live."""
    latest = latest_per_key(
        get_keyed_events(log, [entity]), entity.key_columns, ["event_id"]
    )
    return latest.filter("is_live").selectExpr(
        *entity.key_columns,
        "event_id AS source_event_id",
        "operation AS source_operation",
        "source_timestamp",
        *entity.attribute_columns,
    )


def to_state_rows(log: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Convert every event that has a business key to the state table schema. Only the key fields are parsed."""
    events = with_subject(
        get_keyed_events(log, [entity.only() for entity in entities]), entities
    )
    derived_columns = {
        "source_event_id": "event_id",
        "source_operation": "operation",
        "id_number": NUMERIC_ID_SQL,
    }
    return events.selectExpr(
        *(
            f"{derived_columns.get(column, column)} AS {column}"
            for column in SOURCE_STATE.columns
        )
    )


def latest_events(
    log: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    subjects: DataFrame | None = None,
) -> DataFrame:
    """Return the event with the highest id for each source row, live or not, in the state table schema.

    If distinct ``subjects`` are given, the log is filtered to them first, so only their events are shuffled.
    """
    events = to_state_rows(log, entities)
    if subjects is not None:
        events = filter_by_keys(events, subjects.select(*SUBJECT_KEY))
    # id_number is derived from the key, so it does not affect the grouping. Spark sorts on both sides of the
    # shuffle, and putting it first lets most comparisons short-circuit.
    return latest_per_key(events, ["id_number", *ROW_KEY], ["source_event_id"])


def get_current_source_rows(
    latest: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Parse the live rows from ``latest_events`` into one typed struct column per entity; see ``select_entity_rows``.

    Images are fully parsed only here, after all superseded and unaffected events have been filtered out.
    """
    image_columns = (
        f"IF(source_table = {quoted(entity.table)}, {parse_row_image('after_data', entity.fields)}, NULL) AS {entity.name}"
        for entity in entities
    )
    return latest.filter("is_live").selectExpr(
        "source_table", "source_timestamp", *image_columns
    )


def select_entity_rows(source_rows: DataFrame, entity: Entity) -> DataFrame:
    """Select one entity's typed columns and ``source_timestamp`` from the output of ``get_current_source_rows``.

    Fields that were not parsed are null.
    """
    parsed_columns = (
        source_rows.schema[entity.name].dataType.names
        if entity.name in source_rows.columns
        else []
    )
    columns = (
        (
            f"{entity.name}.{field.column}"
            if field.column in parsed_columns
            else f"CAST(NULL AS {field.type}) AS {field.column}"
        )
        for field in entity.fields
    )
    return source_rows.filter(f"source_table = {quoted(entity.table)}").selectExpr(
        *columns, "source_timestamp"
    )


def get_current_order_lines(log: DataFrame) -> DataFrame:
    """Join each current order line to its current header, including changes not yet loaded into the warehouse."""
    header_columns = ("customer_id", "order_date", "shipped_date", "ship_country")
    orders = get_current_rows(log, ORDERS.only(*header_columns)).selectExpr(
        "order_id",
        *header_columns,
        "source_event_id AS order_event_id",
        "source_timestamp AS order_changed_at",
    )
    return lookup_join(
        get_current_rows(log, ORDER_DETAILS), orders, "order_id", "inner"
    ).selectExpr(
        *ORDER_DETAILS.key_columns,
        *header_columns,
        *ORDER_DETAILS.attribute_columns,
        "order_event_id",
        "source_event_id AS detail_event_id",
        "greatest(order_changed_at, source_timestamp) AS changed_at",
    )


def drop_truncated_events(
    log: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Drop each entity's events up to and including its last truncate.

    Truncates carry no key, so plans ignore them unless they are given this filtered log. The cutoffs come from a
    scalar subquery with one value per entity, which avoids a join on a column with only four distinct values.
    """
    cutoff_entries_sql = ", ".join(
        f"{quoted(e.table)}, max(IF(source_table = {quoted(e.table)}, event_id, NULL))"
        for e in entities
    )
    cutoff_event_id = (
        log.filter("operation = 't'")
        .selectExpr(f"map({cutoff_entries_sql})")
        .scalar()[F.col("source_table")]
    )
    return log.filter(F.coalesce(F.col("event_id") > cutoff_event_id, F.lit(True)))


def get_current_keys(log: DataFrame) -> DataFrame:
    """Return the currently live keys of all entities, each with the id of its latest event."""
    latest = latest_per_key(get_keyed_events(log), ROW_KEY, ["event_id"])
    return latest.filter("is_live").selectExpr(*ROW_KEY, "event_id AS source_event_id")
