"""Extract business keys and typed fields from change events. All plans over the log build on this module."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starwake.functions.json_fields import parse_row_image
from starwake.functions.sql import named_struct, quoted, quoted_list
from starwake.model.entities import (
    ENTITIES,
    Entity,
    all_fields,
    distinct_fields,
    key_fields,
)
from starwake.operators.images import with_pushdown_barrier

KEY_ONLY_ENTITIES = tuple(entity.only() for entity in ENTITIES)


def entity_filter_sql(entities: Sequence[Entity] = ENTITIES) -> str:
    """Return a SQL predicate that matches events for ``entities`` by source table name, never by topic."""
    return f"(source_table IS NOT NULL AND source_table IN ({quoted_list(e.table for e in entities)}))"


def entity_case_sql(
    entities: Sequence[Entity], build_expression: Callable[[Entity], str]
) -> str:
    """Return a SQL CASE expression with one branch per entity, so a single scan covers all entities."""
    branches = " ".join(
        f"WHEN {quoted(entity.table)} THEN {build_expression(entity)}"
        for entity in entities
    )
    return f"CASE source_table {branches} END"


def with_business_key(
    log: DataFrame, entities: Sequence[Entity] = KEY_ONLY_ENTITIES
) -> DataFrame:
    """Add the following columns to every event:

    * one typed column per declared field of the after image, plus an ``after`` struct containing all of them;
    * key columns, falling back to the before image when missing from the after image;
    * ``business_key``, the key fields as a ``/``-delimited string, or null if the event has no key;
    * ``is_live``, true unless the operation is a delete or null, or the after image is missing the key.

    The before image is parsed only for the few events that need it.
    """

    def business_key_sql(entity: Entity) -> str:
        return " || '/' || ".join(f"string({column})" for column in entity.key_columns)

    keys = key_fields(entities)
    after_has_key = entity_case_sql(
        entities,
        lambda e: " AND ".join(f"after.{c} IS NOT NULL" for c in e.key_columns),
    )
    after = parse_row_image("after_data", all_fields(entities))
    before = parse_row_image("before_data", keys)
    images = named_struct(
        {"after": "after", "_before": f"IF(NOT {after_has_key}, {before}, NULL)"}
    )
    # Use a single generator for both images, since each generator copies the whole row.
    events = log.selectExpr(
        "*", f"inline(transform(array({after}), after -> {images}))"
    ).selectExpr(
        "* EXCEPT (_before)",
        *(
            f"coalesce(after.{f.column}, _before.{f.column}) AS {f.column}"
            for f in keys
        ),
        *(f"after.{f.column}" for f in all_fields(entities) if f not in keys),
        f"coalesce(operation != 'd' AND {after_has_key}, false) AS is_live",
    )
    return with_pushdown_barrier(
        events, entity_case_sql(entities, business_key_sql), "business_key"
    )


def get_keyed_events(
    log: DataFrame, entities: Sequence[Entity] = KEY_ONLY_ENTITIES
) -> DataFrame:
    """Return the events for ``entities`` that have a business key, with the columns added by ``with_business_key``."""
    return with_business_key(log.filter(entity_filter_sql(entities)), entities).filter(
        "business_key IS NOT NULL"
    )


def with_subject(events: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Add the affected customer, product or order to ``get_keyed_events`` output as ``entity`` and ``business_id``."""
    business_id = entity_case_sql(
        entities, lambda entity: f"string({entity.id_field.column})"
    )
    return events.selectExpr(
        "*", _subject_name_sql(entities), f"{business_id} AS business_id"
    )


def extract_affected_ids(
    events: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return one row per event and distinct business ID in either image, so a key update yields the old and new IDs."""
    fields = distinct_fields(entity.id_field for entity in entities)
    images = f"transform(array(after_data, before_data), text -> {parse_row_image('text', fields)})"
    business_id = entity_case_sql(
        entities, lambda entity: f"string(image.{entity.id_field.column})"
    )
    explode_ids_sql = f"explode(array_distinct(transform({images}, image -> {business_id}))) AS business_id"
    return (
        events.filter(entity_filter_sql(entities))
        .selectExpr("*", _subject_name_sql(entities), explode_ids_sql)
        .dropna(subset="business_id")
    )


def _subject_name_sql(entities: Sequence[Entity]) -> str:
    return (
        f"{entity_case_sql(entities, lambda entity: quoted(entity.subject))} AS entity"
    )
