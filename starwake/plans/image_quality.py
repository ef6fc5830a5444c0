"""Data quality checks that compare CDC row images with the declared entity schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starwake.functions.json_fields import matches_wire_schema, parse_row_image
from starwake.functions.sql import if_present, named_struct, quoted
from starwake.model.entities import ENTITIES, Entity, Field, all_fields
from starwake.operators.frames import parse_expressions, from_records, union_all
from starwake.operators.images import typed_field_sql, with_parsed_json, with_raw_fields
from starwake.operators.joins import lookup_join
from starwake.plans.events import entity_filter_sql, entity_case_sql
from starwake.sources.scratch import materialize


def detect_field_drift(
    log: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count the after images with and without each declared or observed field, and find its first and last event."""
    images = with_parsed_json(
        log.filter(entity_filter_sql(entities)),
        "after_data",
        "map<string, string>",
        "image",
    )
    # Add a null field name to each image as a sentinel, so one pass counts both fields and images.
    observed_fields = images.filter("image IS NOT NULL").selectExpr(
        "source_table",
        "event_id",
        "explode(array_union(map_keys(image), array(string(NULL)))) AS field_name",
    )
    declared_fields = from_records(
        log.sparkSession,
        [
            {"source_table": e.table, "field_name": f.name, "is_declared": True}
            for e in entities
            for f in e.fields
        ],
        "source_table string, field_name string, is_declared boolean",
    )
    field_counts = materialize(
        union_all([observed_fields, declared_fields])
        .groupBy("source_table", "field_name")
        .agg(
            *parse_expressions(
                "count(is_declared) > 0 AS is_declared",
                "count(event_id) AS present",
                "min(event_id) AS first_event_id",
                "max(event_id) AS last_event_id",
            )
        )
    )
    image_counts = field_counts.filter("field_name IS NULL").selectExpr(
        "source_table", "present AS images"
    )
    return lookup_join(
        field_counts.filter("field_name IS NOT NULL"), image_counts, "source_table"
    ).selectExpr(
        "source_table",
        "field_name",
        "is_declared",
        "present",
        "coalesce(images, 0) - present AS absent",
        "first_event_id",
        "last_event_id",
    )


def find_conversion_errors(
    log: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the after-image values that cannot be cast to their declared type and are therefore read as null."""

    def get_non_string_fields(entity: Entity) -> list[Field]:
        return [field for field in entity.fields if field.type != "string"]

    def conversion_error_sql(field: Field) -> str:
        invalid_value_sql = f"IF({typed_field_sql(field, 'members', 'after_data')} IS NULL, members.`{field.name}`, NULL)"
        return named_struct(
            {"field_name": quoted(field.name), "text": invalid_value_sql}
        )

    entities = [entity for entity in entities if get_non_string_fields(entity)]
    fields = [field for field in all_fields(entities) if field.type != "string"]
    matches_schema_sql = entity_case_sql(
        entities,
        lambda entity: matches_wire_schema("after_data", get_non_string_fields(entity)),
    )
    events = with_raw_fields(
        log.filter(f"{entity_filter_sql(entities)} AND NOT {matches_schema_sql}"),
        "after_data",
        fields,
        "members",
    )
    field_errors_sql = entity_case_sql(
        entities,
        lambda entity: f"array({', '.join(map(conversion_error_sql, get_non_string_fields(entity)))})",
    )
    errors = events.selectExpr(
        "event_id", "source_table", "after_data", f"inline({field_errors_sql})"
    ).filter("text IS NOT NULL")

    # The parser normalizes unquoted decimals (1.50 becomes 1.5), so report the original literal instead.
    literal_sql = r"""regexp_extract(after_data, concat('"', field_name, r'"\s*:\s*(-?[0-9][-+.0-9eE]*)'))"""
    raw_value_sql = f"IF(try_cast({literal_sql} AS double) = try_cast(btrim(text, '\"') AS double), {literal_sql}, text)"
    return errors.selectExpr(
        "event_id", "source_table", "field_name", f"{raw_value_sql} AS raw_value"
    )


def count_field_updates(
    log: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count the updates that change each field's typed value, with separate counts for changes from and to null."""

    def field_change_sql(field: Field) -> str:
        before = f"before.{field.column}"
        after = f"after.{field.column}"
        change = {
            "field_name": quoted(field.name),
            "filled": f"{before} IS NULL",
            "cleared": f"{after} IS NULL",
        }
        return f"IF({before} <=> {after}, NULL, {named_struct(change)})"

    def entity_changes_sql(entity: Entity) -> str:
        changes_sql = (
            f"array_compact(array({', '.join(map(field_change_sql, entity.fields))}))"
        )
        comparison_sql = if_present(
            "after", parse_row_image("after_data", entity.fields), changes_sql
        )
        return if_present(
            "before", parse_row_image("before_data", entity.fields), comparison_sql
        )

    return (
        log.filter(f"operation = 'u' AND {entity_filter_sql(entities)}")
        .selectExpr(
            "source_table", f"inline({entity_case_sql(entities, entity_changes_sql)})"
        )
        .groupBy("source_table", "field_name")
        .agg(
            *parse_expressions(
                "count(*) AS changes",
                "count_if(filled) AS filled",
                "count_if(cleared) AS cleared",
            )
        )
    )
