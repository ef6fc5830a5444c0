"""Parse JSON documents and CDC row images into columns without repeated parsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starwake.functions.json_fields import (
    field_from_text,
    parse_strict_json,
    parse_string_fields,
    parse_row_image,
)
from starwake.model.entities import Field


def with_pushdown_barrier(df: DataFrame, expression: str, alias: str) -> DataFrame:
    """Add an expensive SQL expression as a column, preventing predicate pushdown from duplicating it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference. It
    cannot do so with the output of a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {alias}")


def with_parsed_json(
    df: DataFrame, json_expr: str, schema: str, alias: str
) -> DataFrame:
    """Add ``json_expr`` parsed with ``schema``, or null unless it is exactly one JSON value matching the schema."""
    return with_pushdown_barrier(df, parse_strict_json(json_expr, schema), alias)


def with_raw_fields(
    df: DataFrame, json_expr: str, fields: Sequence[Field], alias: str
) -> DataFrame:
    """Add a struct of ``fields`` as strings under their JSON names, or null if ``json_expr`` is not a JSON object."""
    return with_pushdown_barrier(df, parse_string_fields(json_expr, fields), alias)


def typed_field_sql(field: Field, raw_fields_column: str, json_expr: str) -> str:
    """Return SQL for a field's typed value, given the ``with_raw_fields`` struct and its source JSON document."""
    return field_from_text(field, f"{raw_fields_column}.`{field.name}`", json_expr)


def with_parsed_image(
    df: DataFrame, column: str, fields: Sequence[Field], alias: str, where: str = "true"
) -> DataFrame:
    """Add the row image in ``column`` as a struct of typed fields, parsing only the rows that satisfy ``where``."""
    return with_pushdown_barrier(
        df, f"IF({where}, {parse_row_image(column, fields)}, NULL)", alias
    )
