"""Strict JSON parsing and casting of fields to their declared types.

The functions take and return Spark SQL expressions, so they can be composed. Bad data never raises an error:
malformed JSON and values that cannot be cast to their type become null.
"""

import re
import secrets
from collections.abc import Iterable, Mapping, Sequence

from starwake.functions.sql import if_present, let, named_struct, quoted
from starwake.model.entities import Field

_SENTINEL_KEY = f"s{secrets.token_hex(6)}"
_PARSED_VALUE = f"attempt.{_SENTINEL_KEY}[''][0]"

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"r'\A[+-]?[0-9]+\z'"
_NUMBER = r"r'\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]{1,4})?\z'"
_DATE = r"r'\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
# Matches decimals short enough to round-trip through a double without losing precision.
_SHORT_DECIMAL = r"r'\A-?[0-9]{1,11}(\.[0-9]{1,4})?\z'"
# Matches strings that may be a number reformatted by the parser, or an object or array containing one.
_MAYBE_REFORMATTED = r"""r'\A(?:[{\["]|-?(?:0\z|Infinity|[0-9]++[.eE]))'"""

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
_MIN_EPOCH_MILLIS = -62135596800000
_MAX_EPOCH_MILLIS = 253402300799999


def object_schema(field_types: Mapping[str, str]) -> str:
    """Build a struct schema from field names and types. The parser ignores any other JSON fields."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in field_types.items())
        + ">"
    )


def string_schema(field_names: Iterable[str]) -> str:
    """Build a struct schema that reads the given fields as strings, regardless of their JSON type."""
    return object_schema(dict.fromkeys(field_names, "string"))


def _strict_json_options(corrupt_column: str) -> str:
    disabled_options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
    return f"map({disabled_options}, 'columnNameOfCorruptRecord', '{corrupt_column}')"


def _parse_json_or_else(text: str, schema: str, result: str, fallback: str) -> str:
    # Spark's parser ignores anything after the first value, so embed the input in a wrapper document. Trailing content
    # then shows up as a syntax error, a second array element or a third key. Input that closes the wrapper early cannot
    # forge a valid replacement, because the sentinel key is random.
    wrapped_json = f"""concat('{{"{_SENTINEL_KEY}":{{"":[', {text}, '],"{_SENTINEL_KEY}":null}}}}')"""
    parsed = f"from_json({wrapped_json}, '{_SENTINEL_KEY} map<string, array<{schema}>>, corrupt string', {_strict_json_options('corrupt')})"
    has_expected_keys = (
        f"map_keys(attempt.{_SENTINEL_KEY}) = array('', '{_SENTINEL_KEY}')"
    )
    is_valid = f"attempt.corrupt IS NULL AND {has_expected_keys} AND size(attempt.{_SENTINEL_KEY}['']) = 1"
    return let("attempt", parsed, f"IF({is_valid}, {result}, {fallback})")


def parse_strict_json(text: str, schema: str) -> str:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON value of that type."""
    return _parse_json_or_else(text, schema, _PARSED_VALUE, "NULL")


def with_quoted_numbers(text: str, fields: Iterable[Field]) -> str:
    """Quote numeric values in string fields so the parser does not reformat them (e.g. 12E3 as 12000.0)."""
    name_pattern = "|".join(
        re.escape(field.name) for field in fields if field.type == "string"
    )
    field_pattern = rf'("(?:{name_pattern})"\s*+:\s*+)({_JSON_NUMBER})'
    return (
        f"""regexp_replace({text}, r'{field_pattern}', '$1"$2"')"""
        if name_pattern
        else text
    )


def wrap_raw_text(text: str) -> str:
    """Wrap ``text`` as ``{"raw": text}``, the storage format for input that is not valid JSON."""
    return f"to_json(named_struct('raw', {text}))"


def json_or_raw(text: str) -> str:
    """Return ``text`` if it is valid JSON, otherwise apply ``wrap_raw_text``. SQL null and JSON null yield null."""
    passthrough = f"IF({_PARSED_VALUE} IS NULL, NULL, content)"
    return if_present(
        "content",
        text,
        _parse_json_or_else("content", "string", passthrough, wrap_raw_text("content")),
    )


def extract_exact_field(document: str, path: str) -> str:
    """Extract a JSON field as a string without losing numeric precision.

    ``from_json`` converts unquoted fractional numbers to doubles. The variant parser does not, so it serves as a
    fallback in the rare cases where precision may have been lost.
    """
    return f"try_variant_get(try_parse_json({document}), '$.{path}', 'string')"


def _finite_or_null(number: str) -> str:
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def _from_epoch_millis(millis: str) -> str:
    return f"IF({millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}, timestamp_millis({millis}), NULL)"


def cast_or_null(text: str, data_type: str) -> str:
    """Cast a field's string value to ``data_type``, returning null if it is invalid for that type.

    Integers must be in range with no fractional part, decimals are rounded half away from zero, floats must be finite,
    booleans are ``true`` or ``false``, dates are ISO strings, and timestamps are epoch milliseconds in years 1 to 9999.
    None of these may have leading or trailing whitespace.
    """
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type == "string":
        return text
    if data_type in ("smallint", "int", "bigint"):
        return f"IF({text} RLIKE {_INTEGER}, {cast_expr}, NULL)"
    if data_type.startswith("decimal"):
        return f"IF({text} RLIKE {_NUMBER}, {cast_expr}, NULL)"
    if data_type in ("float", "double"):
        return f"IF({text} RLIKE {_NUMBER}, {_finite_or_null(cast_expr)}, NULL)"
    if data_type == "boolean":
        return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type == "date":
        return f"IF({text} RLIKE {_DATE}, {cast_expr}, NULL)"
    if data_type == "timestamp":
        return f"IF({text} RLIKE {_INTEGER}, {_from_epoch_millis(f'try_cast({text} AS bigint)')}, NULL)"
    raise ValueError(f"no JSON conversion to {data_type}")


def field_from_text(field: Field, text: str, document: str) -> str:
    """Cast ``text`` to the field's type, re-reading decimals from ``document`` if precision may have been lost."""
    if not field.type.startswith("decimal"):
        return cast_or_null(text, field.type)
    exact_decimal = let(
        "digits",
        f"coalesce({extract_exact_field(document, field.name)}, {text})",
        cast_or_null("digits", field.type),
    )
    return f"IF(NOT {text} RLIKE {_SHORT_DECIMAL}, {exact_decimal}, try_cast({text} AS {field.type}))"


def _wire_type(field: Field) -> str:
    """Return the type the feed normally uses for a field: strings for decimals, epoch milliseconds for timestamps."""
    if field.type.startswith("decimal"):
        return "string"
    return "bigint" if field.type == "timestamp" else field.type


def _field_from_wire(field: Field, value: str, document: str) -> str:
    if field.type == "timestamp":
        return _from_epoch_millis(value)
    if field.type in ("float", "double"):
        return _finite_or_null(value)
    return (
        field_from_text(field, value, document)
        if _wire_type(field) == "string"
        else value
    )


def _parse_wire_fields(text: str, fields: Sequence[Field]) -> str:
    """Parse ``text`` into a struct of wire types, or null unless it is a single JSON object matching that schema.

    Quoting numbers and wrapping the input cost more than parsing it, so most row images take a fast path that skips
    both. An object whose only closing brace is the last byte has no trailing content, and a string that does not look
    like a number cannot have been reformatted.
    """
    wire_types = {field.name: _wire_type(field) for field in fields}
    strict_parse = parse_strict_json(
        with_quoted_numbers(text, fields), object_schema(wire_types)
    )
    without_last_byte = (
        f"string(substring(binary({text}), 1, octet_length({text}) - 1))"
    )
    flat_json = f"IF(startswith({text}, '{{') AND endswith({text}, '}}') AND NOT contains({without_last_byte}, '}}'), {text}, NULL)"
    direct_parse = f"from_json({flat_json}, '{object_schema({**wire_types, _SENTINEL_KEY: 'string'})}', {_strict_json_options(_SENTINEL_KEY)})"
    reformat_checks = (
        f"direct.`{field.name}` RLIKE {_MAYBE_REFORMATTED}"
        for field in fields
        if field.type == "string"
    )
    needs_strict_parse = " OR ".join(
        ["direct IS NULL", f"direct.{_SENTINEL_KEY} IS NOT NULL", *reformat_checks]
    )
    direct_struct = named_struct({name: f"direct.`{name}`" for name in wire_types})
    return let(
        "direct",
        direct_parse,
        f"IF({needs_strict_parse}, {strict_parse}, {direct_struct})",
    )


def parse_string_fields(text: str, fields: Sequence[Field]) -> str:
    """Parse ``text`` into a struct of strings keyed by JSON field name, or null if it is not a JSON object."""
    return parse_strict_json(
        with_quoted_numbers(text, fields), string_schema(field.name for field in fields)
    )


def parse_row_image(text: str, fields: Sequence[Field]) -> str:
    """Parse a CDC row image into a struct of typed columns, or null if ``text`` is not a JSON object.

    Missing, null and invalid fields become null. An image that matches the wire schema is parsed once. Only an image
    with a quoted or invalid number is reparsed as strings, which roughly doubles the cost.
    """
    wire_casts = {
        f.column: _field_from_wire(f, f"members.`{f.name}`", text) for f in fields
    }
    string_casts = {
        f.column: field_from_text(f, f"members.`{f.name}`", text) for f in fields
    }
    wire_struct = if_present(
        "members", _parse_wire_fields(text, fields), named_struct(wire_casts)
    )
    if wire_casts == string_casts:
        return wire_struct
    fallback_struct = if_present(
        "members", parse_string_fields(text, fields), named_struct(string_casts)
    )
    return f"IF({text} IS NULL, NULL, coalesce({wire_struct}, {fallback_struct}))"


def matches_wire_schema(text: str, fields: Sequence[Field]) -> str:
    """Check that the first parse in ``parse_row_image`` succeeds and nulls out no values, so all fields are valid."""
    wire_values = {field: f"members.`{field.name}`" for field in fields}
    cast_checks = (
        f"({value} IS NULL OR {_field_from_wire(field, value, text)} IS NOT NULL)"
        for field, value in wire_values.items()
    )
    return f"coalesce({if_present('members', _parse_wire_fields(text, fields), ' AND '.join(cast_checks))}, false)"


def to_json_object(
    column_types: Mapping[str, str], prefix: str = "", lossless: bool = False
) -> str:
    """Serialize columns to a JSON object, with decimals as strings and timestamps as ISO strings in UTC.

    Nulls are omitted and timestamps are truncated to milliseconds, unless ``lossless`` is set.
    """
    field_exprs = {
        name: (
            f"string({prefix}{name})"
            if data_type.startswith("decimal")
            else f"{prefix}{name}"
        )
        for name, data_type in column_types.items()
    }
    time_format = quoted(f"yyyy-MM-dd'T'HH:mm:ss.{'SSSSSS' if lossless else 'SSS'}xxx")
    options = f"map('timeZone', 'UTC', 'timestampFormat', {time_format}, 'ignoreNullFields', '{not lossless}')"
    return f"to_json({named_struct(field_exprs)}, {options})"
