"""Parse raw Kafka messages into change events and error rows. All functions also support streaming DataFrames."""

from datetime import datetime

from pyspark.sql import DataFrame

from starwake.functions.calendar import timestamp_literal
from starwake.functions.json_fields import (
    extract_exact_field,
    json_or_raw,
    object_schema,
    parse_strict_json,
    wrap_raw_text,
    string_schema,
    cast_or_null,
)
from starwake.functions.sql import if_present, let, named_struct, quoted, quoted_list
from starwake.model.entities import OPERATIONS
from starwake.model.staging import CHANGE_MESSAGES, MAX_ERROR_LENGTH, POSITION_COLUMNS
from starwake.operators.frames import parse_expressions
from starwake.operators.images import with_pushdown_barrier

# Fields of the envelope's source block that are staged unchanged, mapped to their staging columns.
SOURCE_COLUMNS = {
    "db": "source_database",
    "schema": "source_schema",
    "table": "source_table",
    "change_lsn": "source_change_lsn",
    "commit_lsn": "source_commit_lsn",
}

# Rejection reason for each error type.
REJECTION_REASONS = {
    "empty": "The message has no value.",
    "malformed": "The value is not one complete UTF-8 JSON object.",
    "no_operation": "The envelope has no operation, as in a heartbeat.",
    "unknown_operation": f"The operation is not one of {', '.join(OPERATIONS)}.",
}

_SOURCE_SCHEMA = string_schema([*SOURCE_COLUMNS, "ts_ms", "snapshot"])
# Matches keys with only integer and simple string values. These are valid JSON, so parsing can be skipped.
_PLAIN_KEY_PATTERN = (
    r"""r'\A\{("\w++":([1-9][0-9]*+|"\w*+")(,(?=")|(?=\}))){1,4}\}\z'"""
)
_FLAT_OBJECT_PATTERN = r"""\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}"""


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, partition and offset, adding a ``deliveries`` count.

    Duplicates are merged before the shuffle, which then spreads a skewed topic partition over all tasks for parsing.
    """
    content_aggregates = (
        f"first({column}) AS {column}"
        for column in CHANGE_MESSAGES.columns_except(*POSITION_COLUMNS)
    )
    # Spark uses a sort-based aggregation here. Grouping by offset first lets most comparisons short-circuit.
    return messages.groupBy(*reversed(POSITION_COLUMNS)).agg(
        *parse_expressions(*content_aggregates, "count(*) AS deliveries")
    )


def _envelope_sql(images: bool) -> str:
    """Build SQL for the envelope in ``text``: its non-null ``payload``, else the root. Null if not a JSON object."""

    def unwrap_payload_sql(source_schema: str) -> str:
        field_types = {
            **dict.fromkeys(string_fields, "string"),
            "source": source_schema,
        }
        parsed_sql = parse_strict_json(
            "text",
            object_schema({"payload": object_schema(field_types), **field_types}),
        )
        root_sql = named_struct({name: f"value.{name}" for name in field_types})
        return if_present("value", parsed_sql, f"coalesce(value.payload, {root_sql})")

    string_fields = ["op", "before", "after"] if images else ["op"]
    # A non-object source block fails the first parse, but should not cause the message to be rejected.
    fallback_fields = {
        **{name: f"loose.{name}" for name in string_fields},
        "source": parse_strict_json("loose.source", _SOURCE_SCHEMA),
    }
    return f"coalesce({unwrap_payload_sql(_SOURCE_SCHEMA)}, {if_present('loose', unwrap_payload_sql('string'), named_struct(fallback_fields))})"


def parse_envelopes(messages: DataFrame, images: bool = False) -> DataFrame:
    """Add ``text``, ``envelope`` and ``error_type`` columns. ``error_type`` is null for accepted messages.

    A well-formed message is parsed only once. The row images are skipped unless ``images`` is set.
    """
    decoded_messages = with_pushdown_barrier(
        messages, "try_validate_utf8(string(message_value))", "text"
    )
    error_type_sql = f"""CASE
        WHEN envelope.op IN ({quoted_list(OPERATIONS)}) THEN NULL
        WHEN envelope.op IS NOT NULL THEN 'unknown_operation'
        WHEN coalesce(length(message_value), 0) = 0 THEN 'empty'
        WHEN envelope IS NULL AND {parse_strict_json("text", string_schema(["payload"]))} IS NULL THEN 'malformed'
        ELSE 'no_operation'
    END"""
    return with_pushdown_barrier(
        with_pushdown_barrier(decoded_messages, _envelope_sql(images), "envelope"),
        error_type_sql,
        "error_type",
    )


def _source_columns_sql() -> list[str]:
    return [
        "envelope.op AS operation",
        *(
            f"envelope.source.`{field_name}` AS {column}"
            for field_name, column in SOURCE_COLUMNS.items()
        ),
        f"{cast_or_null('envelope.source.ts_ms', 'timestamp')} AS source_timestamp",
        r"coalesce(envelope.source.snapshot RLIKE r'(?i)\A(true|last)\z', false) AS is_snapshot",
    ]


def _image_json_sql(field_name: str) -> str:
    """Build SQL that extracts a row image as JSON text.

    If the parsed image appears verbatim in the message, it was an object and has lost no precision. Otherwise the
    parser may have normalized its numbers, so a flat object is extracted from the raw message text. Any remaining
    image is either nested or was sent as a string whose content must be validated.
    """
    image = f"envelope.{field_name}"
    is_verbatim_sql = f"""startswith({image}, '{{') AND contains(text, concat('"{field_name}":', {image}))"""
    exact_image_sql = f"coalesce({extract_exact_field('text', f'payload.{field_name}')}, {extract_exact_field('text', field_name)}, {image})"
    flat_object_sql = (
        rf"""regexp_extract(text, r'"{field_name}"\s*+:\s*+({_FLAT_OBJECT_PATTERN})')"""
    )
    raw_image_sql = let(
        "sent",
        flat_object_sql,
        f"IF({parse_strict_json('sent', 'string')} = {image}, sent, NULL)",
    )
    return f"IF({image} IS NULL OR {is_verbatim_sql}, {image}, coalesce({raw_image_sql}, {json_or_raw(exact_image_sql)}))"


def _event_key_sql() -> str:
    key = "string(message_key)"
    return f"""CASE WHEN {key} RLIKE {_PLAIN_KEY_PATTERN} THEN {key}
                    WHEN NOT is_valid_utf8({key}) THEN {wrap_raw_text(f"make_valid_utf8({key})")}
                    ELSE {json_or_raw(key)} END"""


def parse_message_headers(messages: DataFrame) -> DataFrame:
    """Return the position, operation and source columns of each accepted delivery, skipping the row images."""
    accepted = parse_envelopes(messages).filter("error_type IS NULL")
    return accepted.selectExpr(
        *POSITION_COLUMNS, "kafka_timestamp", *_source_columns_sql()
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into its staging columns and ``error_type``. Rejected messages keep their raw bytes.

    Keys and images remain JSON text. A string-encoded image is unwrapped, and text that is not JSON becomes
    ``{"raw": text}``, so a malformed key or image never causes a message to be rejected.
    """
    return parse_envelopes(messages, images=True).selectExpr(
        *POSITION_COLUMNS,
        "kafka_timestamp",
        f"{_event_key_sql()} AS event_key",
        f"{_image_json_sql('before')} AS before_data",
        f"{_image_json_sql('after')} AS after_data",
        *_source_columns_sql(),
        "error_type",
        "IF(error_type IS NULL, NULL, message_key) AS message_key",
        "IF(error_type IS NULL, NULL, message_value) AS message_value",
        *(
            column
            for column in messages.columns
            if column not in CHANGE_MESSAGES.columns
        ),
    )


def filter_accepted_events(parsed_messages: DataFrame) -> DataFrame:
    """Return the accepted messages from the output of ``parse_messages``."""
    return parsed_messages.filter("error_type IS NULL").drop(
        "error_type", "message_key", "message_value"
    )


def build_error_rows(
    parsed_messages: DataFrame, job_name: str, created_at: datetime
) -> DataFrame:
    """Build an error-table row for each message rejected by ``parse_envelopes`` or ``parse_messages``."""
    reason_cases_sql = " ".join(
        f"WHEN {quoted(error_type)} THEN {quoted(reason)}"
        for error_type, reason in REJECTION_REASONS.items()
    )
    excerpt_sql = "nullif(try_validate_utf8(string(message_value)), '')"
    return parsed_messages.filter("error_type IS NOT NULL").selectExpr(
        f"{quoted(job_name)} AS job_name",
        *POSITION_COLUMNS,
        "error_type",
        f"left(concat_ws(' Value: ', CASE error_type {reason_cases_sql} END, {excerpt_sql}), {MAX_ERROR_LENGTH}) AS error_message",
        "message_key",
        "message_value",
        f"{timestamp_literal(created_at)} AS created_at",
    )
