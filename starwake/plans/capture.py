"""Derive change events from a snapshot or a snapshot diff, for sources without a CDC feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.calendar import timestamp_literal
from starwake.functions.json_fields import to_json_object
from starwake.functions.sql import named_struct, quoted
from starwake.model.entities import Entity, Field
from starwake.model.table import Table
from starwake.operators.diff import diff_snapshots
from starwake.operators.versions import get_latest_versions, drop_tombstones


def _serialize_image_sql(fields: Sequence[Field]) -> str:
    """Return SQL that serializes a row image in the CDC format: decimals as strings, timestamps as epoch millis."""

    def field_value_sql(field: Field) -> str:
        if field.type.startswith("decimal"):
            return f"string({field.column})"
        return (
            f"unix_millis({field.column})"
            if field.type == "timestamp"
            else field.column
        )

    image_struct = named_struct(
        {field.name: field_value_sql(field) for field in fields}
    )
    return f"to_json({image_struct}, map('ignoreNullFields', 'false'))"


def build_snapshot_events(
    df: DataFrame, entity: Entity, order_columns: Sequence[str], snapshot_time: datetime
) -> DataFrame:
    """Build a read event for each row of ``df``, which must contain the entity's columns.

    ``order_columns`` must form a unique key and are kept in the output. ``snapshot_flag`` is ``last`` on the last row
    in that order and ``true`` otherwise. An aggregate finds that row, so the snapshot is read twice but never sorted.
    """
    sort_key = f"struct({', '.join(order_columns)})"
    flagged = df.withColumn(
        "is_last", F.expr(sort_key) == df.selectExpr(f"max({sort_key})").scalar()
    )
    return flagged.selectExpr(
        *order_columns,
        f"{quoted(entity.table)} AS source_table",
        "'r' AS operation",
        f"{_serialize_image_sql(entity.key)} AS event_key",
        "string(NULL) AS before_data",
        f"{_serialize_image_sql(entity.fields)} AS after_data",
        "IF(is_last, 'last', 'true') AS snapshot_flag",
        f"{timestamp_literal(snapshot_time)} AS source_timestamp",
    )


def with_message_columns(events: DataFrame, topic: str) -> DataFrame:
    """Add the Kafka message columns required for ingestion to the output of ``build_snapshot_events``.

    Each Spark partition maps to a topic partition with offsets starting at 0, which avoids a shuffle.
    """
    source = {
        "table": "source_table",
        "ts_ms": "unix_millis(source_timestamp)",
        "snapshot": "snapshot_flag",
    }
    envelope = f"""concat('{{"before":', coalesce(before_data, 'null'), ',"after":', coalesce(after_data, 'null'),
                          ',"op":"', operation, '","source":', to_json({named_struct(source)}), '}}')"""
    return events.selectExpr(
        "*",
        f"{quoted(topic)} AS kafka_topic",
        "spark_partition_id() AS kafka_partition",
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS kafka_offset",
        "source_timestamp AS kafka_timestamp",
        "binary(event_key) AS message_key",
        f"binary({envelope}) AS message_value",
    )


def get_changes_since(versions: DataFrame, table: Table, since: datetime) -> DataFrame:
    """Return create, update and delete events between a versioned table's state before ``since`` and its current state.

    Row images are returned both as structs (``before``, ``after``) and as JSON (``before_data``, ``after_data``).
    """
    compare_columns = table.columns_except("insert_seq", "updated_at", "is_deleted")
    earlier_versions = versions.filter(f"updated_at < {timestamp_literal(since)}")
    old_snapshot, new_snapshot = (
        drop_tombstones(get_latest_versions(df, table), table)
        for df in (earlier_versions, versions)
    )
    types = {column: table.types[column] for column in compare_columns}
    return diff_snapshots(
        old_snapshot, new_snapshot, table.key, compare_columns
    ).selectExpr(
        "*",
        *(
            f"IF({side} IS NULL, NULL, {to_json_object(types, f'{side}.', lossless=True)}) AS {side}_data"
            for side in ("before", "after")
        ),
    )
