"""Queries that export warehouse rows to downstream systems as JSON Lines or change events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs.publishing import publish_order_line_snapshot
from starwake.model.staging import CHANGE_MESSAGES
from starwake.model.star import FACT_ORDERS
from starwake.operators.images import with_parsed_json
from starwake.plans.capture import get_changes_since
from starwake.queries.workspace import RUN_TIME, Workspace, active_facts
from starwake.sources.json_lines import export_lines
from starwake.sources.tables import ParquetFolder

OLD_SNAPSHOT_TIME = datetime(2025, 4, 1, tzinfo=UTC)


def export_facts_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active facts as JSON Lines and return each line with selected fields parsed from it."""
    lines = export_lines(
        active_facts(spark, data_dir),
        FACT_ORDERS,
        Workspace(spark, data_dir).store("export"),
    )
    return with_parsed_json(
        lines, "json_line", "map<string, string>", "line"
    ).selectExpr(
        "bigint(line.order_id) AS order_id",
        "bigint(line.product_key) AS product_key",
        "size(line) AS members",
        "line.ship_name AS ship_name",
        "line.unit_price AS unit_price_text",
        "line.order_date AS order_date_text",
        "json_line",
    )


def snapshot_to_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the active facts as snapshot read messages to bootstrap a new change log, and return their events."""
    workspace = Workspace(spark, data_dir)
    return publish_order_line_snapshot(
        workspace.tables, workspace.path("messages"), RUN_TIME
    ).drop(*CHANGE_MESSAGES.columns)


def snapshot_diff_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff an earlier fact snapshot against the current one and return create, update and delete events."""
    events = get_changes_since(
        ParquetFolder(spark, data_dir).read(FACT_ORDERS), FACT_ORDERS, OLD_SNAPSHOT_TIME
    )
    return events.selectExpr(
        *FACT_ORDERS.key,
        "operation",
        "changed_columns",
        "before.quantity AS before_quantity",
        "after.quantity AS after_quantity",
        "before_data",
        "after_data",
    )
