"""Queries that run each streaming view by replaying a full table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from starwake.model.staging import CDC_EVENTS, CHANGE_MESSAGES
from starwake.model.star import FACT_ORDERS
from starwake.model.table import Table
from starwake.queries.workspace import Workspace
from starwake.streaming.fact_views import MonthlyRevenue
from starwake.streaming.live_view import LiveView
from starwake.streaming.log_views import CurrentState, LowStockAlerts
from starwake.streaming.message_views import HourlyChangeCounts, OrderTotals


def _run_streaming_view(
    spark: SparkSession, data_dir: str, view_type: type[LiveView], table: Table
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    view = view_type(workspace.store("view"))
    view.start(
        workspace.stream(table, view.needs_order), workspace.path("progress")
    ).awaitTermination()
    return view.result()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest event for each source row in a state table without rescanning the log."""
    return _run_streaming_view(spark, data_dir, CurrentState, CDC_EVENTS).drop(
        "after_data"
    )


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a product's stock falls to its reorder level."""
    return _run_streaming_view(spark, data_dir, LowStockAlerts, CDC_EVENTS)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order totals from header and line messages that arrive on separate topics."""
    return _run_streaming_view(spark, data_dir, OrderTotals, CHANGE_MESSAGES)


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated change messages by hour, table and operation."""
    return _run_streaming_view(spark, data_dir, HourlyChangeCounts, CHANGE_MESSAGES)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly revenue as new versions update or delete facts."""
    return _run_streaming_view(spark, data_dir, MonthlyRevenue, FACT_ORDERS)
