"""Queries for individual sales dashboard panels and the full dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs.publishing import refresh_dashboard
from starwake.plans import reports
from starwake.queries.workspace import Workspace, active_facts
from starwake.sources.tables import ParquetFolder

DASHBOARD_YEAR = 2024


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish all thirteen panels for one year."""
    workspace = Workspace(spark, data_dir)
    return refresh_dashboard(
        workspace.tables,
        workspace.store("dashboard"),
        reports.Filters(year=DASHBOARD_YEAR),
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, order count, average order value, units sold and average discount."""
    return reports.sales_kpis(active_facts(spark, data_dir))


def monthly_revenue_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and order count by month."""
    return reports.monthly_sales(active_facts(spark, data_dir)).select(
        "order_month", "net_revenue", "distinct_orders"
    )


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ship countries by revenue."""
    return reports.top_markets(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def category_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product category's revenue and its share of the total."""
    return reports.category_revenue_mix(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return reports.top_customers(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent orders with customer, country and order value."""
    return reports.recent_orders(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def dashboard_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the year, country and category filters."""
    return reports.get_filter_values(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def kpis_for_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for every combination of the three filters."""
    return reports.kpis_for_all_filters(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )
