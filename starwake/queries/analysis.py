"""Sales analytics, approximate aggregations and ML models over the warehouse."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs.publishing import refresh_monthly_sketches
from starwake.learning import late_shipments, order_volume, segments
from starwake.plans import estimates, sales_analysis
from starwake.queries.workspace import Workspace, active_facts
from starwake.sources.tables import ParquetFolder

# Models are trained on orders before this timestamp and applied to orders at or after it.
TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
FORECAST_END = date(2025, 6, 30)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each available product with its supplier and the supplier's location."""
    return sales_analysis.product_catalog(ParquetFolder(spark, data_dir))


def territory_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per sales territory, both fully attributed and allocated without double counting."""
    return sales_analysis.territory_revenue(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def shipper_season_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late shipments, days to ship and freight by shipper and season."""
    return sales_analysis.shipper_season_performance(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def customer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue over time for each monthly customer acquisition cohort."""
    return sales_analysis.customer_cohort_revenue(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least three orders."""
    return sales_analysis.products_bought_together(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def employee_reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each employee with every direct and indirect manager."""
    return sales_analysis.reporting_chains(ParquetFolder(spark, data_dir))


def manager_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue to every manager in the employee hierarchy."""
    return sales_analysis.manager_revenue_rollup(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )


def approx_distinct_orders_and_customers(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate monthly and yearly distinct orders and customers per country from stored monthly sketches."""
    workspace = Workspace(spark, data_dir)
    return estimates.estimate_distinct_orders_and_customers(
        refresh_monthly_sketches(workspace.tables, workspace.store("sketches"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return estimates.estimate_order_value_quantiles(active_facts(spark, data_dir))


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order volume for the six months after the training cutoff."""
    return order_volume.forecast_order_volume(
        active_facts(spark, data_dir), TRAINING_CUTOFF.date(), FORECAST_END
    )


def late_shipment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each order after the training cutoff ships later than its required date."""
    facts = active_facts(spark, data_dir)
    return late_shipments.late_shipment_risk(
        facts, ParquetFolder(spark, data_dir), TRAINING_CUTOFF
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(
        active_facts(spark, data_dir), ParquetFolder(spark, data_dir)
    )
