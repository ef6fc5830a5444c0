"""Current and historical state of the source tables, reconstructed from the staging log."""

from pyspark.sql import DataFrame, SparkSession

from starwake.model.entities import CUSTOMERS, ORDER_DETAILS, ORDERS, PRODUCTS
from starwake.plans import history, state
from starwake.queries.workspace import read_log


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current customer rows."""
    return state.get_current_rows(read_log(spark, data_dir), CUSTOMERS)


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current product rows with typed columns."""
    return state.get_current_rows(read_log(spark, data_dir), PRODUCTS)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order headers with typed columns."""
    return state.get_current_rows(read_log(spark, data_dir), ORDERS)


def current_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order lines, including those without a matching order header."""
    return state.get_current_rows(read_log(spark, data_dir), ORDER_DETAILS)


def current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current order lines joined to their headers."""
    return state.get_current_order_lines(read_log(spark, data_dir))


def current_keys_after_truncates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row keys, treating each truncate event as clearing its table."""
    return state.get_current_keys(
        state.drop_truncated_events(read_log(spark, data_dir))
    )


def deleted_and_restored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key that has been deleted and whether it was later restored."""
    return history.find_deleted_and_restored_keys(read_log(spark, data_dir))


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 customer history with name and location columns. A change to any field starts a new version."""
    output_attributes = ("company_name", "contact_name", "city", "country")
    versions = history.build_version_history(read_log(spark, data_dir), CUSTOMERS)
    return versions.drop(
        *(
            column
            for column in CUSTOMERS.attribute_columns
            if column not in output_attributes
        )
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 list price history per product. Changes to stock or other fields do not start a new version."""
    return history.build_version_history(
        read_log(spark, data_dir), PRODUCTS.only("unit_price")
    )


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end stock levels and stock value by category."""
    return history.month_end_stock(read_log(spark, data_dir))


def list_price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's price with the list price in effect when the order was placed."""
    return history.list_price_at_order_time(read_log(spark, data_dir))
