"""Sales measures shared by all reports, defined as aggregates over order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Net revenue per order line, excluding freight. A null price, quantity or discount is treated as 0.
LINE_REVENUE = "coalesce(double(unit_price), 0) * coalesce(quantity, 0) * (1 - coalesce(double(discount), 0))"


def net_revenue() -> Column:
    """Sum revenue after discounts, returning 0 if there are no order lines."""
    return F.expr(f"coalesce(sum({LINE_REVENUE}), 0) AS net_revenue")


def units(alias: str = "units_sold") -> Column:
    """Sum the quantities, treating nulls as 0."""
    return F.expr(f"coalesce(sum(quantity), 0) AS {alias}")


def distinct_orders() -> Column:
    """Return the exact count of distinct orders."""
    return F.expr("count(DISTINCT order_id) AS distinct_orders")


def line_count() -> Column:
    """Count the order lines."""
    return F.expr("count(*) AS line_count")


def average_discount() -> Column:
    """Return the unweighted mean of the non-null discounts."""
    return F.expr("avg(discount) AS avg_discount")
