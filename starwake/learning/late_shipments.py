"""Predict the probability that an order ships after its required date."""

import math
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from starwake.functions.calendar import timestamp_literal
from starwake.functions.keys import strip_whitespace
from starwake.operators.joins import lookup_join
from starwake.plans.reports import get_country_lookup
from starwake.plans.sales_analysis import get_order_headers
from starwake.sources.scratch import materialize
from starwake.sources.tables import TableSnapshot

# Use only features known at order time to avoid leakage. String features are categorical.
_FEATURES = {
    "shipper": "string(shipper_key)",
    "country": f"lower({strip_whitespace('country')})",
    "log_freight": "ln(1 + greatest(double(freight), 0))",
    "freight_unknown": "double(freight IS NULL)",
}
_HASHED_FEATURES = 512
_RIDGE_PENALTY = 0.01
_MIN_DAYS = 0.25
_MIN_SCALE = 0.01


def _log_days_until(timestamp_column: str) -> str:
    days = f"(unix_micros({timestamp_column}) - unix_micros(order_date)) / 86400e6"
    return f"ln(greatest({days}, {_MIN_DAYS}))"


def late_shipment_risk(
    facts: DataFrame, warehouse: TableSnapshot, cutoff: datetime
) -> DataFrame:
    """Return ``risk`` and ``is_late`` (null until shipped) for each order placed at or after ``cutoff``.

    A log-logistic model of time to ship is trained on orders placed before the cutoff. An order's risk is the
    probability that it ships after its required date. Closed-form least squares avoids iterating over the
    orders, and feature hashing avoids building a category vocabulary.
    """
    orders = get_order_headers(facts).filter(
        "order_date IS NOT NULL AND required_date IS NOT NULL"
    )
    orders = materialize(
        lookup_join(orders, get_country_lookup(warehouse), "geography_key").selectExpr(
            "order_id",
            f"order_date < {timestamp_literal(cutoff)} AS is_past",
            "shipped_date > required_date AS is_late",
            f"{_log_days_until('shipped_date')} AS label",
            f"{_log_days_until('required_date')} AS allowed",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )
    training_orders = orders.filter("is_past AND is_late IS NOT NULL")
    scoring_orders = orders.filter("NOT is_past").drop("label")
    if training_orders.isEmpty():
        return scoring_orders.selectExpr("order_id", "is_late", "0.5D AS risk")

    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        hasher.transform(training_orders)
    )
    scale = max(model.summary.rootMeanSquaredError * math.sqrt(3) / math.pi, _MIN_SCALE)
    risk_expr = f"1 / (1 + exp((allowed - prediction) / {scale}D)) AS risk"
    return model.transform(hasher.transform(scoring_orders)).selectExpr(
        "order_id", "is_late", risk_expr
    )
