"""Forecast daily order volume."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions import measures
from starwake.functions.calendar import utc_day
from starwake.operators.frames import parse_expressions
from starwake.sources.scratch import materialize

_DAYS_PER_YEAR = 365.25
_YEARLY_HARMONICS = 3
_HALF_LIFE_YEARS = 3
# Days without orders are used for training only up to this many days after an order.
_ACTIVITY_DAYS = 28
# L2 penalty on the trend, seasonality and weekday terms, in days of training data. The intercept is nearly unpenalized.
_RIDGE_PENALTY = 3.0
_INTERCEPT_PENALTY = 1e-12


def forecast_order_volume(
    facts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return actual and forecast order counts for each day from ``first_day`` to ``last_day``.

    Trend, yearly seasonality and weekday effects are multiplicative, so a ridge regression is fitted to log volume on
    the days before ``first_day``. With a short history, regularization dominates and the forecast is nearly flat; with
    no history it is 0. Older days and days with little preceding activity are downweighted, so an order with a mistyped
    year does not skew the fit. Spark aggregates the normal equations, and only those are collected to the driver.
    """
    dated_facts = facts.filter("order_date IS NOT NULL")
    volumes = materialize(
        dated_facts.groupBy(utc_day("order_date").alias("order_day")).agg(
            measures.distinct_orders()
        )
    )
    coefficients = _fit(volumes.filter(f"order_day < DATE'{first_day}'"), first_day)

    days = facts.sparkSession.sql(
        f"SELECT explode(sequence(DATE'{first_day}', DATE'{last_day}')) AS order_day"
    )
    terms = (
        F.expr(feature) * coef
        for feature, coef in zip(
            _feature_expressions(f"DATE'{first_day}'"), coefficients, strict=True
        )
    )
    return days.join(volumes, "order_day", "left").select(
        "order_day",
        F.expr("coalesce(distinct_orders, 0) AS actual_orders"),
        F.greatest(F.expm1(sum(terms)), F.lit(0.0)).alias("forecast_orders"),
    )


def _fit(history: DataFrame, first_day: date) -> list[float]:
    activity_windows = history.selectExpr(
        "*", f"explode(sequence(0, {_ACTIVITY_DAYS})) AS later"
    )
    days = activity_windows.groupBy(
        F.date_add("order_day", "later").alias("order_day")
    ).agg(
        *parse_expressions(
            "log1p(sum(IF(later = 0, distinct_orders, 0))) AS label",
            f"(1 + count_if(later > 0)) / {_ACTIVITY_DAYS + 1} AS activity",
        )
    )
    days = days.filter(f"order_day < DATE'{first_day}'").withColumn(
        "latest", history.agg(F.max("order_day")).scalar()
    )
    features = _feature_expressions("latest")
    weighted = days.selectExpr(
        f"pow(activity, 3) * pow(2, datediff(order_day, latest) / {_HALF_LIFE_YEARS * _DAYS_PER_YEAR}D) AS weight",
        f"array({', '.join(features)}, label) AS values",
    )
    products = weighted.selectExpr("*", "posexplode(values) AS (i, a)").selectExpr(
        "*", "posexplode(values) AS (j, b)"
    )
    gram_matrix = np.zeros((len(features) + 1,) * 2)
    for i, j, total in (
        products.groupBy("i", "j").agg(F.expr("sum(weight * a * b)")).collect()
    ):
        gram_matrix[i, j] = total
    penalty_matrix = np.diag(
        [_INTERCEPT_PENALTY] + [_RIDGE_PENALTY] * (len(features) - 1)
    )
    return np.linalg.solve(
        gram_matrix[:-1, :-1] + penalty_matrix, gram_matrix[:-1, -1]
    ).tolist()


def _feature_expressions(origin: str) -> list[str]:
    """Return SQL expressions for the intercept, trend (years since ``origin``), seasonality and weekday features.

    The forecast's trend resumes from where the training history ends.
    """
    angle = f"2 * pi() * unix_date(order_day) / {_DAYS_PER_YEAR}D"
    fourier_terms = [
        f"{func}({k} * {angle})"
        for k in range(1, _YEARLY_HARMONICS + 1)
        for func in ("sin", "cos")
    ]
    weekday_indicators = [
        f"double(weekday(order_day) = {weekday})" for weekday in range(7)
    ]
    return [
        "1D",
        f"datediff(order_day, {origin}) / {_DAYS_PER_YEAR}D",
        *fourier_terms,
        *weekday_indicators,
    ]
