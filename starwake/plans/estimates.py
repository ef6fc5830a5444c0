"""Approximate metrics from mergeable sketches. Every row is scanned, but only fixed-size summaries are shuffled."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions import measures
from starwake.functions.calendar import month_label, utc_day, utc_month
from starwake.model.staging import ROW_KEY
from starwake.operators.frames import parse_expressions
from starwake.operators.joins import lookup_join
from starwake.plans.events import get_keyed_events
from starwake.plans.reports import get_country_lookup
from starwake.sources.scratch import materialize
from starwake.sources.tables import TableSnapshot

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 %.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Frequent-item sketches are merged in this many groups rather than in one task.
_SKETCH_GROUPS = 256


def build_monthly_sketches(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Compute the exact line count and HLL sketches of distinct orders and customers per month and ship country."""
    facts_with_country = lookup_join(
        facts.filter("order_date IS NOT NULL"),
        get_country_lookup(warehouse),
        "geography_key",
    )
    return facts_with_country.groupBy(
        utc_month("order_date").alias("order_month"), "country"
    ).agg(
        measures.line_count(),
        F.hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
        F.hll_sketch_agg("customer_key", _REGISTER_BITS).alias("customers"),
    )


def estimate_distinct_orders_and_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly distinct counts per country, using only the output of ``build_monthly_sketches``."""
    month_and_year = F.array(
        month_label("order_month"), F.date_format("order_month", "yyyy")
    )
    periods = sketches.withColumn("period", F.explode(month_and_year))
    return periods.groupBy("period", "country").agg(
        *parse_expressions(
            "sum(line_count) AS line_count",
            "hll_sketch_estimate(hll_union_agg(orders)) AS approx_orders",
            "hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers",
        )
    )


def _quantile_columns(
    value_column: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one column per quantile. All columns share one sketch, so the estimates are monotonic."""
    sketch = f"percentile_approx({value_column}, array({', '.join(map(str, quantiles.values()))}), {_RANK_ACCURACY})"
    return parse_expressions(
        *(f"{sketch}[{index}] AS {name}" for index, name in enumerate(quantiles))
    )


def estimate_order_value_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order value per month, assigning each order to the month of its earliest date."""
    orders = facts.groupBy("order_id").agg(
        measures.net_revenue(), F.min("order_date").alias("order_date")
    )
    return orders.groupBy(utc_month("order_date").alias("order_month")).agg(
        F.expr("count(*) AS orders"),
        *_quantile_columns("net_revenue", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )


def estimate_ingest_lag(log: DataFrame) -> DataFrame:
    """Estimate source-to-log latency in milliseconds, per table and ingest day."""
    changes = log.filter("NOT is_snapshot AND source_timestamp IS NOT NULL")
    lags = changes.selectExpr(
        "*", "unix_micros(ingested_at) - unix_micros(source_timestamp) AS micros"
    )
    lags = lags.selectExpr("*", "(micros - pmod(micros, 1000)) DIV 1000 AS lag_ms")
    return lags.groupBy("source_table", utc_day("ingested_at").alias("ingest_day")).agg(
        *parse_expressions("count(*) AS events", "max(lag_ms) AS max_lag_ms"),
        *_quantile_columns(
            "lag_ms", {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
        ),
    )


def find_hot_keys(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every key with at least ``min_share`` of the keyed events, and none below half that threshold.

    The count error is under ``min_share / 4`` of the total: each sketch's error is at most its row count divided by
    the number of reported items, plus a much smaller term for tracked items, and errors are additive across groups.
    """
    top_k = int(8 / min_share)
    keys = get_keyed_events(log).selectExpr(
        f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch_group",
        "concat(source_table, '/', business_key) AS item",
    )
    top_k_sql = f"approx_top_k(item, {top_k}, {4 * top_k}) AS frequent"
    sketches = materialize(
        keys.groupBy("sketch_group").agg(
            *parse_expressions("count(*) AS events", top_k_sql)
        )
    )
    counts = (
        sketches.selectExpr("inline(frequent)")
        .groupBy("item")
        .agg(F.sum("count").alias("approx_events"))
    )
    hot_keys = counts.filter(
        F.col("approx_events")
        >= sketches.selectExpr(f"sum(events) * {0.75 * min_share}D").scalar()
    )
    row_key = (
        f"split(item, '/', 2)[{index}] AS {name}" for index, name in enumerate(ROW_KEY)
    )
    return hot_keys.selectExpr(*row_key, "approx_events")
