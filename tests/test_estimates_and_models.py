"""Test that estimates stay within their error bounds and models outperform simple baselines on held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from starwake.learning.late_shipments import late_shipment_risk
from starwake.learning.order_volume import forecast_order_volume
from starwake.model.star import FACT_ORDERS
from starwake.sources.tables import ParquetFolder
from tests.support import brute_force as brute
from tests.support.rows import (
    assert_same_rows,
    parse_utc,
    frame,
    group_rows,
    collect_dicts,
    collect_sorted_tuples,
)

ALL_DATASETS = pytest.mark.parametrize("folder", ["large", "tangled", "empty"])
LARGE_DATASET = pytest.mark.parametrize("folder", ["large"])


def parametrize_query(name):
    return pytest.mark.parametrize("query", [name])


def assert_quantiles(values: list[float], estimates: dict[float, float]) -> None:
    """Assert that the estimates are sorted and each is an observed value with a rank error of at most 0.5%."""
    values = np.array(values)
    for quantile, estimate in estimates.items():
        matches = np.isclose(values, estimate, rtol=1e-12, atol=1e-9)
        fraction_below = np.mean((values < estimate) & ~matches)
        assert (
            matches.any()
            and fraction_below <= quantile + 0.005
            and fraction_below + matches.mean() >= quantile - 0.005
        )
    assert list(estimates.values()) == sorted(estimates.values())


@ALL_DATASETS
@parametrize_query("approx_distinct_orders_and_customers")
def test_distinct_counts_within_error_bounds(actual, tables):
    countries = {
        row["geography_key"]: row["country"]
        for row in brute.newest(tables["dim_geography"], "geography_key")
    }
    dated_facts = [
        fact for fact in brute.active_facts(tables["fact_orders"]) if fact["order_date"]
    ]
    period_facts = [
        {**fact, "period": fact["order_date"].isoformat()[:length]}
        for fact in dated_facts
        for length in (4, 7)
    ]
    groups = group_rows(
        period_facts,
        lambda fact: (fact["period"], countries.get(fact["geography_key"])),
    )
    assert len(actual) == len(groups)
    for row in actual:
        for estimate_column, key_column in (
            ("approx_orders", "order_id"),
            ("approx_customers", "customer_key"),
        ):
            exact_count = len(
                {fact[key_column] for fact in groups[row["period"], row["country"]]}
                - {None}
            )
            assert abs(row[estimate_column] - exact_count) <= max(0.05 * exact_count, 2)


@ALL_DATASETS
@parametrize_query("approx_order_value_quantiles")
def test_order_value_quantiles_within_error_bounds(actual, tables):
    def get_order_month(lines):
        return min(
            (
                line["order_date"].date().replace(day=1)
                for line in lines
                if line["order_date"]
            ),
            default=None,
        )

    lines_by_order = group_rows(
        brute.active_facts(tables["fact_orders"]), lambda fact: fact["order_id"]
    )
    orders_by_month = group_rows(lines_by_order.values(), get_order_month)
    assert {row["order_month"]: row["orders"] for row in actual} == {
        month: len(orders) for month, orders in orders_by_month.items()
    }
    for row in actual:
        values = [
            brute.compute_revenue(lines)
            for lines in orders_by_month[row["order_month"]]
        ]
        assert_quantiles(values, {0.5: row["p50"], 0.9: row["p90"], 0.99: row["p99"]})


@ALL_DATASETS
@parametrize_query("approx_ingest_lag")
def test_ingest_lag_quantiles_within_error_bounds(actual, tables):
    changes = [
        event
        for event in tables["cdc_events"]
        if not event["is_snapshot"] and event["source_timestamp"]
    ]
    events_by_table_day = group_rows(
        changes, lambda event: (event["source_table"], event["ingested_at"].date())
    )
    assert len(actual) == len(events_by_table_day)
    for row in actual:
        events = events_by_table_day[row["source_table"], row["ingest_day"]]
        lags = [
            (event["ingested_at"] - event["source_timestamp"])
            // timedelta(milliseconds=1)
            for event in events
        ]
        assert (row["events"], row["max_lag_ms"]) == (len(lags), max(lags))
        assert_quantiles(
            lags,
            {0.5: row["p50_lag_ms"], 0.95: row["p95_lag_ms"], 0.99: row["p99_lag_ms"]},
        )


@ALL_DATASETS
@parametrize_query("approx_busiest_keys")
def test_heavy_hitters_within_error_bounds(actual, tables):
    exact_counts = Counter(
        filter(None, map(brute.row_key, brute.parse_json_columns(tables["cdc_events"])))
    )
    estimates = {
        (row["source_table"], row["business_key"]): row["approx_events"]
        for row in actual
    }
    error_bound = 0.0005 * exact_counts.total()
    assert {
        key for key, count in exact_counts.items() if count >= 2 * error_bound
    } <= estimates.keys()
    assert all(
        exact_counts[key] >= error_bound >= abs(estimate - exact_counts[key])
        for key, estimate in estimates.items()
    )


@pytest.mark.parametrize(
    ("folder", "least_orders", "error_ratio"),
    [("large", 3000, 0.85), ("sample", 300, 1.2)],
)
@parametrize_query("order_volume_forecast")
def test_forecast_error_against_prior_year_mean_baseline(
    actual, tables, least_orders, error_ratio
):
    facts = [
        fact for fact in brute.active_facts(tables["fact_orders"]) if fact["order_date"]
    ]
    prior_year_orders = {
        (fact["order_id"], fact["order_date"].date())
        for fact in facts
        if fact["order_date"].year == 2024
    }
    orders, forecast = (
        np.array([row[column] for row in actual])
        for column in ("actual_orders", "forecast_orders")
    )
    assert orders.sum() >= least_orders and (forecast >= 0).all()
    assert (
        abs(orders - forecast).sum()
        <= error_ratio * abs(orders - len(prior_year_orders) / 366).sum()
    )


def test_forecast_is_robust_to_single_day_spike(spark):
    days_ago = "IF(id < 7300, 1 + id DIV 10, 330)"
    order_date = f"timestamp_seconds({parse_utc('2025-01-01').timestamp():.0f} - {days_ago} * 86400) AS order_date"
    facts_df = spark.range(50_000).selectExpr("id AS order_id", order_date)
    forecast = collect_dicts(
        forecast_order_volume(facts_df, date(2025, 1, 1), date(2025, 3, 1))
    )
    assert all(9 < row["forecast_orders"] < 13 for row in forecast)


def run_forecast(spark, days_ago: list[int]) -> np.ndarray:
    orders = [
        (order_id, parse_utc("2025-01-01") - timedelta(days=days))
        for order_id, days in enumerate(days_ago)
    ]
    facts_df = frame(spark, "order_id bigint, order_date timestamp", orders)
    return np.array(
        [
            row[2]
            for row in collect_sorted_tuples(
                forecast_order_volume(facts_df, date(2025, 1, 1), date(2025, 6, 30))
            )
        ]
    )


def test_forecast_is_robust_to_outlier_order_date(spark):
    history = [days for days in range(1, 501) for _ in range(18 + days % 5)]
    baseline = run_forecast(spark, history)
    assert baseline == pytest.approx(20, rel=0.05)
    for outlier_days_ago in (505, 520, 600, 1400, 700_000):
        assert run_forecast(spark, [*history, outlier_days_ago]) == pytest.approx(
            baseline, rel=0.05
        )


def test_forecast_handles_short_stale_and_seasonal_histories(spark):
    assert run_forecast(spark, [1, 2, 3] * 10) == pytest.approx(10, rel=0.01)
    assert run_forecast(spark, list(range(2000, 2400)) * 10).mean() > 3
    tuesday_peak_forecast = run_forecast(
        spark, list(range(1, 200)) * 10 + list(range(1, 200, 7)) * 20
    )
    assert tuesday_peak_forecast[6::7].mean() > 2 * tuesday_peak_forecast[::7].mean()


@LARGE_DATASET
@parametrize_query("late_shipment_risk")
def test_late_shipment_risk_meets_auc_threshold(actual):
    late_risks, on_time_risks = (
        np.array([row["risk"] for row in actual if row["is_late"] is label])
        for label in (True, False)
    )
    assert len(late_risks) + len(on_time_risks) >= 300 and all(
        0 <= row["risk"] <= 1 for row in actual
    )
    assert (np.sign(late_risks[:, None] - on_time_risks).mean() + 1) / 2 >= 0.85


@pytest.mark.parametrize("folder", ["sample", "large"])
@parametrize_query("customer_segments")
def test_segments_have_low_within_cluster_variance(actual):
    features = np.log1p(
        [
            [max(row[m], 0) for m in ("recency_days", "distinct_orders", "net_revenue")]
            for row in actual
        ]
    )
    features, segments = (features - features.mean(0)) / features.std(0), np.array(
        [row["segment"] for row in actual]
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (features**2).sum()


@pytest.mark.parametrize("folder", ["sample"])
@parametrize_query("order_volume_forecast")
def test_forecast_has_no_future_data_leakage(spark, folders, folder, actual):
    facts_df = ParquetFolder(spark, folders[folder]).active(FACT_ORDERS)
    history_df = facts_df.filter(facts_df.order_date < parse_utc("2025-01-01"))
    expected_df = forecast_order_volume(history_df, date(2025, 1, 1), date(2025, 6, 30))
    assert_same_rows(
        actual, collect_dicts(expected_df), ["order_day", "forecast_orders"]
    )


@pytest.mark.parametrize("folder", ["sample"])
@parametrize_query("late_shipment_risk")
def test_late_shipment_risk_has_no_target_leakage(spark, folders, folder, actual):
    warehouse = ParquetFolder(spark, folders[folder])
    masked_df = warehouse.active(FACT_ORDERS).selectExpr(
        "* EXCEPT (shipped_date, shipped_date_key, updated_at, insert_seq)",
        """IF(first(order_date) OVER (PARTITION BY order_id ORDER BY product_key) < TIMESTAMP'2025-01-01T00:00:00Z',
              shipped_date, NULL) AS shipped_date""",
    )
    assert_same_rows(
        actual,
        collect_dicts(
            late_shipment_risk(masked_df, warehouse, parse_utc("2025-01-01"))
        ),
        ["order_id", "risk"],
    )
