"""Tests for query plan scalability: skew handling, predicate pushdown and column pruning."""

import re

import pytest
from pyspark.sql import functions as F
from starwake.model.entities import PRODUCTS
from starwake.model.staging import CDC_EVENTS, CHANGE_MESSAGES
from starwake.model.star import FACT_ORDERS
from starwake.operators.joins import lookup_join
from starwake.operators.sequences import (
    with_window_columns,
    preceding_aggregate,
    lag_column,
)
from starwake.plans.backlog import get_pending_events
from starwake.plans.checks import validate_incremental_load
from starwake.plans.messages import deduplicate_messages
from starwake.plans.reports import Filters, sales_kpis
from starwake.plans.state import get_current_rows, latest_events
from starwake.sources.scratch import materialize
from starwake.sources.tables import ParquetFolder

NUM_ROWS = 60_000


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled to simulate large-table plans."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return isolated_session


@pytest.fixture
def skewed(session):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return session.range(NUM_ROWS, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 1001) AS key", "id AS position"
    )


@pytest.fixture
def sample(session, folders):
    return ParquetFolder(session, folders["sample"])


@pytest.mark.parametrize("gap", [1, 20_000, 10**12])
def test_window_operations_distribute_hot_key_across_partitions(skewed, gap):
    sparse_df = skewed.withColumn("position", F.col("position") * gap)
    for column in (lag_column("position"), preceding_aggregate("sum", "1L")):
        result_df = with_window_columns(
            sparse_df,
            ["key"],
            "position",
            materialize,
            rows_per_block=128,
            value=column,
        )
        partition_stats = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("value").alias("rows"), F.max("value"))
            .collect()
        )
        assert max(stats.rows for stats in partition_stats) < NUM_ROWS / 4
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning.*\n(?!.*Aggregate)",
                    get_physical_plan(result_df),
                )
            )
            == 1
        )


def test_lookup_join_splits_skewed_partition_after_aggregation(session, skewed):
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    lookup_df = skewed.groupBy("key").agg(F.min("position").alias("first"))
    result_df = (
        lookup_join(skewed, lookup_df, "key")
        .groupBy("key")
        .agg(F.max(F.col("position") - F.col("first")))
    )
    assert len(result_df.collect()) == 1001
    assert "skew=true" in get_physical_plan(result_df)


def test_deduplication_reduces_rows_before_shuffle(sample):
    for df in (
        sample.newest(FACT_ORDERS),
        get_current_rows(sample.read(CDC_EVENTS), PRODUCTS),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
            get_physical_plan(df),
        )
    dedup_plan = get_physical_plan(deduplicate_messages(sample.read(CHANGE_MESSAGES)))
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_count", dedup_plan)


def test_scans_use_predicate_pushdown_and_column_pruning(sample):
    events_df = sample.read(CDC_EVENTS)
    assert "GreaterThan(event_id,42)" in get_physical_plan(
        get_pending_events(events_df, 42)
    )
    assert "EqualTo(source_table,Products)" in get_physical_plan(
        get_current_rows(events_df, PRODUCTS)
    )
    assert "kafka_topic" not in get_physical_plan(get_current_rows(events_df, PRODUCTS))
    assert "ship_name" not in get_physical_plan(sales_kpis(sample.active(FACT_ORDERS)))


def test_filter_on_typed_fields_does_not_reparse_json(sample):
    products_df = get_current_rows(sample.read(CDC_EVENTS), PRODUCTS)
    filtered_df = products_df.filter("product_id > 3 AND product_id < 9")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        products_df
    ).count("from_json")


def test_latest_events_use_numeric_leading_sort_key(session, folders):
    plan = get_physical_plan(
        latest_events(ParquetFolder(session, folders["tangled"]).read(CDC_EVENTS))
    )
    assert re.findall(r"Sort \[(\w+)#", plan) == ["id_number", "id_number"]
