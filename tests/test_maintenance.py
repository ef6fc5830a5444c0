"""Tests for compaction, monthly serving data, health checks, repairs and rebuilds."""

from starwake.jobs.compaction import compact_log
from starwake.model.staging import CDC_EVENTS
from starwake.plans.health import check_platform_health
from starwake.plans.reports import Filters
from starwake.sources.tables import DataFrameSnapshot
from tests.support.builders import make_event, fact, stored
from tests.support.rows import parse_utc, frame, collect_sorted_tuples


def test_health_check_fails_on_null_offset_and_unknown_run_status(spark):
    events_df = frame(
        spark,
        CDC_EVENTS,
        [make_event(1, "Orders", "t"), make_event(2, "Orders", "t", kafka_offset=None)],
    )
    runs_df = frame(spark, "status string", zip(["SUCCESS", "success", None]))
    failed_df = check_platform_health(
        events_df, runs_df, 2, DataFrameSnapshot(spark, {})
    ).filter("component = 'staging' AND NOT passed")
    assert collect_sorted_tuples(failed_df, "check_name", "observed") == [
        ("null_position", 1),
        ("unknown_run_status", 2),
    ]
