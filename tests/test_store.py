"""Tests for publishing tables together and the associated control records."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from starwake.model.staging import OFFSET_SPANS
from starwake.model.table import Table
from starwake.sources.offsets import OffsetSpans
from starwake.sources.scratch import materialize, scratch_tables, get_checkpoint_root
from tests.support.rows import frame, collect_sorted_tuples

LEFT, RIGHT = (
    Table(name, "id bigint", key=("id",)) for name in ("left_rows", "right_rows")
)
POSITIONS_SCHEMA = "kafka_topic string, kafka_partition int, kafka_offset bigint"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize_scratch:
        file = Path(urlparse(materialize_scratch(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def build_offset_spans(
    spark, batch_offsets: list[tuple], stored_spans: list[tuple]
) -> OffsetSpans:
    return OffsetSpans.of_batch(
        frame(spark, POSITIONS_SCHEMA, batch_offsets),
        frame(spark, OFFSET_SPANS, stored_spans),
        materialize,
    )


def test_only_overlapping_offsets_are_looked_up(spark):
    stored_spans = [("a", 0, 0, 99), ("a", 1, 0, 99)]
    assert (
        build_offset_spans(
            spark, [("a", 0, 100), ("a", 0, 150), ("b", 0, 9)], stored_spans
        ).bounds
        == "false"
    )
    redelivered = build_offset_spans(
        spark, [("a", 0, 100), ("a", 0, 150), ("a", 1, 90), ("a", 1, 120)], stored_spans
    )
    log_df = frame(
        spark,
        POSITIONS_SCHEMA,
        [("a", partition, offset) for partition in (0, 1) for offset in (89, 90, 99)],
    )
    for overlap_df in (log_df.filter(redelivered.bounds), redelivered.shared(log_df)):
        assert collect_sorted_tuples(overlap_df) == [("a", 1, 90), ("a", 1, 99)]
    assert collect_sorted_tuples(redelivered.spans, *OFFSET_SPANS.columns) == [
        ("a", 0, 0, 150),
        ("a", 1, 0, 120),
    ]


def test_spans_stay_exact_and_filter_stays_short_with_many_partitions(spark):
    partitions = range(12_000)
    spans = build_offset_spans(
        spark,
        [("a", n, n % 500) for n in partitions],
        [("a", n, 0, 400) for n in partitions],
    )
    log_df = frame(spark, POSITIONS_SCHEMA, [("a", n, 7) for n in partitions])
    assert collect_sorted_tuples(spans.shared(log_df), "kafka_partition") == list(
        zip(partitions[7::500])
    )
    assert len(spans.bounds) < 2000
