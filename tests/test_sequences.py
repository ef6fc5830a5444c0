"""Tests that window and numbering operators match Python reference results regardless of block boundaries."""

import random

import pytest

from starwake.operators.numbering import find_nth_smallest, with_prefix_sum
from starwake.operators.positions import number_by_position, find_unseen_positions
from starwake.operators.sequences import (
    with_window_columns,
    preceding_aggregate,
    lead_column,
    lag_column,
)
from starwake.sources.scratch import materialize
from tests.support.rows import frame, collect_sorted_tuples

ALL_BLOCK_SIZES = pytest.mark.parametrize("rows_per_block", [1, 16, 100_000])


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return sorted rows with one hot key, some null values, and non-contiguous positive and negative positions."""
    rng = random.Random(3)
    positions = [*rng.sample(range(-200, 400), 250), 2**62, -(2**62)]
    return sorted(
        (rng.choice("hhhhabc"), position, rng.choice([None, *range(9)]))
        for position in positions
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return frame(spark, "key string, position bigint, value bigint", rows).repartition(
        3
    )


def get_preceding_and_following(rows, key, position) -> tuple[list, list]:
    group = [(pos, value) for row_key, pos, value in rows if row_key == key]
    return [value for pos, value in group if pos < position], [
        value for pos, value in group if pos > position
    ]


@ALL_BLOCK_SIZES
def test_lag_and_lead(rows, table, rows_per_block):
    result_df = with_window_columns(
        table,
        ["key"],
        "position",
        materialize,
        rows_per_block,
        a=lag_column("value"),
        b=lead_column("value"),
    )
    windows = (get_preceding_and_following(rows, *row[:2]) for row in rows)
    expected = [
        ([None, *preceding][-1], [*following, None][0])
        for preceding, following in windows
    ]
    assert collect_sorted_tuples(result_df) == [
        row + lag_lead for row, lag_lead in zip(rows, expected, strict=True)
    ]


@ALL_BLOCK_SIZES
@pytest.mark.parametrize("aggregate", ["sum", "max"])
def test_preceding_aggregate(rows, table, aggregate, rows_per_block):
    expected = []
    for row in rows:
        preceding, following = get_preceding_and_following(rows, *row[:2])
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                *row,
                sum(non_null) if aggregate == "sum" else max(non_null, default=None),
                bool(following) or None,
            )
        )
    columns = {
        "earlier": preceding_aggregate(aggregate, "value"),
        "followed": lead_column("true"),
    }
    assert (
        collect_sorted_tuples(
            with_window_columns(
                table, ["key"], "position", materialize, rows_per_block, **columns
            )
        )
        == expected
    )


def test_prefix_sum_continues_across_range_partitions(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = frame(session, "key string, position bigint, value bigint", reversed(rows))
    numbered_df, total = with_prefix_sum(
        df, ["key", "position"], "1", "number", materialize
    )
    assert len(numbered_df.inputFiles()) == 8
    assert (collect_sorted_tuples(numbered_df), total) == (
        [(*row, number) for number, row in enumerate(rows)],
        len(rows),
    )


def test_find_nth_smallest(rows, table):
    ordered = sorted(position for _, position, _ in rows)
    for n in (1, 16, 17, 200, 1000):
        assert (
            find_nth_smallest(table, "position", n, ordered[0], ordered[-1])
            == ordered[:n][-1]
        )
    assert (
        find_nth_smallest(table, "position", 3, 100, 300)
        == [position for position in ordered if position >= 100][2]
    )
    assert find_nth_smallest(table.limit(0), "position", 99, 1, 50) == 50


def test_unseen_positions_are_numbered_without_gaps(spark):
    rng = random.Random(5)
    ddl = "kafka_topic string, kafka_partition int, kafka_offset bigint"
    offsets = [*range(-70, 200), 2**40, 2**63 - 1]
    positions = [
        (topic, partition, offset)
        for topic in "aBü"
        for partition in (0, 10)
        for offset in offsets
    ]
    incoming = rng.sample(positions, 1400)
    seen = rng.choices(positions, k=300)
    messages_df = frame(spark, ddl, incoming)
    unseen_df = find_unseen_positions(messages_df, frame(spark, ddl, seen))
    numbered_df, last_number = number_by_position(
        messages_df, unseen_df, "n", materialize
    )
    assert last_number == len({*incoming} - {*seen})
    assert collect_sorted_tuples(numbered_df) == [
        (*position, n)
        for n, position in enumerate(sorted({*incoming} - {*seen}), start=1)
    ]
