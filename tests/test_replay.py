"""Tests for replaying a stored table as micro-batches, with each row emitted exactly once."""

import pytest

from starwake.model.table import Table
from starwake.sources.replay import compute_batch_size, replay_as_stream
from starwake.sources.tables import ParquetFolder
from starwake.streaming.batches import for_each_batch
from tests.support.rows import deliver

NUMBERS = Table("numbers", "id bigint")
IDS = [*range(30, 0, -1), *[7] * 30]


def collect_replay_batches(spark, path, files: int, order_by=()) -> list[list[int]]:
    for file_index in range(files):
        deliver(path / "numbers.parquet", NUMBERS, zip(IDS[file_index::files]))
    stream_df = replay_as_stream(
        ParquetFolder(spark, path), NUMBERS, str(path / "copy"), 3, order_by
    )
    batches = []

    def collect_batch(batch_df):
        batches.append(sorted(row.id for row in batch_df.collect()))

    for_each_batch(stream_df, collect_batch, str(path / "progress")).awaitTermination()
    return batches


def test_ordered_replay_sorts_rows_and_splits_duplicates_across_batches(
    spark, tmp_path
):
    first, second, third = collect_replay_batches(
        spark, tmp_path, files=6, order_by=["id"]
    )
    assert first + second + third == sorted(IDS)
    assert 7 in first and 7 in second


@pytest.mark.parametrize(("files", "is_copied"), [(1, True), (6, False)])
def test_unordered_replay_skips_copy_when_table_has_enough_files(
    spark, tmp_path, files, is_copied
):
    first, second, third = collect_replay_batches(spark, tmp_path, files)
    assert sorted(first + second + third) == sorted(IDS)
    assert (tmp_path / "copy").exists() == is_copied


def test_batch_size_targets_minimum_batch_count():
    assert [compute_batch_size(total, 3) for total in (0, 2, 3, 4, 5, 7, 3000)] == [
        1,
        1,
        1,
        1,
        2,
        3,
        1000,
    ]
