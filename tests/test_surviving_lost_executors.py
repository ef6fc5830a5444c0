"""Tests that jobs return the same rows after shuffle output is lost, simulating executor loss."""

import pytest

from starwake.queries.catalog import QUERIES
from tests.support.failures import losing_shuffle_output
from tests.support.rows import assert_same_rows, collect_dicts


@pytest.mark.parametrize("folder", ["tangled"])
@pytest.mark.parametrize(
    "query", ["stream_ingest_to_staging", "incremental_warehouse_load"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, folders, actual, query, folder
):
    with losing_shuffle_output(spark):
        recovered_df = QUERIES[query](spark, folders[folder])
    assert_same_rows(collect_dicts(recovered_df), actual)
