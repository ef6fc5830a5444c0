"""Tests comparing each SQL-expressible query with its DuckDB reference definition."""

import pytest

from starwake.queries.definitions import load_sql_definitions
from tests.support.rows import assert_same_rows, run_sql

COMPLETE = load_sql_definitions()
PARTIAL = load_sql_definitions(partial=True)

pytestmark = pytest.mark.parametrize("folder", ["sample", "tangled", "empty"])


@pytest.mark.parametrize("query", COMPLETE)
def test_query_matches_sql_definition(result_of, folders, query, folder):
    actual = result_of(query, folder)
    expected = run_sql(folders[folder], COMPLETE[query])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    assert actual.num_rows or folder == "empty"


@pytest.mark.parametrize("query", PARTIAL)
def test_column_subset_matches_partial_sql_definition(
    result_of, folders, query, folder
):
    actual = result_of(query, folder)
    expected = run_sql(folders[folder], PARTIAL[query])
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), expected.column_names)
    assert actual.num_rows or folder == "empty"
