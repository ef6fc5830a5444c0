"""Tests that SQL-expressible queries match their reference SQL on sample data and synthetic edge cases."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from starwake.llm import definitions, queries
from tests.llm.corpus import make_embeddings_df
from tests.support.rows import to_arrow_table, assert_same_rows, collect_dicts

QUERY_SQL_CASES = {
    "pages": (queries.warc_round_trip, definitions.WARC_ROUND_TRIP_SQL),
    "embeddings": (queries.embedding_components, definitions.EMBEDDING_COMPONENTS_SQL),
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables_path(request, spark, folders, tmp_path_factory) -> str:
    if request.param == "sample":
        return folders["sample"]
    path = tmp_path_factory.mktemp("odd")
    pages = [
        (page_id, None, html)
        for page_id, html in enumerate([None, "", "é" * 500, "x" * 999] * 3)
    ]
    pq.write_table(
        to_arrow_table("page_id bigint, url string, html string", pages),
        path / "pages.parquet",
    )
    random_vectors = list(np.random.default_rng(0).standard_normal((150, 4)))
    invalid_vectors = [
        None,
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [float("nan")] * 4,
        [float("inf")] * 4,
    ]
    embeddings_df = make_embeddings_df(
        spark, enumerate(random_vectors + random_vectors[:9] + invalid_vectors * 2)
    )
    pq.write_table(embeddings_df.toArrow(), path / "embeddings.parquet")
    return str(path)


@pytest.mark.parametrize("table", QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, tables_path, table):
    query_fn, sql = QUERY_SQL_CASES[table]
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{tables_path}/{table}.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    result_df = query_fn(spark, tables_path)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_dicts(result_df), expected.to_pylist())
