"""Shared fixtures: a Spark session, four test datasets, and cached results of the catalog queries."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from starwake.queries.catalog import QUERIES
from starwake.session import build_session
from tests.support.rows import read_dataset, write_dataset
from tests.support.tangled import generate_edge_case_tables

MAX_CONCURRENT_QUERIES = 4


def _get_query_and_folder(test) -> tuple[str, str] | None:
    parameters = test.callspec.params if hasattr(test, "callspec") else {}
    return (
        (parameters["query"], parameters["folder"])
        if {"query", "folder"} <= parameters.keys()
        else None
    )


def pytest_collection_modifyitems(items):
    """Run catalog query tests last so that their results can be precomputed in the background."""
    items.sort(key=lambda test: _get_query_and_folder(test) is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Generated code overflows the JVM's default code cache and runs too briefly to benefit from JIT optimization.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "8",
        # One test simulates shuffle output loss far more often than it would occur on a cluster.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use an unusual UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "tangled": write_dataset(
            tmp_path_factory.mktemp("tangled"), generate_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def tables_of(folders):
    """Return a cached function that reads a dataset's tables as lists of rows."""
    return cache(lambda folder: read_dataset(folders[folder]))


@pytest.fixture(scope="session", autouse=True)
def result_of(request, spark, folders):
    """Yield a function that returns a query's result on a dataset as an Arrow table.

    Queries named by the selected tests' ``query`` and ``folder`` parameters are precomputed concurrently, because
    a single query on small tables uses only one core. Other tests must therefore not change the shared
    session's configuration or patch the library's modules.
    """
    pool = ThreadPoolExecutor(max_workers=MAX_CONCURRENT_QUERIES)

    @cache
    def submit_query(query: str, folder: str):
        return pool.submit(lambda: QUERIES[query](spark, folders[folder]).toArrow())

    for query_and_folder in filter(
        None, map(_get_query_and_folder, request.session.items)
    ):
        submit_query(*query_and_folder)
    yield lambda query, folder: submit_query(query, folder).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def actual(result_of, query, folder) -> list[dict]:
    rows = result_of(query, folder).to_pylist()
    assert rows or folder == "empty"
    return rows


@pytest.fixture
def tables(tables_of, folder) -> dict[str, list[dict]]:
    return tables_of(folder)
