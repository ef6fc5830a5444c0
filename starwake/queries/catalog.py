"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwake.queries import (
    analysis,
    dashboard,
    exchange,
    ingest,
    live,
    loading,
    log_audit,
    pending,
    source_state,
    warehouse_audit,
)

_MODULES = (
    ingest,
    log_audit,
    source_state,
    pending,
    loading,
    warehouse_audit,
    exchange,
    dashboard,
    analysis,
    live,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
