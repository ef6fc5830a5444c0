"""Helpers for running independent Spark jobs concurrently, so small jobs do not leave the cluster idle."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently. Once all finish, return their results in order or raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a wrapper that calls ``func`` on first use and caches the result. Concurrent callers wait for it."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper
