"""Utilities for Python workers: package distribution, size-bounded batching and shared file system access."""

import io
import re
import threading
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from starwake.sources.files import Folder
from starwake.sources.scratch import new_scratch_path

_PACKAGE = Path(__file__).parents[2]
_ARCHIVE = "starwake-workers.zip"

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the application's Python workers, even if executors do not have it installed."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.create(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE}")
        _shipped_app_ids.add(sc.applicationId)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and path. Locally mounted files are memory-mapped."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their ``n + 1`` offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array without copying. The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive item slices spanning at most ``max_size`` each. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Split texts into chunks of about ``chunk_bytes``, so that task memory does not grow with Spark's batch size."""
    return (
        texts[chunk_slice]
        for chunk_slice in bounded_slices(flat_bytes(texts)[1], chunk_bytes)
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )
