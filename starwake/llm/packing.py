"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and a remainder. The chunks are
hash-partitioned into groups of bounded size, and Spark sorts each group by descending length. A task streams through
the chunks and assigns each to the best-fitting open window, so it tracks only window ids and buffers no tokens.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.support.tokenizing import ID_TYPE
from starwake.llm.support.workers import ship_package

_ID_BYTES = ID_TYPE.itemsize


def pack(
    encoded: DataFrame, window: int = 2048, documents_per_group: int = 2048
) -> DataFrame:
    """Pack the output of ``encode_documents`` into sequences of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``token_ids``, ``sequence_id`` and ``offset`` (contiguous from 0 in the sequence). Larger groups reduce padding
    slightly but also reduce parallelism, so use smaller ones for book-length documents. The result does not depend on
    how the input is partitioned.

    Every row is a separate document, even with a null or duplicate id. Chunks of equal length are placed in id order.
    Rows without tokens and empty inputs produce no chunks. Extra columns are ignored.
    """
    if window < 1 or documents_per_group < 1:
        raise ValueError("window and documents_per_group must be positive")
    ship_package(encoded.sparkSession)
    num_groups = max(math.ceil(encoded.count() / documents_per_group), 1)
    with_counts = encoded.selectExpr(
        "doc_id",
        "token_ids",
        f"coalesce(length(token_ids), 0) DIV {_ID_BYTES} AS doc_tokens",
    )
    chunk_starts = F.expr(
        f"explode(if(doc_tokens > 0, sequence(0, doc_tokens - 1, {window}), NULL))"
    )
    chunks = with_counts.withColumn("start", chunk_starts).selectExpr(
        "doc_id",
        "start",
        f"least(doc_tokens - start, {window}) AS length",
        "doc_tokens",
        f"substring(token_ids, start * {_ID_BYTES} + 1, {window * _ID_BYTES}) AS token_ids",
    )
    grouped = chunks.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start", "token_ids"), F.lit(num_groups))
    )
    sorted_chunks = grouped.repartition("group").sortWithinPartitions(
        "group", F.desc("length"), *chunks.columns
    )
    schema = chunks.selectExpr(
        "*", "0L AS sequence_id", "0L AS offset"
    ).schema.toNullable()
    return sorted_chunks.mapInArrow(
        partial(_place, window=window, groups=num_groups), schema
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from ``pack`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``doc_ids``, their ``offsets`` and ``token_ids``. ``token_ids`` is padded to
    ``window`` unless ``n_tokens`` is a power of two, which a trainer can batch without padding.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        ),
    )
    tokens = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_bytes = F.expr(
        f"CAST(if(bit_count(n_tokens) = 1, n_tokens, {window}) * {_ID_BYTES} AS int)"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(tokens, padded_bytes, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))).alias(
            "token_ids"
        ),
    )


class WindowCapacityIndex:
    """Index of open windows by remaining capacity, backed by a segment tree of window counts per capacity range."""

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting window, or a new one if none fits. Return the window id and offset."""
        capacity = self._tightest(length)
        if capacity is None:
            window_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            window_id = self._with_room[capacity].pop()
            self._count(capacity, -1)
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._count(capacity - length, 1)
        return window_id, self._window - capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node //= 2

    def _tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity of at least ``length``, or None if no open window fits.

        Walks up the tree to the first non-empty range at or above ``length``, then down to its minimum capacity.
        """
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves


def _place(
    batches: Iterator[pa.RecordBatch], window: int, groups: int
) -> Iterator[pa.RecordBatch]:
    current_group = None
    capacity_index = WindowCapacityIndex(window)
    for batch in batches:
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                capacity_index = WindowCapacityIndex(window)
            window_id, offset = capacity_index.place(length)
            sequence_ids.append(window_id * groups + group)
            offsets.append(offset)
        output_batch = batch.drop_columns("group").append_column(
            "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield output_batch.append_column("offset", pa.array(offsets, pa.int64()))
