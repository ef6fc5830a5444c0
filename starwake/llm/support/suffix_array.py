"""Distributed suffix array construction and repeat detection over sequences of 64-bit symbols.

The input has one row per sequence, with a unique numeric ``sequence`` id and a non-empty ``symbols`` array. A suffix
runs from an ``offset`` to the end of its sequence, and an "earlier" suffix is one with a lower ``(sequence, offset)``.
Rows are pre-aggregated or reduced before being grouped by symbol or prefix, so hot keys do not cause task skew.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.support.ordering import with_row_index, with_monotonic_id
from starwake.llm.support.workers import ship_package
from starwake.operators.frames import union_all
from starwake.sources.scratch import Materializer

# Number of leading symbols compared directly before prefix doubling starts. Does not affect results.
INITIAL_PREFIX_LENGTH = 16


class _Suffix(NamedTuple):
    """The suffix array entry at index ``slot``. ``lcp`` is its longest common prefix length with the previous entry."""

    sequence: int
    offset: int
    slot: int
    lcp: int
    symbol: int


_SWEEP_SCHEMA = (
    ", ".join(f"{name} long" for name in _Suffix._fields) + ", settled boolean"
)


def longest_earlier_matches(
    sequences: DataFrame, keep: Materializer, head: int = INITIAL_PREFIX_LENGTH
) -> DataFrame:
    """Return each suffix's ``sequence``, ``offset`` and ``length`` of its longest prefix match with an earlier suffix.

    Positions holding the first occurrence of a symbol are omitted.
    """
    ship_package(sequences.sparkSession)
    suffixes = with_lcp(build_suffix_array(sequences, keep, head), sequences, head)
    sorted_df = suffixes.repartitionByRange("slot").sortWithinPartitions("slot")
    local_df = keep(
        sorted_df.mapInArrow(
            partial(_merge_lcp_intervals, complete=False), _SWEEP_SCHEMA
        )
    )
    # An LCP interval never spans two leading symbols, and each partition leaves only one unresolved suffix per
    # interval that crosses its boundaries.
    boundary_df = (
        local_df.filter("NOT settled")
        .repartition("symbol")
        .sortWithinPartitions("slot")
    )
    merged_df = boundary_df.mapInArrow(
        partial(_merge_lcp_intervals, complete=True), _SWEEP_SCHEMA
    )
    return (
        local_df.union(merged_df)
        .filter("settled")
        .selectExpr("sequence", "int(offset) AS offset", "int(lcp) AS length")
    )


def build_suffix_array(
    sequences: DataFrame, keep: Materializer, head: int = INITIAL_PREFIX_LENGTH
) -> DataFrame:
    """Sort all suffixes by prefix doubling and assign each a zero-based ``slot``. Ties go to the earlier suffix.

    A suffix's sort ``key`` starts with its first ``head`` symbols. Each pass ranks the distinct prefixes of ``step``
    symbols, appends the rank of the next ``step`` symbols to the key, and pairs the two ranks to represent a prefix
    twice as long. A sequence is done once its keys cover its full length, so later passes only process long sequences.
    """
    max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 0
    suffixes = sequences.selectExpr(
        "sequence", "symbols", "posexplode(symbols) AS (offset, symbol)"
    ).selectExpr(
        "sequence",
        "offset",
        "size(symbols) AS size",
        "get(symbols, offset - 1) AS previous_symbol",
        f"slice(symbols, offset + 1, {head}) AS key",
        "key AS prefix",
    )
    completed_dfs, step = [], head
    while step < max_length:
        completed_dfs.append(suffixes.filter(F.col("size") <= step))
        suffixes = keep(_double_prefixes(suffixes.filter(F.col("size") > step), step))
        step *= 2
    return with_row_index(
        union_all([*completed_dfs, suffixes]).drop("prefix"),
        ["key", "sequence", "offset"],
        "slot",
        keep,
    )


def _double_prefixes(suffixes: DataFrame, step: int) -> DataFrame:
    """Extend ``key`` and ``prefix`` from covering ``step`` symbols to covering ``2 * step``."""
    ranks = with_monotonic_id(suffixes.select("prefix").distinct(), ["prefix"], "rank")
    next_rank = F.lead("rank", step).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    ranked_df = suffixes.join(ranks, "prefix").withColumn(
        "next", F.array_compact(F.array(next_rank))
    )
    updated_columns = {
        "key": F.concat("key", "next"),
        "prefix": F.array_prepend("next", F.col("rank")),
    }
    return ranked_df.withColumns(updated_columns).select(*suffixes.columns)


def with_lcp(
    suffixes: DataFrame, sequences: DataFrame, head: int = INITIAL_PREFIX_LENGTH
) -> DataFrame:
    """Add ``lcp``, the length of the longest common prefix of each suffix and its predecessor in the suffix array.

    If both are preceded by the same symbol, the LCP is one less than at the previous offset. Otherwise the sort keys
    locate the block with the first mismatch, and only that block is compared. Total work is O(n log n) even for
    repetitive input (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    predecessors = suffixes.selectExpr(
        "slot + 1 AS slot", "struct(* EXCEPT (slot)) AS other"
    )
    adjacent_pairs = suffixes.join(predecessors, "slot", "left").selectExpr(
        "sequence",
        "offset",
        "slot",
        "key[0] AS symbol",
        "other.sequence AS other_sequence",
        "other.offset AS other_offset",
        "coalesce(previous_symbol = other.previous_symbol, false) AS inherited",
        f"coalesce({_common_prefix_length('key', 'other.key')}, 0) AS entries",
        "least(size - offset, other.size - other.offset) AS at_most",
        f"least(if(entries < {head}, entries, shiftleft({head}, entries - {head})), at_most) AS known",
        f"if(inherited OR entries < {head}, 0, least(known, at_most - known)) AS unknown",
    )
    other_sequences = sequences.selectExpr("sequence AS other_sequence", "symbols")
    joined_df = (
        adjacent_pairs.join(other_sequences, "other_sequence", "left")
        .selectExpr(
            *adjacent_pairs.columns,
            "slice(symbols, other_offset + known + 1, unknown) AS other_block",
        )
        .join(sequences.select("sequence", "symbols"), "sequence")
    )
    block_lcp = f"if(unknown > 0, {_common_prefix_length('slice(symbols, offset + known + 1, unknown)', 'other_block')}, 0)"
    computed_end = F.expr(f"if(inherited, NULL, offset + known + {block_lcp})")
    match_end = F.last(computed_end, ignorenulls=True).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    return joined_df.withColumn("lcp", match_end - F.col("offset")).select(
        *_Suffix._fields
    )


def _common_prefix_length(left: str, right: str) -> str:
    """Return a SQL expression for the length of the common prefix of two arrays."""
    return f"int(array_position(array_append(zip_with({left}, {right}, (a, b) -> a <=> b), false), false) - 1)"


def _merge_lcp_intervals(
    batches: Iterator[pa.RecordBatch], complete: bool
) -> Iterator[pa.RecordBatch]:
    """Merge the LCP intervals of consecutive suffixes bottom-up.

    Two adjacent suffixes lie in an innermost interval if their LCP is at least the LCP on either side. The later one
    is resolved: its longest earlier match is their common prefix. The earlier one then represents both. Unless the
    input is ``complete``, suffixes whose intervals may cross a partition boundary are emitted with ``settled`` false.
    """
    stack: list[_Suffix] = []

    def close_intervals(min_lcp: int) -> Iterator[_Suffix]:
        while len(stack) > 1 and stack[-1].lcp >= max(min_lcp, stack[-2].lcp):
            right, left = stack.pop(), stack.pop()
            earlier, later = sorted((left, right))
            stack.append(
                left._replace(sequence=earlier.sequence, offset=earlier.offset)
            )
            if right.lcp:
                yield later._replace(lcp=right.lcp)

    for batch in batches:
        resolved: list[_Suffix] = []
        for suffix in map(
            _Suffix, *(batch[name].to_numpy().tolist() for name in _Suffix._fields)
        ):
            resolved.extend(close_intervals(suffix.lcp))
            stack.append(suffix)
        yield _as_batch(resolved, settled=True)
    yield _as_batch(list(close_intervals(0)) if complete else stack, settled=complete)


def _as_batch(suffixes: list[_Suffix], settled: bool) -> pa.RecordBatch:
    columns = np.array(suffixes, np.int64).reshape(-1, len(_Suffix._fields)).T
    return pa.record_batch(
        {
            **dict(zip(_Suffix._fields, columns)),
            "settled": np.full(len(suffixes), settled),
        }
    )
