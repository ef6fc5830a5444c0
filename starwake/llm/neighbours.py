"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Every vector is assigned to one bucket in each of several hash tables. A query probes its own bucket and the most likely
adjacent buckets. Spark co-locates the buckets with the queries that probe them, tasks score those pairs exactly and
return each query's top matches, and the results from all tables are merged.

Bucket granularity and probe count are tuned empirically: an exact search on a bounded sample of queries provides the
ground truth, and the cheapest configuration that reaches the target recall is used for all queries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.support import vectors
from starwake.llm.support.stable_hashing import StableHashes
from starwake.llm.support.workers import ship_package
from starwake.sources.scratch import Materializer, materialize, scratch_tables

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_HASHES_TO_TRY = (2, 4, 6, 8, 10, 12, 16, 20, 24, 32)
_PROBES_TO_TRY = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
# Shuffling a probe and looking up its bucket costs about as much as scoring this many candidates.
_PROBE_COST = 16
_QUERY_BATCH_SIZE = 256
_MAX_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """LSH settings: ``tables`` hash tables, tuned to reach ``recall`` on at most ``sample_queries`` sampled queries.

    At most ``sample_rows`` vectors are sampled to estimate how many candidates a configuration would score.
    """

    tables: int = 6
    recall: float = 0.97
    sample_queries: int = 256
    sample_rows: int = 4096
    tile_rows: int = vectors.TILE_ROWS
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate top ``k`` rows in ``embeddings`` by cosine similarity, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``,
    the double-precision cosine similarity; ties go to the smaller id. A query with fewer than ``k`` candidates falls
    back to exact search, so it gets fewer results only if the table has no more rows.

    A row is skipped if its id is null, or if its vector is null, is zero, contains a null or non-finite value, or does
    not have the most common dimension in ``embeddings``. Rows that share an id are deduplicated, keeping the highest
    score. The result is empty if either input is empty. Extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = embeddings.sparkSession
    ship_package(spark)
    dimension, _ = vectors.most_common_dimension(embeddings)
    with scratch_tables(spark) as keep:
        rows = keep(
            _limit_duplicate_vectors(
                vectors.select_valid_vectors(embeddings, dimension), k
            )
        )
        valid_queries = keep(vectors.select_valid_vectors(queries, dimension))
        count = rows.count()
        search = partial(
            _search_buckets, rows, count, k=k, tile_rows=settings.tile_rows, keep=keep
        )
        exact_params = StableHashes.draw(dimension, 1, 0, 1.0, settings.seed), 1

        sample = keep(
            vectors.sample_by_hash(
                valid_queries, settings.sample_queries, settings.seed
            ).dropDuplicates(["id"])
        )
        ground_truth = _collect_neighbour_vectors(
            search(sample, *exact_params), sample, rows
        )
        sample_vectors = vectors.sample_by_hash(
            rows, settings.sample_rows, settings.seed
        ).toArrow()["vector"]
        lsh_params = (
            _tune_lsh_parameters(ground_truth, sample_vectors, count, settings)
            if len(ground_truth)
            else None
        )
        matches = materialize(search(valid_queries, *lsh_params or exact_params))

        complete_ids = matches.filter(F.col("rank") == k).selectExpr("query_id AS id")
        incomplete_queries = keep(valid_queries.join(complete_ids, "id", "anti"))
        if incomplete_queries.isEmpty():
            return matches
        return materialize(
            _select_top_k(matches.union(search(incomplete_queries, *exact_params)), k)
        )


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Identical vectors tie, so only their ``k`` smallest ids can be returned, or the next if one of these is the query's.
    Spark applies the rank limit in each task before the shuffle, so large groups of duplicates add no extra cost.
    """
    ranked = rows.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    )
    return ranked.filter(F.col("rank") <= k + 1).drop("rank")


def _search_buckets(
    rows: DataFrame,
    count: int,
    queries: DataFrame,
    hashes: StableHashes,
    probes: int,
    k: int,
    tile_rows: int,
    keep: Materializer,
) -> DataFrame:
    """Return each query's top ``k`` matches from the buckets it probes.

    Small buckets are grouped into cells. A query is shuffled once per cell, with all its probe keys for that cell.
    """
    cells = max(math.ceil(2 * count / tile_rows), 1)
    assign_buckets = partial(_assign_buckets, hashes=hashes, probes=None, cells=cells)
    index_rows = rows.mapInArrow(assign_buckets, _bucketed_schema(rows))
    probe_rows = queries.mapInArrow(
        partial(assign_buckets, probes=probes), _bucketed_schema(queries)
    )
    return _select_top_k(
        vectors.compare_in_tiles(
            index_rows,
            probe_rows,
            partial(_score_tile, k=k),
            _MATCH_SCHEMA,
            tile_rows,
            keep,
        ),
        k,
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _collect_neighbour_vectors(
    matches: DataFrame, queries: DataFrame, rows: DataFrame
) -> pa.Table:
    """Collect the ``query`` and ``neighbour`` vectors of each match. There are at most k matches per sampled query."""
    pairs = matches.join(
        queries.selectExpr("id AS query_id", "vector AS query"), "query_id"
    )
    joined = rows.selectExpr("id AS vec_id", "vector AS neighbour").join(
        F.broadcast(pairs), "vec_id"
    )
    return (
        joined.dropDuplicates(["query_id", "vec_id"])
        .select("query_id", "query", "neighbour")
        .toArrow()
    )


def _tune_lsh_parameters(
    ground_truth: pa.Table,
    sample_vectors: pa.ChunkedArray,
    count: int,
    settings: SearchSettings,
) -> tuple[StableHashes, int] | None:
    """Choose hashes and probes per table that reach the target recall, trying finer buckets while the cost drops."""
    _, first_indices, query_indices = np.unique(
        ground_truth["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    columns = (
        ground_truth["query"].take(first_indices),
        ground_truth["neighbour"],
        sample_vectors,
    )
    queries, neighbours, sample_vectors = (
        vectors.l2_normalize(vectors.to_scaled_matrix(column)) for column in columns
    )
    distance = np.quantile(
        vectors.l2_norms(queries[query_indices] - neighbours), settings.recall
    )
    bucket_width = 3 * max(distance, 0.01)
    best_params, best_cost = None, math.inf
    for num_hashes in _HASHES_TO_TRY:
        hashes = StableHashes.draw(
            queries.shape[1], settings.tables, num_hashes, bucket_width, settings.seed
        )
        neighbour_keys = hashes.buckets(neighbours)[..., None]
        for probes in _PROBES_TO_TRY:
            probe_keys = hashes.probes(queries, probes)
            recall = (
                (probe_keys[query_indices] == neighbour_keys).any(axis=(1, 2)).mean()
            )
            if recall >= settings.recall:
                break
        num_candidates = count * _estimate_collision_rate(
            probe_keys, hashes.buckets(sample_vectors)
        )
        cost = num_candidates + _PROBE_COST * probe_keys[0].size
        if recall < settings.recall or cost >= best_cost:
            break
        best_params, best_cost = (hashes, probes), cost
        message = "%d hashes and %d probes per table: recall %.3f with about %.0f candidates per query"
        logging.getLogger(__name__).info(
            message, num_hashes, probes, recall, num_candidates
        )
    return best_params


def _estimate_collision_rate(probe_keys: np.ndarray, bucket_keys: np.ndarray) -> float:
    """Return the mean number of bucket collisions per query-row pair, summed over all hash tables."""
    collisions = 0
    for table, row_keys in enumerate(np.sort(bucket_keys.T)):
        collisions += (
            row_keys.searchsorted(probe_keys[:, table], "right")
            - row_keys.searchsorted(probe_keys[:, table])
        ).sum()
    return collisions / len(probe_keys) / len(bucket_keys)


def _bucketed_schema(rows: DataFrame) -> str:
    return f"{rows.schema.toNullable().toDDL()}, cell long, buckets array<long>"


def _assign_buckets(
    batches: Iterator[pa.RecordBatch],
    hashes: StableHashes,
    probes: int | None,
    cells: int,
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per cell containing any of its own buckets, or its probed buckets if ``probes`` is set."""
    chunk_size = _QUERY_BATCH_SIZE if probes else vectors.TILE_ROWS
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        unit_vectors = vectors.l2_normalize(vectors.to_scaled_matrix(chunk["vector"]))
        keys = (
            hashes.probes(unit_vectors, probes)
            if probes
            else hashes.buckets(unit_vectors)[..., None]
        )
        cells_per_row = keys.shape[1] * cells
        row_cell_ids = (
            keys % cells
            + cells * np.arange(keys[..., 0].size).reshape(*keys.shape[:2], 1)
        ).ravel()
        order = row_cell_ids.argsort(kind="stable")
        row_cell_ids, offsets = np.unique(row_cell_ids[order], return_index=True)
        buckets = pa.ListArray.from_arrays(
            np.append(offsets, keys.size).astype(np.int32), keys.ravel()[order]
        )
        for start in range(0, len(row_cell_ids), vectors.TILE_ROWS):
            batch_slice = slice(start, start + vectors.TILE_ROWS)
            row, cell = np.divmod(row_cell_ids[batch_slice], cells_per_row)
            yield chunk.take(row).append_column("cell", pa.array(cell)).append_column(
                "buckets", buckets[batch_slice]
            )


def _score_tile(members: pa.Table, visitors: pa.Table, k: int) -> pa.Table:
    """For each query in ``visitors``, return the top ``k`` rows of ``members`` in the buckets it probes."""
    member_keys = pc.list_flatten(members["buckets"]).to_numpy()
    order = np.lexsort([members["id"].to_numpy(), member_keys])
    member_keys = member_keys[order]
    member_ids = members["id"].to_numpy()[order]
    rows = vectors.to_scaled_matrix(members["vector"])[order]
    queries = vectors.to_scaled_matrix(visitors["vector"])
    row_norms = vectors.l2_norms(rows)
    query_norms = vectors.l2_norms(queries)
    query_ids = visitors["id"].to_numpy()
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)
    for query_indices, bucket in _iter_bucket_probes(
        visitors["buckets"].combine_chunks(), member_keys
    ):
        # Unlike matmul, einsum uses the same summation order for every pair, so duplicate vectors tie exactly.
        scores = np.einsum("qd,md->qm", queries[query_indices], rows[bucket])
        scores /= np.outer(query_norms[query_indices], row_norms[bucket])
        ids, offsets = np.unique(member_ids[bucket], return_index=True)
        if len(ids) < scores.shape[1]:
            scores = np.maximum.reduceat(scores, offsets, axis=1)
        scores[query_ids[query_indices, None] == ids] = -np.inf
        top_k = _top_k_indices(scores, k)
        scores = np.hstack(
            [best_scores[query_indices], np.take_along_axis(scores, top_k, axis=1)]
        )
        ids = np.hstack([best_ids[query_indices], ids[top_k]])
        top_k = np.lexsort([ids, -scores])[:, :k]
        best_scores[query_indices], best_ids[query_indices] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
    valid = best_scores > -np.inf
    return pa.table(
        {
            "query_id": query_ids[valid.nonzero()[0]],
            "vec_id": best_ids[valid],
            "score": best_scores[valid],
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores without a full sort. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= threshold
    if mask.sum() > k * len(scores):
        above = scores > threshold
        tied = scores == threshold
        mask = above | tied & (
            tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)
        )
    return mask.nonzero()[1].reshape(-1, k)


def _iter_bucket_probes(
    probe_keys: pa.ListArray, member_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield batches of query indices that probe one bucket, with that bucket's slice of the sorted ``member_keys``."""
    keys = probe_keys.flatten().to_numpy()
    order = keys.argsort(kind="stable")
    keys, offsets = np.unique(keys[order], return_index=True)
    queries_by_bucket = np.split(
        pc.list_parent_indices(probe_keys).to_numpy()[order], offsets[1:]
    )
    for indices, start, end in zip(
        queries_by_bucket,
        member_keys.searchsorted(keys),
        member_keys.searchsorted(keys, "right"),
    ):
        if start < end:
            batch_size = max(_MAX_SCORES_PER_BATCH // (end - start), 1)
            yield from (
                (indices[i : i + batch_size], slice(start, end))
                for i in range(0, len(indices), batch_size)
            )
