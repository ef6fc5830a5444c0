"""Near-duplicate embedding detection using product quantization (PQ) with exact cosine verification.

Identical vectors are counted and processed once. Each distinct vector is encoded in one inverted list (as a member)
and probes enough lists (as a visitor) that, for any two neighbors, at least one probes the other's list. Spark
co-locates each list's members and visitors. Lookup tables then give the distance from each visitor to each encoded
member. Allowing for the member's quantization error, this prunes most pairs with no false negatives. The remaining
candidates are verified in double precision, so every edge is found. Tasks return edge counts and a spanning forest
instead of the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.support import vectors
from starwake.llm.support.components import connected_components, union_components
from starwake.llm.support.quantizer import ROUNDING_TOLERANCE, Quantizer
from starwake.llm.support.workers import split_bytes, flat_bytes, ship_package
from starwake.sources.scratch import Materializer, materialize, scratch_tables

_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. These affect performance only, not which edges are found.

    The quantizer is trained on at most ``sample_values`` scalars, i.e. ``sample_values // dimension`` vectors, but all
    vectors are indexed. ``lists`` is the number of inverted lists. It defaults to the square root of the vector count
    and is capped at one per eight sampled vectors. Each subspace has about ``subspace_size`` dimensions.
    """

    sample_values: int = 1 << 22
    lists: int | None = None
    subspace_size: int = 8
    tile_rows: int = vectors.TILE_ROWS
    seed: int = 0


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find connected components of (``vec_id``, ``embedding``) rows linked by cosine similarity >= ``min_cosine``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of direct neighbors), ``component_id`` (the minimum id in
    its component) and ``kept`` (whether the row has that id).

    A row has no edges if its id is null, or if its vector is null, is zero, contains a null or non-finite value, or
    does not have the table's most common dimension. Duplicate rows are linked to each other. If one id is the minimum
    id of several distinct vectors, their components are merged. Empty input returns no rows. Extra columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    dimension, num_vectors = vectors.most_common_dimension(embeddings)
    digest = F.unhex(F.md5(F.col("vector").cast("string"))).alias("digest")
    rows = embeddings.select(
        "vec_id",
        F.when(vectors.is_valid_vector(dimension), F.col("embedding")).alias("vector"),
    )
    with scratch_tables(embeddings.sparkSession) as keep:
        by_vector = vectors.select_valid_vectors(embeddings, dimension).groupBy(
            digest, "vector"
        )
        distinct_vectors = keep(
            by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        local_edges = keep(
            _find_local_edges(
                distinct_vectors, dimension, num_vectors, min_cosine, settings, keep
            )
        )
        components = connected_components(
            local_edges.filter("id != root").select("id", "root"), keep
        )
        duplicate_degrees = distinct_vectors.filter("copies > 1").selectExpr(
            "digest", "id", "copies - 1 AS links"
        )
        degrees = (
            local_edges.drop("root")
            .union(duplicate_degrees)
            .groupBy("digest", "id")
            .agg(F.sum("links").alias("links"))
        )
        linked_vectors = materialize(
            degrees.join(components.withColumnRenamed("node", "id"), "id", "left")
        )
    joined = rows.select("vec_id", digest).join(linked_vectors, "digest", "left")
    labeled = joined.withColumn("component_id", F.coalesce("component", "id", "vec_id"))
    return labeled.selectExpr(
        "vec_id",
        "nvl(links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _find_local_edges(
    distinct_vectors: DataFrame,
    dimension: int,
    num_vectors: int,
    min_cosine: float,
    settings: IndexSettings,
    keep: Materializer,
) -> DataFrame:
    """Return the tile-local neighbor count and minimum reachable id for each vector with edges in a tile.

    Small inverted lists share a cell. A vector is shuffled to a cell once, with the ids of all lists it probes there.
    """
    schema = "digest binary, id long, links long, root long"
    if not num_vectors:
        return distinct_vectors.sparkSession.createDataFrame([], schema)
    radius = math.sqrt(2 - 2 * min_cosine)
    sample_table = vectors.sample_by_hash(
        distinct_vectors, max(settings.sample_values // dimension, 1), settings.seed
    ).toArrow()
    num_lists = max(
        min(settings.lists or math.isqrt(num_vectors), len(sample_table) // 8), 1
    )
    sample_matrix = vectors.l2_normalize(
        vectors.to_scaled_matrix(sample_table["vector"])
    )
    quantizer = Quantizer.fit(
        sample_matrix, num_lists, math.ceil(dimension / settings.subspace_size), radius
    )

    index_fn = partial(_index_batches, quantizer=quantizer, radius=radius)
    index_schema = "own_list int, probed array<int>, codes binary, error float"
    indexed = keep(
        distinct_vectors.mapInArrow(
            index_fn, f"{distinct_vectors.schema.toNullable().toDDL()}, {index_schema}"
        )
    )
    num_cells = math.ceil(2 * num_vectors / settings.tile_rows)
    members = indexed.withColumn("cell", F.col("own_list") % num_cells)
    probed_cell = F.explode(
        F.array_distinct(F.transform("probed", lambda list_id: list_id % num_cells))
    )
    probes_in_cell = F.filter(
        "probed", lambda list_id: list_id % num_cells == F.col("cell")
    )
    visitors = (
        indexed.withColumn("cell", probed_cell)
        .withColumn("probed", probes_in_cell)
        .drop("codes", "error")
    )
    compare_fn = partial(
        _find_tile_edges, quantizer=quantizer, min_cosine=min_cosine, radius=radius
    )
    return vectors.compare_in_tiles(
        members, visitors, compare_fn, schema, settings.tile_rows, keep
    )


def _index_batches(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _iter_blocks(len(batch)):
            matrix = vectors.l2_normalize(
                vectors.to_scaled_matrix(batch["vector"][block])
            ).astype(np.float32)
            assigned_lists, probe_mask = quantizer.probe(matrix, radius)
            codes, errors = quantizer.encode(matrix, assigned_lists)
            probe_offsets = np.concatenate(
                [[0], probe_mask.sum(axis=1).cumsum()]
            ).astype(np.int32)
            index_columns = {
                "own_list": assigned_lists.astype(np.int32),
                "probed": pa.ListArray.from_arrays(
                    probe_offsets, probe_mask.nonzero()[1].astype(np.int32)
                ),
                "codes": split_bytes(
                    codes.ravel(), np.arange(len(matrix) + 1) * codes.shape[1]
                ).cast(pa.binary()),
                "error": errors,
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch[block].columns)) | index_columns
            )


def _find_tile_edges(
    members: pa.Table,
    visitors: pa.Table,
    quantizer: Quantizer,
    min_cosine: float,
    radius: float,
) -> pa.Table:
    """Return a row for each member and visitor with edges in this tile.

    Nodes are numbered in id order, so each component's root has its minimum id.
    """
    combined = pa.concat_tables(
        [
            table.select(["digest", "id", "copies", "vector"])
            for table in (members, visitors)
        ]
    )
    id_order = np.argsort(combined["id"].to_numpy(), kind="stable")
    nodes = np.argsort(id_order)
    copy_counts = combined["copies"].to_numpy()
    matrix = vectors.to_scaled_matrix(combined["vector"])
    norms = vectors.l2_norms(matrix)
    degrees = np.zeros(len(combined), np.int64)
    roots = np.arange(len(combined))
    for member_idx, visitor_idx, candidates in _iter_candidate_pairs(
        members, visitors, matrix[len(members) :], quantizer, radius
    ):
        visitor_idx = visitor_idx + len(members)
        adjacency = candidates & (
            matrix[member_idx]
            @ matrix[visitor_idx].T
            / np.outer(norms[member_idx], norms[visitor_idx])
            >= min_cosine
        )
        degrees[member_idx] += adjacency @ copy_counts[visitor_idx]
        degrees[visitor_idx] += copy_counts[member_idx] @ adjacency
        left, right = (
            adjacency & (roots[nodes[member_idx], None] != roots[nodes[visitor_idx]])
        ).nonzero()
        union_components(roots, nodes[member_idx[left]], nodes[visitor_idx[right]])
    result = combined.select(["digest", "id"]).append_column("links", [degrees])
    return result.append_column(
        "root", combined["id"].take(id_order[roots[nodes]])
    ).filter(degrees > 0)


def _iter_candidate_pairs(
    members: pa.Table,
    visitors: pa.Table,
    visitor_matrix: np.ndarray,
    quantizer: Quantizer,
    radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of member indices and visitor indices, with a mask of the pairs that pass the PQ distance filter.

    If both vectors probe each other's list, the pair is counted only where the member has the lower digest.
    """
    codes = flat_bytes(members["codes"].combine_chunks())[0].reshape(len(members), -1)
    distance_bounds = (
        radius + members["error"].to_numpy()[:, None]
    ) ** 2 + ROUNDING_TOLERANCE
    digests = pa.chunked_array(members["digest"].chunks + visitors["digest"].chunks)
    member_ranks, visitor_ranks = np.split(
        pc.rank(digests, tiebreaker="dense").to_numpy(), [len(members)]
    )
    visitor_lists = visitors["own_list"].to_numpy()
    member_probes = members["probed"].combine_chunks()
    queries = vectors.l2_normalize(visitor_matrix).astype(np.float32)
    for list_id, list_members, visitor_block in _iter_list_probes(members, visitors):
        distance_tables = quantizer.tables(queries[visitor_block], list_id)
        for member_block in (
            list_members[block] for block in _iter_blocks(len(list_members))
        ):
            candidates = (
                quantizer.look_up(distance_tables, codes[member_block])
                <= distance_bounds[member_block]
            )
            member_idx = np.flatnonzero(candidates.any(axis=1))
            visitor_idx = np.flatnonzero(candidates.any(axis=0))
            candidates = candidates[member_idx][:, visitor_idx]
            member_idx = member_block[member_idx]
            visitor_idx = visitor_block[visitor_idx]
            probes = member_probes.take(member_idx)
            probe_mask = np.zeros((len(member_idx), len(quantizer.centroids)), bool)
            probe_mask[
                pc.list_parent_indices(probes).to_numpy(), probes.flatten().to_numpy()
            ] = True
            is_canonical_pair = (
                member_ranks[member_idx, None] < visitor_ranks[visitor_idx]
            ) | ~probe_mask[:, visitor_lists[visitor_idx]]
            yield member_idx, visitor_idx, candidates & is_canonical_pair


def _iter_list_probes(
    members: pa.Table, visitors: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (list id, member indices, visitor indices) for each list in a tile and each block of its visitors."""
    member_lists = members["own_list"].to_numpy()
    probes = visitors["probed"].combine_chunks()
    visitor_idx = pc.list_parent_indices(probes).to_numpy()
    probed_lists = probes.flatten().to_numpy()
    for list_id in np.unique(member_lists):
        list_members, list_visitors = (
            np.flatnonzero(member_lists == list_id),
            visitor_idx[probed_lists == list_id],
        )
        yield from (
            (list_id, list_members, list_visitors[block])
            for block in _iter_blocks(len(list_visitors))
        )


def _iter_blocks(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_SIZE) for start in range(0, num_rows, _BLOCK_SIZE)
    )
