"""Helpers for embedding tables and for comparing vectors in the same index cell in tasks of bounded size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.sources.scratch import Materializer

TILE_ROWS = 16_384


def is_valid_vector(dimension: int | None = None) -> Column:
    """Check for a non-null ``vec_id`` and a finite, null-free, nonzero ``embedding`` (of ``dimension``, if given)."""
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    if dimension is not None:
        is_valid &= F.size("embedding") == dimension
    return F.coalesce(is_valid, F.lit(False))


def most_common_dimension(embeddings: DataFrame) -> tuple[int, int]:
    """Return the most common dimension of valid vectors (the largest on ties) and its count, or ``(0, 0)`` if none."""
    dimension_counts = (
        embeddings.filter(is_valid_vector())
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    return tuple(
        dimension_counts.orderBy(F.desc("count"), F.desc("dimension")).first() or (0, 0)
    )


def select_valid_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Select ``id`` and ``vector`` for valid rows of the given dimension, for which cosine similarity is defined."""
    return embeddings.filter(is_valid_vector(dimension)).selectExpr(
        "CAST(vec_id AS long) AS id", "embedding AS vector"
    )


def sample_by_hash(vectors: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, so that the result does not depend on partitioning."""
    return (
        vectors.select("id", "vector")
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id", "vector")
        .limit(max_rows)
    )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to keep squares in range and cosines exact."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, so that higher cosine similarity is equivalent to smaller Euclidean distance."""
    return matrix / l2_norms(matrix)[:, None]


def compare_in_tiles(
    index_df: DataFrame,
    query_df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
    keep: Materializer,
) -> DataFrame:
    """Apply ``compare(index_rows, query_rows)`` within each ``cell``. Both inputs also need an ``id`` column.

    To handle skew, both sides of a large cell are salted into groups of about ``tile_rows`` rows, with one call per
    pair of groups. Each index row ("member") is compared with each query row ("visitor") in its cell exactly once, and
    the input to a call does not grow with the cell.
    """
    tagged_df = index_df.selectExpr("cell", "true AS member").union(
        query_df.selectExpr("cell", "false AS member")
    )
    salt_counts = tagged_df.groupBy("cell").agg(
        F.expr(f"ceil(count_if(member) / {tile_rows}) AS member_parts"),
        F.expr(f"ceil(count_if(NOT member) / {tile_rows}) AS visitor_parts"),
    )
    salt_counts = keep(salt_counts.filter("member_parts > 0 AND visitor_parts > 0"))

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        salted_df = df.join(salt_counts, "cell").selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), {side}_parts) AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )
        return salted_df.toDF(*salted_df.columns).groupBy(
            "cell", "member_part", "visitor_part"
        )

    def compare_tile(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return (
            compare(index_rows, query_rows)
            if len(index_rows) and len(query_rows)
            else pa.table({})
        )

    tiles = group_by_tile(index_df, "member", "visitor").cogroup(
        group_by_tile(query_df, "visitor", "member")
    )
    return tiles.applyInArrow(compare_tile, schema)
