"""Test embedding deduplication and nearest-neighbour search against brute-force cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from starwake.llm import queries
from starwake.llm.embedding_dedup import IndexSettings, find_embedding_components
from starwake.llm.neighbours import SearchSettings, nearest_neighbours
from starwake.llm.support.stable_hashing import StableHashes
from tests.llm.corpus import (
    make_embeddings_df,
    find_connected_components,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import group_rows, collect_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [1.0, 0.0, 0.0],
]


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix, with -inf on the diagonal to exclude self-matches."""
    unit = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return np.where(np.eye(len(vectors)), -np.inf, unit @ unit.T)


def make_vectors_with_similarity(
    rng: np.random.Generator, vectors: np.ndarray, cosine
) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * unit).sum(axis=1, keepdims=True) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_clustered_vectors(seed: int) -> np.ndarray:
    """Generate random vectors, similar pairs, a chain, duplicates and a dense cluster with over a third of the rows."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((1500, 48))
    angles = np.arange(1, 12)[:, None] * 0.25
    chain = np.cos(angles) * base[200] + np.sin(angles) * base[201]
    cluster = make_vectors_with_similarity(rng, base[[300] * 1200], 0.99)
    parts = [
        base,
        3 * make_vectors_with_similarity(rng, base[:150], 0.985),
        chain,
        base[[5] * 40],
        cluster,
    ]
    return rng.permutation(np.concatenate(parts)).astype(np.float32)


@pytest.mark.parametrize("tile_rows", [300, 5000])
def test_components_and_degrees_are_exact_for_similar_vectors(spread, tile_rows):
    vectors = make_clustered_vectors(1)
    adjacency = pairwise_cosine_similarity(vectors) >= 0.95
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    result_df = find_embedding_components(
        make_embeddings_df(spread, enumerate(vectors)),
        settings=IndexSettings(tile_rows=tile_rows),
    )
    assert collect_sorted_tuples(result_df) == expected


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((3000, 64))
    perturbed = make_vectors_with_similarity(
        rng, base, np.repeat([[0.9501], [0.9499]], 1500, axis=0)
    )
    actual = collect_sorted_tuples(
        find_embedding_components(
            make_embeddings_df(spark, enumerate(np.concatenate([base, perturbed])))
        )
    )
    degrees_above, degrees_below = np.split(
        np.array([degree for _, degree, *_ in actual[:3000]]), 2
    )
    assert (
        degrees_above.mean() > 0.99
        and degrees_above.max() == 1
        and not degrees_below.any()
    )


@pytest.mark.parametrize(("dimension", "tile_rows"), [(384, 1000), (768, 10_000)])
def test_finds_all_pairs_in_high_dimensional_anisotropic_vectors(
    spark, dimension, tile_rows
):
    rng = np.random.default_rng(6)
    num_pairs = 1500
    cosine = 0.951
    base, orthogonal = rng.standard_normal((2, num_pairs, dimension)) / np.sqrt(
        np.arange(1, dimension + 1)
    )
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    perturbed = cosine * base + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    vectors = np.concatenate([base, perturbed]).astype(np.float32)
    adjacency = pairwise_cosine_similarity(vectors) >= 0.95
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    actual = collect_sorted_tuples(
        find_embedding_components(
            make_embeddings_df(spark, enumerate(vectors)),
            settings=IndexSettings(tile_rows=tile_rows),
        )
    )
    assert sum(degree for _, degree, *_ in actual) == adjacency.sum() >= 2 * num_pairs
    assert actual == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_invalid_vectors_have_no_edges(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, -0.0]),
        (3, [1e300, 1e298]),
        (4, [0.0, 1e-320]),
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, start=10)]
    actual = collect_sorted_tuples(
        find_embedding_components(
            with_conflicting_columns(make_embeddings_df(spark, rows, pa.float64()))
        )
    )
    connected_rows = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
    ]
    assert actual == [
        (None, 0, None, True),
        *connected_rows,
        *((n, 0, n, True) for n in (4, *range(10, 10 + len(INVALID_VECTORS)))),
    ]


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Check the result order and all similarity scores, then return recall@5."""
    scores = pairwise_cosine_similarity(vectors)
    by_query = group_rows(results, lambda row: row[0])
    hits = 0
    assert sorted(by_query) == list(query_ids)
    for query_id, neighbours in by_query.items():
        _, ranks, ids, actual_scores = zip(*neighbours)
        assert ranks == (1, 2, 3, 4, 5) and actual_scores == pytest.approx(
            scores[query_id, list(ids)], abs=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[3], row[2]))
        hits += len(
            set(ids) & set(np.argsort(-scores[query_id].round(12), kind="stable")[:5])
        )
    return hits / len(results)


def test_recall_on_sample_data(spark, folders):
    sorted_rows = sorted(
        sample_rows(folders["large"], "embeddings", "vec_id", "embedding")
    )
    vectors = np.array([vector for _, vector in sorted_rows])
    actual = collect_sorted_tuples(queries.nearest_embeddings(spark, folders["large"]))
    assert compute_recall(actual, vectors, range(0, len(vectors), 50)) >= 0.9
    degrees = [
        row[1]
        for row in collect_sorted_tuples(
            queries.embedding_components(spark, folders["large"])
        )
    ]
    assert degrees == (pairwise_cosine_similarity(vectors) >= 0.95).sum(axis=1).tolist()


def test_recall_beyond_the_tuning_sample_with_a_hot_bucket(spread):
    vectors = make_clustered_vectors(3)
    embeddings_df = make_embeddings_df(spread, enumerate(vectors))
    settings = SearchSettings(sample_queries=80, tile_rows=600)
    actual = collect_sorted_tuples(
        nearest_neighbours(
            embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, 5, settings
        )
    )
    assert compute_recall(actual, vectors, range(0, len(vectors), 5)) >= 0.9


def test_large_duplicate_group_returns_smallest_ids(spread):
    vectors = np.random.default_rng(5).standard_normal((900, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spread, enumerate(vectors))
    actual = collect_sorted_tuples(
        nearest_neighbours(
            embeddings_df.filter("vec_id IN (3, 600)"), embeddings_df, 5
        ),
        "query_id",
        "rank",
        "vec_id",
    )
    assert [vec_id for *_, vec_id in actual] == [0, 6, 9, 12, 15] + [0, 3, 6, 9, 12]


def test_returns_all_valid_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [4.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark,
            [*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, start=10)],
        )
    )
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), embeddings_df, 5
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -1.0),
    ]


def test_probes_are_distinct_and_ordered_by_hit_probability():
    rng = np.random.default_rng(4)
    hashes = StableHashes.draw(16, 20, 4, 1.0, seed=1)
    points = rng.standard_normal((500, 16))
    keys = hashes.probes(points, 100)
    assert (
        keys.shape[2] == len(set(keys[0, 0])) == 3**4
        and (keys[..., 0] == hashes.buckets(points)).all()
    )
    hit_rates = (
        keys
        == hashes.buckets(points + 0.08 * rng.standard_normal(points.shape))[..., None]
    ).mean(axis=(0, 1))
    assert (np.diff(hit_rates[[0, 1, 2, 4, 8, 16, 64]]) < 0).all()


def test_handles_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_embedding_components(empty_df).isEmpty()
        and nearest_neighbours(empty_df, empty_df, 5).isEmpty()
    )
