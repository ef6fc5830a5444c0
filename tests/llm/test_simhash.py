"""Test SimHash fingerprints, near-duplicate edges and connected components against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from starwake.llm import queries
from starwake.llm.simhash import (
    SimHash,
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_groups,
)
from starwake.llm.support.components import connected_components
from starwake.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    find_connected_components,
    make_edge_case_documents,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import frame, collect_sorted_tuples

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def find_pairs_within_distance(values, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def uses_broadcast(df) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_components_match_reference_on_sample_data(spark, folders):
    rows = sample_rows(folders["sample"], "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        collect_sorted_tuples(queries.simhash_components(spark, folders["sample"]))
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 2), (1, 2), (2, 2), (2, 1000), (3, 2), (4, 4)]
)
def test_edges_yield_same_components_as_brute_force(spread, distance, crowd):
    rng = random.Random(distance)
    values = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(6))]
    while len(values) < 250:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed = sorted({value - (value >> 63 << 64) for value in values})
    config = SimHash(max_distance=distance, crowd=crowd)
    edges = collect_sorted_tuples(
        find_near_duplicate_edges(
            frame(spread, "fingerprint bigint", zip(signed)), config, materialize
        )
    )
    assert {tuple(sorted(edge)) for edge in edges} <= set(
        find_pairs_within_distance(signed, distance)
    )
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_signature_self_join_reuses_shuffle(spread):
    edges_df = find_near_duplicate_edges(
        frame(spread, "fingerprint bigint", [(0,), (3,), (-1,)]), SimHash(), materialize
    )
    assert edges_df.collect() == [(0, 3)]
    assert "ReusedExchange" in edges_df._jdf.queryExecution().executedPlan().toString()


def test_signatures_are_not_broadcast_despite_small_size_estimates(spark):
    fingerprints_df = frame(
        spark, "fingerprint bigint", zip([0, 1, 2, 1 << 40 | 4, -1])
    )
    edges_df = find_near_duplicate_edges(fingerprints_df, SimHash(crowd=2), materialize)
    assert {node for edge in edges_df.collect() for node in edge} == {
        0,
        1,
        2,
        1 << 40 | 4,
    }
    assert not uses_broadcast(edges_df)


@pytest.mark.parametrize(
    ("operator", "ids"), [(simhash_groups, [1, 2, 3]), (drop_near_duplicates, [1, 3])]
)
def test_group_representatives_are_not_broadcast(spark, operator, ids):
    result_df = operator(
        frame(
            spark,
            "doc_id bigint, text string",
            [(1, "a b c d"), (2, "A B C D"), (3, "e f g")],
        )
    )
    assert sorted(row.doc_id for row in result_df.collect()) == ids
    assert not uses_broadcast(result_df)


def test_connected_components_of_chain_and_star_across_partitions(spread):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-60, 60), 120)),
        *((999, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    rng.shuffle(edges)
    edges_df = frame(spread, "a bigint, b bigint", edges + edges[:9]).repartition(6)
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = collect_sorted_tuples(
        connected_components(edges_df, materialize, links_per_task=40)
    )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_groups_and_deduplicates_edge_case_rows(spread):
    input_df = with_conflicting_columns(documents(spread, make_edge_case_documents()))
    actual = [
        (doc_id, value & UINT64_MASK, component)
        for doc_id, value, component in collect_sorted_tuples(simhash_groups(input_df))
    ]
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, _ in make_edge_case_documents()
    ]

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other == fingerprint and doc_id is not None
            ),
            default=None,
        )

    assert Counter(actual) == Counter(
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [
        doc_id for doc_id, _ in collect_sorted_tuples(deduplicated_df, "doc_id", "row")
    ] == [None, -8, 1, 3, 6, 7, 7, 9, 2**62]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
