"""Tests for join, version, basket, hierarchy and range operators against Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from starwake.model.star import DIM_PRODUCTS, FACT_ORDERS
from starwake.operators.asof import as_of_join
from starwake.operators.baskets import find_frequent_pairs
from starwake.operators.hierarchy import build_ancestor_paths, compute_subtree_sums
from starwake.operators.joins import lookup_join
from starwake.operators.ranges import compute_covering_ranges, in_ranges_sql
from starwake.operators.versions import (
    merge_latest_versions,
    get_versions_of_matching_keys,
)
from starwake.sources.scratch import materialize
from starwake.sources.tables import DataFrameSnapshot
from tests.support import brute_force as brute
from tests.support.builders import MARCH
from tests.support.rows import frame, collect_sorted_tuples


def test_lookup_join_does_not_match_null_keys(spark):
    df = frame(spark, "key bigint", [(None,), (0,), (1,)])
    lookup_df = frame(spark, "key bigint, name string", [(None, "null"), (0, "zero")])
    assert collect_sorted_tuples(lookup_join(df, lookup_df, "key")) == [
        (None, None),
        (0, "zero"),
        (1, None),
    ]
    assert collect_sorted_tuples(lookup_join(df, lookup_df, "key", "left_anti")) == [
        (None,),
        (1,),
    ]


def test_as_of_join(spark):
    rng = random.Random(7)
    timestamps = [None, *(MARCH + timedelta(minutes=7 * step) for step in range(25))]
    history = [
        (rng.choice([1, 1, 2]), rng.choice(timestamps), entry) for entry in range(30)
    ]
    rows = [
        (row_id, rng.choice([1, 1, 2, 3, None]), rng.choice(timestamps))
        for row_id in range(120)
    ]

    def get_entry_as_of(key, ts):
        candidates = [
            (start, entry)
            for entry_key, start, entry in history
            if entry_key == key and start and ts and start <= ts
        ]
        return max(candidates, default=(None, None))[1]

    left_df = frame(spark, "number bigint, key bigint, moment timestamp", rows)
    history_df = frame(spark, "key bigint, since timestamp, entry bigint", history)
    result_df = as_of_join(
        left_df, history_df, ["key"], "moment", "since", ["entry"], materialize
    )
    assert collect_sorted_tuples(result_df) == [
        (*row, get_entry_as_of(*row[1:])) for row in rows
    ]


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_include_large_baskets(spark, min_baskets):
    rng = random.Random(11)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in (40, 30, 30, 12, 9, 6, *[4, 3, 2, 1] * 8)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = frame(spark, "basket bigint, item bigint", basket_items)
    result_df = find_frequent_pairs(items_df, min_baskets, materialize, large_basket=5)
    assert collect_sorted_tuples(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_hierarchy_traversal_handles_deep_paths_and_cycles(spark):
    deep_chain = {node: node + 1 for node in range(20)}
    cycle_with_tail = {30: 31, 31: 32, 32: 33, 33: 34, 34: 32}
    parents = {
        **deep_chain,
        **cycle_with_tail,
        40: 40,
        41: 40,
        42: None,
        **{50 + n: 50 + (n + 1) % 9 for n in range(9)},
    }
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, depth) for depth, ancestor in enumerate(path) if depth
        ]
    nodes_df = frame(spark, "node bigint, parent bigint", parents.items())
    assert collect_sorted_tuples(build_ancestor_paths(nodes_df, materialize)) == sorted(
        expected
    )
    sums = [
        (root, root + sum(node for node, ancestor, _ in expected if ancestor == root))
        for root in sorted(parents)
    ]
    assert (
        collect_sorted_tuples(
            compute_subtree_sums(
                nodes_df.selectExpr("*", "node AS amount"), ["amount"], materialize
            )
        )
        == sums
    )


def test_merge_keeps_latest_version_across_compacted_and_appended_rows(
    spark, tables_of
):
    versions = tables_of("tangled")["fact_orders"]
    compacted_df = frame(
        spark, FACT_ORDERS, brute.newest(versions[:300], *FACT_ORDERS.key)
    )
    result_df = merge_latest_versions(
        compacted_df, frame(spark, FACT_ORDERS, versions[300:]), FACT_ORDERS
    )
    expected = brute.newest(versions, *FACT_ORDERS.key)
    assert collect_sorted_tuples(result_df, "insert_seq") == sorted(
        (version["insert_seq"],) for version in expected
    )


def test_dimension_filter_keeps_current_row_for_each_requested_id(spark, tables_of):
    tables = tables_of("tangled")
    requested_ids = (2, 3, 4, 99)
    versions_df = frame(spark, DIM_PRODUCTS, tables["dim_products"])
    ids_df = frame(spark, "id bigint", zip(requested_ids * 2))
    filtered_df = get_versions_of_matching_keys(
        versions_df, DIM_PRODUCTS, ids_df.toDF("product_alternate_key")
    )
    by_id_df = DataFrameSnapshot(spark, {"dim_products": filtered_df}).by_business_id(
        DIM_PRODUCTS
    )
    result_df = by_id_df.filter(f"product_alternate_key IN {requested_ids}")
    stored_rows = brute.ExpectedLoad([], tables).stored
    assert collect_sorted_tuples(result_df, "insert_seq") == sorted(
        (stored_rows["product", n]["insert_seq"],) for n in requested_ids[:-1]
    )


def test_covering_ranges_exclude_largest_gaps(spark):
    keys_df = frame(
        spark,
        "id bigint",
        zip([None, -5, 7, 20_000, 20_001, 9_000_000, 9_050_000, 2**62]),
    )
    ranges = compute_covering_ranges(keys_df, "id", max_ranges=3)
    assert ranges == [(-5, 20_001), (9_000_000, 9_050_000), (2**62, 2**62)]
    assert keys_df.filter(in_ranges_sql("id", ranges)).count() == 7


def test_covering_ranges_handle_empty_input_and_sparse_keys(spark):
    assert (
        spark.range(9)
        .filter(in_ranges_sql("id", compute_covering_ranges(spark.range(0), "id")))
        .isEmpty()
    )
    assert compute_covering_ranges(spark.range(20_000), "id * 10000") == [
        (0, 199_990_000)
    ]
