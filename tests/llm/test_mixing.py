"""Tests that data mixing meets each source's target word count."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from starwake.llm import queries
from starwake.llm.mixing import plan_mix
from starwake.llm.recipe import plan_training_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import frame, group_rows, collect_dicts, collect_sorted_tuples


def compute_expected_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sizes.total()
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def assert_meets_targets(
    decisions: list[dict], rows: list[tuple], slack: float
) -> None:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    expected_doc_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert (
        Counter((row["doc_id"], row["size"]) for row in decisions) == expected_doc_sizes
    )
    targets = compute_expected_targets(sizes)
    for source, source_rows in group_rows(decisions, lambda row: row["source"]).items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [float(targets[source])] * len(source_rows)
        )
        assert abs(sum(row["taken"] for row in source_rows) - targets[source]) <= slack
        assert all(0 <= row["taken"] <= 2 * row["size"] for row in source_rows)


def test_sample_mix_meets_targets_and_is_independent_of_partitioning(
    spark, spread, folders
):
    mixed_df = queries.source_mix(spark, folders["sample"])
    assert mixed_df.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert_meets_targets(
        collect_dicts(mixed_df),
        sample_rows(folders["sample"], "documents", "doc_id", "text", "source"),
        0.5,
    )
    assert collect_sorted_tuples(
        queries.source_mix(spread, folders["sample"])
    ) == collect_sorted_tuples(mixed_df)


def test_edge_case_mix_matches_planned_word_counts(spread):
    input_df = with_conflicting_columns(documents(spread, make_edge_case_documents()))
    mix = plan_training_mix(input_df)
    decisions = collect_dicts(mix.decisions())
    mixed_df = mix.documents()
    assert_meets_targets(decisions, make_edge_case_documents(), slack=2.5)
    assert mixed_df.columns == input_df.columns
    planned_counts = Counter()
    actual_counts = Counter()
    for row in decisions:
        planned_counts[row["doc_id"]] += row["taken"]
    for row in collect_dicts(mixed_df):
        actual_counts[row["doc_id"]] += len(split_words(row["text"]))
        assert row["key"] == "extra" and split_words(row["text"])
    assert actual_counts == planned_counts


def test_upsamples_small_source_and_excludes_unweighted_source(spark):
    rows = [(1, " a  b\nc d", "small"), (2, generate_text(1, 16), "other")]
    weights_df = frame(spark, "source string, weight int", [("small", 1)])
    mix = plan_mix(documents(spark, rows), weights_df, total_ratio=0.75, max_epochs=5)
    assert collect_sorted_tuples(mix.documents(), "text") == [
        (" a  b\nc",),
        *[(" a  b\nc d",)] * 3,
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = plan_training_mix(documents(spark, []))
    assert mix.decisions().isEmpty() and mix.documents().isEmpty()
