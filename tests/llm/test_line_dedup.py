"""Tests for the suffix array and line deduplication against brute-force reference implementations."""

import os
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from starwake.llm import queries, recipe
from starwake.llm.line_dedup import remove_repeated_lines
from starwake.llm.support.suffix_array import (
    longest_earlier_matches,
    build_suffix_array,
    with_lcp,
)
from starwake.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import collect_sorted_tuples


def shared(left: list, right: list) -> int:
    return len(os.path.commonprefix([left, right]))


def brute_force_dedup_lines(
    rows: list[tuple], min_chars: int, min_lines: int
) -> list[tuple]:
    """Deduplicate lines by comparing the suffix starting at each line with those at its earlier occurrences."""
    seen_suffixes, results = defaultdict(list), []
    for doc_id, text in sorted(rows):
        lines = []
        for line in text.split("\n"):
            if lines and not line.encode().strip():
                lines[-1] += f"\n{line}"
            else:
                lines.append(line)
        contents, removed = [line.encode().strip().decode() for line in lines], set()
        for offset, content in enumerate(contents):
            length = max(
                (
                    shared(contents[offset:], suffix)
                    for suffix in seen_suffixes[content]
                ),
                default=0,
            )
            if (
                content
                and length >= min_lines
                and sum(map(len, contents[offset : offset + length])) >= min_chars
            ):
                removed.update(range(offset, offset + length))
            seen_suffixes[content].append(contents[offset:])
        results.append(
            (
                doc_id,
                "\n".join(
                    line for offset, line in enumerate(lines) if offset not in removed
                ),
            )
        )
    return results


def repetitive_sequences(spark):
    """Return a DataFrame of two-symbol sequences and all their (suffix, sequence, offset) tuples in input order."""
    rng = random.Random(1)
    sequences = [rng.choices([-5, 7], k=rng.randint(1, 14)) for _ in range(30)] + [
        [7] * 16,
        [7] * 16,
        [7, -5] * 7,
    ]
    suffixes = [
        (seq[offset:], seq_id, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    ]
    return (
        spark.createDataFrame(
            list(enumerate(sequences)), "sequence long, symbols array<long>"
        ),
        suffixes,
    )


@pytest.mark.parametrize("head", [1, 3, 16])
def test_suffix_array_is_sorted_with_correct_lcp(spread, head):
    sequences_df, suffixes = repetitive_sequences(spread)
    adjacent_pairs = enumerate(pairwise([([],), *sorted(suffixes)]))
    expected = [
        (slot, *position, shared(prev, suffix))
        for slot, ((prev, *_), (suffix, *position)) in adjacent_pairs
    ]
    result_df = with_lcp(
        build_suffix_array(sequences_df, materialize, head), sequences_df, head
    )
    assert (
        collect_sorted_tuples(result_df, "slot", "sequence", "offset", "lcp")
        == expected
    )


def test_finds_matches_in_intervals_spanning_partitions(spread):
    sequences_df, suffixes = repetitive_sequences(spread)
    longest_matches = [
        (
            *position,
            max((shared(suffix, earlier) for earlier, *_ in suffixes[:i]), default=0),
        )
        for i, (suffix, *position) in enumerate(suffixes)
    ]
    result_df = longest_earlier_matches(sequences_df, materialize, head=8)
    assert collect_sorted_tuples(result_df) == [
        match for match in longest_matches if match[-1]
    ]


@pytest.mark.parametrize(("min_chars", "min_lines"), [(9, 1), (1, 5)])
def test_removes_only_later_occurrences_of_repeated_runs(spread, min_chars, min_lines):
    rng = random.Random(min_chars)
    lines = ["a", "bb", " bb\r", "cccc", "", " "]
    texts = [
        rng.choices([*lines, f"only {i}"], k=rng.randint(1, 16)) for i in range(120)
    ]
    rows = [(rng.randrange(10**9), "\n".join(text)) for text in texts + [texts[0]] * 60]
    result_df = remove_repeated_lines(documents(spread, rows), min_chars, min_lines)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text"
    ) == brute_force_dedup_lines(rows, min_chars, min_lines)


def test_sample_matches_brute_force(spark, folders):
    rows = sample_rows(folders["sample"], "documents", "doc_id", "text")
    result = collect_sorted_tuples(
        queries.deduplicated_lines(spark, folders["sample"]), "doc_id", "text"
    )
    assert result == brute_force_dedup_lines(rows, 1, 1) != sorted(rows)


def test_sample_matches_brute_force_with_custom_min_chars(spark, folders):
    rows = sample_rows(folders["sample"], "documents", "doc_id", "text")
    result = collect_sorted_tuples(
        remove_repeated_lines(documents(spark, rows), min_chars=50), "doc_id", "text"
    )
    assert result == brute_force_dedup_lines(rows, 50, 1) != sorted(rows)


def test_keeps_only_first_occurrence_of_short_lines(spark, tmp_path):
    # A synthetic 30-character footer.
    footer = "All rights reserved by Kamiro."
    rows = [
        (doc_id, f"above {doc_id}\n{footer}\nbelow {doc_id}") for doc_id in range(40)
    ]
    rows += [(40, "Twice.\nfirst"), (41, "second\nTwice.")]
    without_footer = [
        (doc_id, f"above {doc_id}\nbelow {doc_id}") for doc_id in range(1, 40)
    ]
    result_df = recipe.drop_repeated_lines(spark, documents(spark, rows), str(tmp_path))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        rows[0],
        *without_footer,
        rows[40],
        (41, "second"),
    ]


def test_edge_case_rows_are_unchanged_except_later_duplicate(spark):
    input_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    result_df = remove_repeated_lines(input_df)
    assert result_df.columns == [*input_df.columns, "removed_runs"]
    unchanged_df = result_df.filter("size(removed_runs) = 0").drop("removed_runs")
    assert collect_sorted_tuples(unchanged_df) == collect_sorted_tuples(
        input_df.filter("NOT doc_id <=> 2")
    )
    assert collect_sorted_tuples(
        result_df.filter("doc_id = 2"), "text", "inline(removed_runs)"
    ) == [("", 0, 1)]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
