"""Deduplicate runs of lines across a corpus, keeping the first occurrence.

Each line is trimmed and hashed to a 64-bit id. A unique line cannot be part of a duplicate run, so the suffix array
contains only the spans of repeated lines between unique lines, and only the first occurrence of each span. Its longest
common prefix (LCP) intervals give the maximal runs that also start earlier, either in a document with a lower id or
earlier in the same document. The text is read twice and joined once; all other steps operate on ids only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.support.documents import (
    KEY_COLUMNS,
    NON_SPACE,
    document_key,
    evaluate_once,
    keyed_rows,
)
from starwake.llm.support.ordering import with_monotonic_id
from starwake.llm.support.suffix_array import longest_earlier_matches
from starwake.operators.joins import filter_by_keys
from starwake.sources.scratch import Materializer, materialize, scratch_tables

# Matches a newline followed by a non-blank line.
_LINE_BREAK = rf"\n(?=[\x20\x09\x0B-\x0D]*+{NON_SPACE})"
_WHITE_SPACE = " \t\n\v\f\r"
_POSITION_COLUMNS = [*KEY_COLUMNS, "first_line"]


def remove_repeated_lines(
    documents: DataFrame,
    min_chars: int = 1,
    min_lines: int = 1,
    runs_column: str = "removed_runs",
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus.

    By default, duplicate runs of any length are removed. Set ``min_chars`` or ``min_lines`` to retain shorter runs.

    ``text`` is replaced, and ``runs_column`` lists each removed maximal run as ``first_line`` and exclusive
    ``end_line``; runs may overlap. Blank lines are not counted and are kept or removed with the preceding line. The
    first occurrence of each line is always kept.

    A fully duplicated document keeps its row, with empty text. Null and empty texts are unchanged. Null ids sort last,
    and different texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document and get the same result. Empty input returns no rows. Other columns pass through regardless of name,
    except that an existing ``runs_column`` is overwritten.
    """
    if min_chars < 1 or min_lines < 1:
        raise ValueError("min_chars and min_lines must be positive")
    with scratch_tables(documents.sparkSession) as keep:
        spans = _find_repeated_spans(documents, min_chars, min_lines, keep)
        distinct_spans = keep(_first_occurrences(spans))
        duplicate_spans = spans.join(
            distinct_spans, _POSITION_COLUMNS, "anti"
        ).selectExpr(*_POSITION_COLUMNS, "first_line + size(symbols) AS end_line")
        duplicate_runs = duplicate_spans.union(
            _maximal_runs(
                distinct_spans,
                longest_earlier_matches(distinct_spans, keep),
                min_chars,
                min_lines,
            )
        )
        sorted_runs = F.sort_array(F.collect_list(F.struct("first_line", "end_line")))
        runs = materialize(
            duplicate_runs.groupBy(*KEY_COLUMNS).agg(sorted_runs.alias("runs"))
        )
    deduplicated_text = evaluate_once(
        F.split("row.text", _LINE_BREAK),
        lambda lines: _text_outside_runs(lines, F.col("runs")),
    )
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField(runs_column, F.coalesce("runs", F.array()))
    )
    return (
        keyed_rows(documents)
        .join(runs, KEY_COLUMNS, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_repeated_spans(
    documents: DataFrame, min_chars: int, min_lines: int, keep: Materializer
) -> DataFrame:
    """Return the maximal spans of consecutive non-unique lines that meet ``min_chars`` and ``min_lines``.

    ``symbols`` holds a span's line ids, and ``sizes`` holds the line lengths in characters.
    """
    trimmed_lines = F.transform(
        F.split("text", _LINE_BREAK), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    hashed_lines = F.transform(
        trimmed_lines,
        lambda line: F.struct(
            F.xxhash64(line).alias("id"), F.length(line).alias("size")
        ),
    )
    document_lines = keep(
        documents.select(*document_key(), hashed_lines.alias("lines")).distinct()
    )
    lines = document_lines.selectExpr(
        *KEY_COLUMNS, "posexplode(lines) AS (line, it)"
    ).selectExpr(*KEY_COLUMNS, "line", "it.*")
    repeated_ids = (
        lines.filter("size > 0").groupBy("id").count().filter("count > 1").select("id")
    )

    span_id = F.col("line") - F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("line")
    )
    by_span = (
        filter_by_keys(lines, repeated_ids)
        .withColumn("stretch", span_id)
        .groupBy(*KEY_COLUMNS, "stretch")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "id", "size")))
    spans = by_span.agg(sorted_lines.alias("lines"), F.sum("size").alias("size"))
    eligible_spans = spans.filter(f"size >= {min_chars} AND size(lines) >= {min_lines}")
    return keep(
        eligible_spans.selectExpr(
            *KEY_COLUMNS,
            "lines[0].line AS first_line",
            "lines.id AS symbols",
            "lines.size AS sizes",
        )
    )


def _first_occurrences(spans: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct span, with a ``sequence`` number that increases in corpus order."""
    distinct_spans = spans.groupBy("symbols", "sizes").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
    )
    return with_monotonic_id(
        distinct_spans.select("place.*", "symbols", "sizes"),
        _POSITION_COLUMNS,
        "sequence",
    )


def _maximal_runs(
    distinct_spans: DataFrame, matches: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Return document line ranges for matches that meet the size thresholds and extend past the previous match."""
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("offset", "length", F.expr("offset + length AS end")))
    )
    is_maximal = "it.end > coalesce(get(matches, number - 1).end, 0)"
    # Lines are never empty, so summing the first min_chars lines is enough to check the character threshold.
    char_count_expr = f"aggregate(slice(sizes, it.offset + 1, least(it.length, {min_chars})), 0L, (total, size) -> total + size)"
    runs_expr = f"filter(matches, (it, number) -> {is_maximal} AND it.length >= {min_lines} AND {char_count_expr} >= {min_chars})"
    matched_spans = distinct_spans.join(
        matches.groupBy("sequence").agg(sorted_matches.alias("matches")), "sequence"
    )
    return matched_spans.selectExpr(
        *_POSITION_COLUMNS, f"inline({runs_expr})"
    ).selectExpr(
        *KEY_COLUMNS,
        "first_line + offset AS first_line",
        "first_line + end AS end_line",
    )


def _text_outside_runs(lines: Column, runs: Column) -> Column:
    """Rebuild the text from the lines not covered by any run."""
    gaps = F.zip_with(
        F.array_prepend(runs["end_line"], 0),
        F.array_append(runs["first_line"], F.size(lines)),
        lambda start, end: F.slice(lines, start + 1, F.greatest(end - start, F.lit(0))),
    )
    return F.array_join(F.flatten(gaps), "\n")
