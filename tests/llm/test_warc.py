"""Test WARC round trips, predicate pushdown on headers and corruption detection. The corrupt files are synthetic."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from starwake.llm import queries
from starwake.llm.warc.archive import read_archived_pages, write_warc
from starwake.llm.warc.records import (
    MalformedArchive,
    compress_gzip_member,
    read_records,
    serialize_record,
)
from starwake.llm.warc.source import read_warc
from tests.llm.corpus import generate_text, sample_rows, with_conflicting_columns
from tests.support.rows import frame, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)

BLOCKS = {
    "warcinfo": b"",
    "resource": generate_text(1, 30_000).encode(),
    "metadata": b"WARC/1.1\r\n\r\n\x1f\x8b",
}
RECORDS = [
    serialize_record({"WARC-Type": kind, "X-Note": "a\r\nb"}, block)
    for kind, block in BLOCKS.items()
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(
        compress_gzip_member(record, 6) for record in RECORDS
    ),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def reference_listing(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(
            payloads, key=lambda page: (page[0] is not None, page)
        )
    }
    listing = []
    for page_id, payload in payloads:
        type_and_ref = (
            ("revisit", canonical_ids[payload])
            if len(payload) >= 1000 and canonical_ids[payload] != page_id
            else ("response", None)
        )
        listing.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return sorted(
        listing, key=lambda row: [(value is not None, value) for value in row]
    )


def test_sample_data_round_trips(spark, folders):
    expected = reference_listing(
        sample_rows(folders["large"], "pages", "page_id", "html")
    )
    assert (
        collect_sorted_tuples(queries.warc_round_trip(spark, folders["large"]))
        == expected
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_edge_case_pages_round_trip(spread, tmp_path, gzip_level):
    large, small = "é" * 500, "x" * 999
    htmls = [
        large,
        small,
        None,
        large,
        small,
        "",
        "\r\n\r\nWARC/1.1\r\n",
        generate_text(2, 400_000),
        large,
    ]
    pages = [
        (page_id, [None, "http://a/\r\nb: ü"][page_id % 2], html)
        for page_id, html in enumerate(htmls)
    ]
    pages += [pages[0], pages[-1], (None, None, large)]
    input_df = with_conflicting_columns(frame(spread, PAGE_SCHEMA, pages))
    file_names = write_warc(
        input_df, str(tmp_path), NOON, file_bytes=900, gzip_level=gzip_level
    )
    (tmp_path / ".pages-of-a-lost-attempt.warc").write_bytes(b"cut off")
    assert len(file_names) > 4
    assert collect_sorted_tuples(
        read_archived_pages(spread, str(tmp_path))
    ) == reference_listing([page[::2] for page in pages])
    content = b"".join((tmp_path / name).read_bytes() for name in file_names)
    assert (gzip.decompress(content) if gzip_level else content).count(
        large.encode()
    ) == 2


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(frame(spark, PAGE_SCHEMA, []), str(tmp_path / "new"), NOON) == []
    assert read_archived_pages(spark, str(tmp_path / "new")).isEmpty()


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("kinds", [BLOCKS, ["metadata"], ["warcinfo", "resource"], []])
def test_reads_matching_records_from_any_layout(layout, kinds):
    for with_blocks in (True, False):
        records = read_records(
            io.BytesIO(LAYOUTS[layout]),
            lambda headers: headers["warc-type"] in kinds,
            with_blocks,
        )
        actual = [(headers["x-note"], block) for headers, block in records]
        assert actual == [
            ("a%0D%0Ab", BLOCKS[kind] if with_blocks else None) for kind in kinds
        ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("with_blocks", [True, False])
def test_truncated_file_raises_malformed_archive(layout, with_blocks):
    for length in (15, len(LAYOUTS[layout]) // 2):
        with pytest.raises(MalformedArchive):
            list(
                read_records(
                    io.BytesIO(LAYOUTS[layout][:length]), lambda _: True, with_blocks
                )
            )


def test_parses_folded_and_repeated_headers():
    record = b"WARC/1.0\nX-A: one\n two\nx-a: three\nContent-Length: 0\n\n\n\n"
    assert (
        next(read_records(io.BytesIO(record), lambda _: True, True))[0]["x-a"]
        == "one two, three"
    )


def test_corrupt_payload_is_detected_unless_filtered_out(spark, tmp_path):
    content = bytearray(LAYOUTS["members with lengths"])
    content[len(content) // 2 : len(content) // 2 + 50] = bytes(50)
    (tmp_path / "damaged.warc.gz").write_bytes(content)
    metadata_df = read_warc(spark, str(tmp_path), where="record_type = 'metadata'")
    assert collect_sorted_tuples(metadata_df, "payload") == [(BLOCKS["metadata"],)]
    with pytest.raises(PythonException, match="damaged.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path), skip_damaged=True), "record_type"
    ) == [("warcinfo",)]


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    uris = [None, "http://a/x", "http://b/y"]
    record_headers = [
        {"WARC-Type": kind, "WARC-Target-URI": uri}
        for kind in ("a", "bb")
        for uri in uris
    ]
    records = [
        serialize_record(headers, headers["WARC-Type"].encode())
        for headers in record_headers
    ]
    (tmp_path / "some.warc").write_bytes(b"".join(records))
    columns = ("record_type", "target_uri", "payload")
    unfiltered_df = spark.createDataFrame(
        read_warc(spark, str(tmp_path)).drop("headers").toArrow()
    )
    for condition in (
        "record_type IN ('a', 'c') AND target_uri != 'http://a/x'",
        "target_uri IS NULL AND content_length > 1",
        "target_uri LIKE 'http://%' AND target_uri NOT LIKE '%y' AND length(payload) = 2",
        "record_type NOT IN ('a', NULL) OR target_uri LIKE '%b/%'",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), where=condition)
        assert (
            collect_sorted_tuples(pushdown_df, *columns)
            == collect_sorted_tuples(unfiltered_df.filter(condition), *columns)
            != []
        )


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "some.warc").write_bytes(LAYOUTS["plain"])
    records_df = read_warc(spark, str(tmp_path)).select("record_type")
    union_df = records_df.filter("record_type = 'metadata'").union(
        records_df.filter("record_type = 'resource'")
    )
    assert collect_sorted_tuples(union_df) == [("metadata",), ("resource",)]
    assert records_df.count() == len(RECORDS)
