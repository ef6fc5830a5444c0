"""Write pages to WARC files, deduplicating large payloads, and list the pages in existing archives."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.llm.support.workers import resolve_file_system, ship_package
from starwake.llm.warc.records import compress_gzip_member, serialize_record
from starwake.llm.warc.source import read_warc
from starwake.sources.files import Folder, unique_name
from starwake.sources.scratch import Materializer, materialize, scratch_tables

PAGE_ID_FIELD = "Page-ID"

# The standard WARC profile for a revisit record whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_SIZE = 256


def write_warc(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    gzip_level: int | None = 4,
) -> list[str]:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new files in the shared directory ``path``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the highest ID becomes a response record, and the others become revisit records that refer to it. Smaller
    payloads are always responses. Files roll over at ``file_bytes`` and are uncompressed if ``gzip_level`` is None.
    Tasks write hidden files, and only those from successful attempts are committed. Returns the committed file names.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null ID is omitted and sorts lowest.
    Rows that match on all three columns produce identical records. Empty input writes no files. Other columns are
    ignored.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    location = Folder(spark, path).path
    filesystem, directory = resolve_file_system(location)
    filesystem.create_dir(directory)
    write_partition = partial(
        _write_files, location=location, file_bytes=file_bytes, gzip_level=gzip_level
    )
    with scratch_tables(spark) as materializer:
        staged_df = materializer(
            _records(pages_df, captured_at, min_revisit_bytes, materializer).mapInArrow(
                write_partition, "name string"
            )
        )
        return [
            row.name
            for row in staged_df.mapInArrow(
                partial(_commit_files, location=location), staged_df.schema
            ).collect()
        ]


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and
    SHA-1 are computed from the stored payload. A revisit takes both from its original response, whose page ID is in
    ``refers_to``. All three are null for a revisit whose response is missing from the archives.
    """
    page_id = F.col("headers")[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id")
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = F.sha1("payload").alias("payload_digest")
    warc_df = read_warc(spark, path, where="record_type IN ('response', 'revisit')")
    records_df = materialize(
        warc_df.select(page_id, size, digest, "record_type", "record_id", "refers_to")
    )
    responses_df = records_df.filter("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    ).distinct()
    revisits_df = records_df.filter("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved_df = revisits_df.join(materialize(originals_df), "record_id", "left")
    return (
        responses_df.withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(resolved_df)
        .drop("record_id")
    )


def _records(
    pages_df: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int,
    keep: Materializer,
) -> DataFrame:
    """Build each page's WARC header ``fields``, ``payload`` (empty for revisits) and original payload ``size``."""
    payloads_df = pages_df.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"size": F.length("payload"), "digest": F.sha1("payload")})
    captures_df = payloads_df.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "digest")))
    )
    by_digest = captures_df.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals_df = by_digest.agg(
        F.count("*").alias("copies"),
        F.max(F.struct("page_id", "record_id", "url")).alias("original"),
    )
    joined_df = captures_df.join(
        keep(originals_df.filter("copies > 1").drop("copies")), "digest", "left"
    )

    is_revisit = F.col("original.record_id") != F.col("record_id")
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    return joined_df.select(
        F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            "fields"
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        "size",
    )


def _record_id(name: Column) -> Column:
    """Build a deterministic name-based UUID, so that task retries write the same IDs."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    location: str,
    file_bytes: int,
    gzip_level: int | None,
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = resolve_file_system(location)
    records = chain.from_iterable(
        _serialize_records(batch, gzip_level) for batch in batches
    )
    for first_record in records:
        name = f"pages-{unique_name()}.warc" + ("" if gzip_level is None else ".gz")
        with filesystem.open_output_stream(
            f"{directory}/.{name}", compression=None, buffer_size=1 << 20
        ) as file:
            bytes_written = file.write(first_record)
            while bytes_written < file_bytes and (record := next(records, None)):
                bytes_written += file.write(record)
        yield pa.record_batch({"name": [name]})


def _commit_files(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Rename hidden staging files to their final names. Idempotent: a retry skips files that are already committed."""
    filesystem, directory = resolve_file_system(location)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if not filesystem.get_file_info(f"{directory}/{name}").is_file:
                filesystem.move(f"{directory}/.{name}", f"{directory}/{name}")
        yield batch


def _serialize_records(
    batch: pa.RecordBatch, gzip_level: int | None
) -> Iterator[bytes]:
    for start in range(0, len(batch), _BATCH_SIZE):
        for row in batch[start : start + _BATCH_SIZE].to_pylist():
            record = serialize_record(
                row["fields"], _HTTP_HEADERS % row["size"] + row["payload"]
            )
            yield (
                record
                if gzip_level is None
                else compress_gzip_member(record, gzip_level)
            )
