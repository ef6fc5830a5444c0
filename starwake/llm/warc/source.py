"""The ``warc`` Spark data source.

Whole files are bin-packed into partitions by size. Predicates on the record type and other header columns are pushed
down to the tasks, which evaluate them on each record's headers and skip decoding the blocks of non-matching records.
"""

import io
import logging
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from starwake.llm.support.workers import resolve_file_system, ship_package
from starwake.llm.warc.records import Headers, MalformedArchive, read_records
from starwake.sources.files import Folder

# Maps each string column to the WARC header field it holds.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_OTHER_COLUMNS = {
    "content_length": ("long", pa.int64()),
    "headers": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "http_headers": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
    "file": ("string", pa.string()),
}
_COLUMNS = dict.fromkeys(HEADER_COLUMNS, ("string", pa.string())) | _OTHER_COLUMNS

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096
_FILE_BUFFER_BYTES = 1 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int = 128 << 20,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the records matching ``where`` from one file, or all ``.warc`` and ``.warc.gz`` files under a directory.

    The columns are ``HEADER_COLUMNS``, ``content_length``, ``headers`` (all headers, keyed by lowercase name),
    ``http_headers``, ``payload`` (the raw body of an HTTP message, otherwise the whole block) and ``file``. Missing
    fields are null. If ``payloads`` is false, blocks are not decoded and ``http_headers`` and ``payload`` are null. A
    corrupt file raises an error unless ``skip_damaged`` is set, in which case it is logged and read up to the point of
    corruption. A directory without archives returns no rows.

    Only ``where`` is pushed down. Spark 4.1 keeps one set of pushed predicates per loaded Python data source, so a
    filter pushed down by one query on the result would also drop rows from the next query.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    options = {
        "payloads": payloads,
        "partition_bytes": partition_bytes,
        "skip_damaged": skip_damaged,
    }
    reader = spark.read.format(WarcSource.name()).options(
        **options, tasks=spark.sparkContext.defaultParallelism
    )
    # The last filter is always true but nondeterministic, so the optimizer cannot push later filters past it.
    return (
        reader.load(Folder(spark, path).path)
        .filter(where)
        .filter(F.spark_partition_id() >= 0)
    )


class WarcSource(api.DataSource):
    """WARC data source. Accepts the ``read_warc`` options and ``tasks``, the target partition count for small files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {spark_type}" for name, (spark_type, _) in _COLUMNS.items()
        )

    def reader(self, schema) -> "WarcReader":
        return WarcReader(self.options)


@dataclass
class WarcPartition(api.InputPartition):
    paths: list[str]


class WarcReader(api.DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._tasks = int(options.get("tasks", 1))
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate for predicate in filters if _compile_header_filter(predicate)
        ]
        return [
            predicate for predicate in filters if not _compile_header_filter(predicate)
        ]

    def partitions(self) -> list[WarcPartition]:
        archives = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        target_bytes = min(
            self._partition_bytes, sum(file.size for file in archives) / self._tasks
        )
        partitions, current_bytes = [WarcPartition([])], 0
        for file in archives:
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for headers, block in self._records(path):
                fields = [
                    _get_header_value(headers, column)
                    for column in (*HEADER_COLUMNS, "content_length")
                ]
                rows.append(
                    (
                        *fields,
                        list(headers.items()),
                        *_split_http_block(headers, block),
                        path,
                    )
                )
                batch_bytes += len(block or b"")
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield _to_record_batch(rows)
                    rows, batch_bytes = [], 0
        if rows:
            yield _to_record_batch(rows)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, path = resolve_file_system(self._location)
        if (root := filesystem.get_file_info(path)).is_file:
            return [root]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        visible_files = [
            file
            for file in entries
            if file.is_file and not re.search("/[._]", file.path[len(path) :])
        ]
        return [
            file for file in visible_files if file.path.endswith((".warc", ".warc.gz"))
        ]

    def _records(self, path: str) -> Iterator[tuple[Headers, bytes | None]]:
        header_filters = [
            _compile_header_filter(predicate) for predicate in self._filters
        ]
        filesystem, _ = resolve_file_system(self._location)
        with io.BufferedReader(
            filesystem.open_input_file(path), _FILE_BUFFER_BYTES
        ) as file:
            try:
                yield from read_records(
                    file,
                    lambda headers: all(matches(headers) for matches in header_filters),
                    self._payloads,
                )
            except MalformedArchive as error:
                if not self._skip_damaged:
                    raise MalformedArchive(f"{path}: {error}") from error
                logging.getLogger(__name__).warning(
                    "Skipping the rest of %s: %s", path, error
                )


def _compile_header_filter(predicate: api.Filter) -> Callable[[Headers], bool] | None:
    """Compile a predicate into a header filter with SQL null semantics, or return None if it cannot be pushed down."""
    negated = isinstance(predicate, api.Not)
    inner = predicate.child if negated else predicate
    if type(inner) not in (*_COMPARISONS, api.IsNull, api.IsNotNull):
        return None
    column = ".".join(inner.attribute)
    if (
        column not in (*HEADER_COLUMNS, "content_length")
        or isinstance(inner, api.In)
        and None in inner.value
    ):
        return None
    if isinstance(inner, (api.IsNull, api.IsNotNull)):
        return lambda headers: (_get_header_value(headers, column) is None) == (
            isinstance(inner, api.IsNull) != negated
        )
    compare = _COMPARISONS[type(inner)]
    return (
        lambda headers: (value := _get_header_value(headers, column)) is not None
        and compare(value, inner.value) != negated
    )


def _get_header_value(headers: Headers, column: str) -> str | int | None:
    return (
        int(headers["content-length"])
        if column == "content_length"
        else headers.get(HEADER_COLUMNS[column])
    )


def _split_http_block(
    headers: Headers, block: bytes | None
) -> tuple[str | None, bytes | None]:
    if block is None or not headers.get("content-type", "").lower().startswith(
        "application/http"
    ):
        return None, block
    http_headers, *body = _END_OF_HTTP_HEADERS.split(block, maxsplit=1)
    return http_headers.decode("latin-1"), b"".join(body)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(_COLUMNS.items(), zip(*rows))
    return pa.record_batch(
        {
            name: pa.array(values, arrow_type)
            for (name, (_, arrow_type)), values in columns
        }
    )
