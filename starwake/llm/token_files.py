"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is range-partitioned and sorted by ``doc_id``. Each partition becomes a shard of three little-endian files:

* ``<shard>.tokens``: all token ids, as uint16 if the vocabulary fits and uint32 otherwise;
* ``<shard>.offsets``: each document's uint64 token offset within the shard, followed by the total token count;
* ``<shard>.documents``: int64 document ids.

``manifest.json`` lists the shards in order, each with its base offset: the total token count of earlier shards. It is
written last, and every task attempt uses a unique file name, so output from failed attempts is never read.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starwake.llm.support.documents import KEY_COLUMNS, document_key
from starwake.llm.support.tokenizing import ID_TYPE, Vocabulary
from starwake.llm.support.workers import (
    bounded_slices,
    split_bytes,
    resolve_file_system,
    flat_bytes,
    ship_package,
)
from starwake.sources.files import Folder, unique_name

MANIFEST = "manifest.json"

_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_TOKENS_PER_READ = 2 << 20


@dataclass(frozen=True)
class Shard:
    """A manifest entry. The last ``without_id`` documents have a null id."""

    name: str
    documents: int
    without_id: int
    tokens: int
    base: int


def write_token_files(
    documents: DataFrame, vocabulary: Vocabulary, path: str
) -> list[Shard]:
    """Tokenize each row's full ``text`` and write the ids in ascending ``doc_id`` order to the shared folder ``path``.

    A null or empty text encodes to just ``end_id``. Null ids sort last, and rows with duplicate ids are all written,
    ordered by text hash. An empty input produces a manifest with no shards. Extra columns are ignored. Raises
    ``FileExistsError`` if the folder already contains a corpus.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = Folder(spark, path)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{folder.path} already holds token files")
    token_type = "<u2" if vocabulary.greatest_id() < 1 << 16 else "<u4"
    keyed_df = documents.select(
        documents["doc_id"].cast("long"), "text", *document_key()
    )
    order_by = [KEY_COLUMNS[0], keyed_df["doc_id"].isNull(), *KEY_COLUMNS[1:]]
    sorted_df = (
        keyed_df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select("doc_id", "text")
    )
    write = partial(
        _write_shard, vocabulary=vocabulary, location=folder.path, token_type=token_type
    )
    stats = sorted(
        sorted_df.mapInArrow(
            write, "name string, documents long, without_id long, tokens long"
        ).collect()
    )
    base_offsets = accumulate((row.tokens for row in stats), initial=0)
    shards = [Shard(*row, base) for row, base in zip(stats, base_offsets)]
    manifest = {
        "token_type": token_type,
        "end_id": vocabulary.end_id,
        "shards": [asdict(shard) for shard in shards],
    }
    if not folder.create_text(MANIFEST, json.dumps(manifest)):
        raise FileExistsError(
            f"another job wrote token files to {folder.path} meanwhile"
        )
    return shards


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``token_ids``.

    Runs one task per shard. Files on a mounted file system are memory-mapped; other stores are read by byte range.
    """
    ship_package(spark)
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(MANIFEST))
    shards = [Shard(**entry) for entry in manifest["shards"]]
    read = partial(
        _read_shards,
        shards=shards,
        location=folder.path,
        token_type=np.dtype(manifest["token_type"]),
    )
    shard_indices = spark.range(0, len(shards), 1, max(len(shards), 1))
    return shard_indices.mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    location: str,
    token_type: str,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, folder = resolve_file_system(location)
    file_system.create_dir(folder)
    name = f"shard-{TaskContext.get().partitionId():08d}-{unique_name()}"
    num_docs = num_null_ids = num_tokens = 0
    with (
        file_system.open_output_stream(f"{folder}/{name}.tokens") as token_file,
        file_system.open_output_stream(f"{folder}/{name}.offsets") as offset_file,
        file_system.open_output_stream(f"{folder}/{name}.documents") as document_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in chain([first_batch], batches):
            document_file.write(np.asarray(batch["doc_id"].fill_null(0), _DOC_ID_TYPE))
            num_docs += len(batch)
            num_null_ids += batch["doc_id"].null_count
            for ids, byte_offsets in map(
                flat_bytes, vocabulary.encode_in_chunks(batch["text"])
            ):
                token_file.write(ids.view(ID_TYPE).astype(token_type))
                offset_file.write(
                    (num_tokens + byte_offsets[1:] // ID_TYPE.itemsize).astype(
                        _OFFSET_TYPE
                    )
                )
                num_tokens += len(ids) // ID_TYPE.itemsize
    yield pa.record_batch(
        {
            "name": [name],
            "documents": [num_docs],
            "without_id": [num_null_ids],
            "tokens": [num_tokens],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch],
    shards: list[Shard],
    location: str,
    token_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_index in batch["id"].to_pylist():
            yield from _read_shard(shards[shard_index], location, token_type)


def _read_shard(
    shard: Shard, location: str, token_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_file_system(location)

    def read_array(suffix: str, dtype: np.dtype, start: int, count: int) -> np.ndarray:
        with file_system.open_input_file(f"{folder}/{shard.name}.{suffix}") as file:
            if file.size() < (start + count) * dtype.itemsize:
                raise OSError(
                    f"{shard.name}.{suffix} is shorter than the manifest says"
                )
            file.seek(start * dtype.itemsize)
            return np.frombuffer(file.read_buffer(count * dtype.itemsize), dtype)

    offsets = read_array("offsets", _OFFSET_TYPE, 0, shard.documents + 1).view("<i8")
    doc_ids = read_array("documents", _DOC_ID_TYPE, 0, shard.documents)
    for doc_slice in bounded_slices(offsets, _TOKENS_PER_READ):
        bounds = offsets[doc_slice.start : doc_slice.stop + 1]
        ids = read_array(
            "tokens", token_type, int(bounds[0]), int(bounds[-1] - bounds[0])
        ).astype(ID_TYPE)
        is_null_id = (
            np.arange(doc_slice.start, doc_slice.stop)
            >= shard.documents - shard.without_id
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[doc_slice], mask=is_null_id),
                "start": shard.base + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": split_bytes(
                    ids, (bounds - bounds[0]) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )
