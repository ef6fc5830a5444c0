"""Test that encoding, packing and token files exactly reproduce the token IDs from whole-text tokenization."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwake.llm import queries
from starwake.llm.packing import WindowCapacityIndex, pack, assemble_sequences
from starwake.llm.support.tokenizing import Vocabulary, encode_documents
from starwake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import frame, group_rows, collect_dicts, collect_sorted_tuples

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

FRAGMENTS = [
    *" \t\n'.,-sAΣßİé9 \u0085́ 　語😀",
    " ",
    " ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary.from_file(name, end_id=1)


@cache
def tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def reference_token_ids(vocab: Vocabulary, text: str | None) -> bytes:
    ids = tokenizer(vocab.definition).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, vocab.end_id], "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    encoded = vocabulary(name).encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert encoded.to_pylist() == [
        reference_token_ids(vocabulary(name), text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(vocabulary(BYTE_LEVEL).definition) | {
        "normalizer": {"type": "Prepend", "prepend": "#"}
    }
    vocab = Vocabulary(json.dumps(definition), 1)
    assert vocab.encode(pa.array(["a b", None])).to_pylist() == [
        reference_token_ids(vocab, t) for t in ("a b", None)
    ]


def test_token_ids_stay_aligned_with_documents_in_multi_chunk_batch(spark):
    texts = [generate_text(seed, 20_000) for seed in range(3)]
    vocab = vocabulary(BYTE_LEVEL)
    checksums = [zlib.crc32(reference_token_ids(vocab, text)) for text in texts]
    encoded_df = encode_documents(
        documents(spark, enumerate(texts * 15), partitions=1), vocab
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "crc32(token_ids)") == list(
        enumerate(checksums * 15)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_capacity_index_selects_best_fit_window(case):
    size, lengths = case
    index, remaining = WindowCapacityIndex(size), {}
    for length in lengths:
        best_fit = min(
            (capacity for capacity in remaining.values() if capacity >= length),
            default=size,
        )
        window_id, offset = index.place(length)
        assert remaining.get(window_id, size) == best_fit == size - offset
        remaining[window_id] = best_fit - length


def assert_contiguous(pieces: list[dict], window: int) -> None:
    for sequence_pieces in group_rows(
        pieces, lambda piece: piece["sequence_id"]
    ).values():
        offsets, lengths = zip(
            *sorted((piece["offset"], piece["length"]) for piece in sequence_pieces)
        )
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= window


def test_sample_data_is_packed_losslessly_with_little_padding(spark, folders):
    pieces = collect_dicts(queries.packed_pieces(spark, folders["sample"]))
    assert_contiguous(pieces, 2048)
    by_document = group_rows(pieces, lambda piece: piece["doc_id"])
    for doc_id, text in sample_rows(folders["sample"], "documents", "doc_id", "text"):
        ids = np.frombuffer(reference_token_ids(vocabulary(BYTE_LEVEL), text), "<u4")
        chunks = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        actual = sorted(
            (p["start"], p["length"], p["ids_crc32"], p["doc_tokens"])
            for p in by_document[doc_id]
        )
        assert actual == [
            (start, len(chunk), zlib.crc32(chunk), len(ids)) for start, chunk in chunks
        ]
    assert sum(piece["length"] for piece in pieces) > 0.99 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(spark, spread):
    def pack_documents(session, num_partitions):
        input_df = with_conflicting_columns(
            documents(session, make_edge_case_documents(), num_partitions)
        )
        return pack(
            with_conflicting_columns(
                encode_documents(input_df, vocabulary(BYTE_LEVEL))
            ),
            100,
            documents_per_group=4,
        )

    pieces = collect_dicts(pack_documents(spread, 5))
    assert_contiguous(pieces, 100)
    encoded_docs = [
        (doc_id, reference_token_ids(vocabulary(BYTE_LEVEL), text))
        for doc_id, text, _ in make_edge_case_documents()
    ]
    expected = Counter(
        (doc_id, offset // 4, ids[offset : offset + 400])
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), 400)
    )
    assert (
        Counter(
            (piece["doc_id"], piece["start"], piece["token_ids"]) for piece in pieces
        )
        == expected
    )
    assert sorted(map(str, collect_dicts(pack_documents(spark, 1)))) == sorted(
        map(str, pieces)
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (doc_id, np.full(length, doc_id, "<u4").tobytes())
        for doc_id, length in {1: 6, 2: 4, 3: 1, 4: 0}.items()
    ]
    sequences_df = assemble_sequences(
        pack(frame(spark, "doc_id bigint, token_ids binary", [*rows, (5, None)]), 8),
        8,
        pad_id=9,
    )
    actual = [
        (ids, np.frombuffer(tokens, "<u4").tolist())
        for ids, tokens in collect_sorted_tuples(sequences_df, "doc_ids", "token_ids")
    ]
    assert actual == [([1, 3], [1, 1, 1, 1, 1, 1, 3, 9]), ([2], [2, 2, 2, 2])]


def test_sample_data_round_trips_through_token_files(spread, folders):
    rows = sorted(sample_rows(folders["sample"], "documents", "doc_id", "text"))
    encoded_docs = [
        reference_token_ids(vocabulary(WORD_LEVEL), text) for _, text in rows
    ]
    starts = accumulate((len(ids) // 4 for ids in encoded_docs), initial=0)
    expected = [
        (row[0], start, len(ids) // 4, zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, encoded_docs)
    ]
    assert (
        collect_sorted_tuples(queries.token_file_index(spread, folders["sample"]))
        == expected
    )


@pytest.mark.parametrize(("end_id", "token_type"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_produce_memory_mappable_token_files(
    spread, tmp_path, end_id, token_type
):
    vocab = Vocabulary.from_file(WORD_LEVEL, end_id)
    output_dir = tmp_path / "a folder"
    shards = write_token_files(
        with_conflicting_columns(documents(spread, make_edge_case_documents())),
        vocab,
        str(output_dir),
    )
    (output_dir / "shard-00000000-of-a-lost-attempt.tokens").write_bytes(b"stale")
    actual = sorted(
        collect_dicts(read_token_files(spread, str(output_dir))),
        key=lambda row: row["start"],
    )

    expected = Counter(
        (doc_id, reference_token_ids(vocab, text))
        for doc_id, text, _ in make_edge_case_documents()
    )
    assert Counter((row["doc_id"], row["token_ids"]) for row in actual) == expected
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    tokens = np.concatenate(
        [np.memmap(output_dir / f"{shard.name}.tokens", token_type) for shard in shards]
    )
    starts = np.concatenate(
        [
            shard.base + np.memmap(output_dir / f"{shard.name}.offsets", "<u8")[:-1]
            for shard in shards
        ]
    )
    assert len(shards) > 1 and starts.tolist() == [row["start"] for row in actual]
    assert [ids.astype("<u4").tobytes() for ids in np.split(tokens, starts[1:])] == [
        row["token_ids"] for row in actual
    ]


def test_empty_input_produces_no_pieces_or_shards(spark, tmp_path):
    empty_df = documents(spark, [])
    vocab = vocabulary(WORD_LEVEL)
    assert pack(encode_documents(empty_df, vocab)).isEmpty()
    assert write_token_files(empty_df, vocab, str(tmp_path)) == []
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, vocab, str(tmp_path))
