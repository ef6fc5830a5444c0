"""Tokenization using a ``tokenizers`` JSON file. Token ids are serialized as little-endian uint32 bytes."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwake.llm.support.workers import (
    split_bytes,
    flat_bytes,
    ship_package,
    text_chunks,
)

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2 << 20
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 2048
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXTS = [
    "It's one of the 12 345 words,  in a line. \n\n Ünï ́x   ΑΣ 'll - end ",
    " a\tb c",
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and end-of-document id. Spark sends it to tasks, so they need no file access."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Load ``filename`` from ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def greatest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Tokenize each text without truncation and append ``end_id``. Nulls are treated as empty strings."""
        return pa.chunked_array(
            self.encode_in_chunks(texts), pa.binary()
        ).combine_chunks()

    def encode_in_chunks(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the result of ``encode`` in chunks, so that worker memory does not grow with Spark's batch size."""
        encoder = _get_encoder(self.definition)
        end_id_bytes = np.array(self.end_id, ID_TYPE).tobytes()
        for chunk in text_chunks(texts, _CHUNK_BYTES):
            yield pc.binary_join_element_wise(
                encoder.encode(chunk).cast(pa.binary()), end_id_bytes, b""
            )
            # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and binary ``token_ids`` for each row. A null or empty text encodes to just ``end_id``."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return chain.from_iterable(map(vocabulary.encode_in_chunks, batches))

    return documents.select("doc_id", token_ids("text").alias("token_ids"))


class _CachingEncoder:
    """Tokenizes each distinct word once and caches the result, since most words in a corpus are repeats.

    Texts are split at word boundaries, as common pre-tokenizers do anyway. If splitting changes the token ids of the
    probe texts, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.large_binary())
        added_token_texts = [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array(_PROBE_TEXTS + added_token_texts)
        self._cuts_at_words = self._by_word(probe_texts).equals(
            self._whole(probe_texts)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._by_word(texts)
            if self._cuts_at_words
            else self._whole(texts.fill_null(""))
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            strings = (
                texts[start : start + _WORDS_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    strings.tolist(), add_special_tokens=False
                )
            ]
            offsets = np.cumsum([0, *map(len, ids)]) * ID_TYPE.itemsize
            chunks.append(
                split_bytes(np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets)
            )
        return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()

    def _by_word(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flat_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flat_bytes(self._ids_of(words.dictionary).take(words.indices))
        return split_bytes(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. The cache fills without eviction, since frequent words appear early."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._whole(new_words)])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, at spaces after a visible character, and at commas and periods after an ASCII
    letter. Outside ASCII, only U+00C0 to U+07FF are treated as visible.
    """
    is_visible_end = (data > 0x20) & (data < 0x7F)
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & (data[1:] == 0x20)
    punctuation_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation_offsets] = _IS_ASCII_LETTER[data[punctuation_offsets - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this Python worker's shared encoder, so that the word cache is reused across tasks."""
    return _CachingEncoder(definition)
