"""Preprocess texts into network inputs: word tokens, character n-grams and sliding windows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwake.llm.support.workers import split_bytes, expand_counts, flat_bytes

PADDING = -1

_NGRAM_SIZES = range(3, 7)
_SPACE = 0x20
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead byte to sequence length, for Latin-1 punctuation, punctuation and symbols from U+2000, and emoji.
_SEPARATORS = {0xC2: 2, 0xE2: 3, 0xF0: 4}


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded lowercase word tokens. Text ``i`` is ``distinct[sequence[bounds[i]:bounds[i + 1]]]``.

    Each word has a trailing space.
    """

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        normalized = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())).fill_null(""), "", " "
        )
        data, text_offsets = flat_bytes(normalized)
        in_word = _IS_WORD_BYTE[data]
        for lead_byte, length in _SEPARATORS.items():
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        after_word = np.roll(in_word, 1) & ~in_word
        joined = np.where(in_word, data, np.uint8(_SPACE))[in_word | after_word]
        words = split_bytes(
            joined, np.append(0, np.flatnonzero(joined == _SPACE) + 1)
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.flatnonzero(after_word).searchsorted(text_offsets),
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield parallel arrays of word IDs (ascending) and n-grams packed into integers.

        An n-gram can include the space before or after its word.
        """
        data, offsets = flat_bytes(self.distinct)
        padded = np.concatenate(
            [[_SPACE], data, np.zeros(_NGRAM_SIZES.stop)],
            dtype=np.uint8,
            casting="unsafe",
        )
        word_ids = np.repeat(
            np.arange(len(self.distinct), dtype=np.int32), np.diff(offsets)
        )
        remaining_bytes = offsets[1:][word_ids] + 1 - np.arange(len(data))
        packed = np.zeros(len(data), np.int64)
        for size in range(1, _NGRAM_SIZES.stop):
            packed = packed << 8 | padded[size - 1 : size - 1 + len(data)]
            if size in _NGRAM_SIZES:
                in_bounds = remaining_bytes >= size
                yield word_ids[in_bounds], packed[in_bounds]


class Lexicon:
    """The embedding vocabulary, built from a ``features`` table in which each row is a ``word`` or a ``gram``.

    A feature's ``log_odds`` compares how often it occurs in toxic versus clean texts.
    """

    def __init__(self, features: pa.Table):
        self.words = features.filter(features["word"].is_valid())
        self.grams = features.filter(features["gram"].is_valid())


class WindowedTexts:
    """Texts split into windows of ``size`` words every ``stride`` words, with words mapped to embedding table rows.

    The last window of a text ends at its last word. A text without words produces no windows.
    """

    def __init__(self, texts: pa.Array, lexicon: Lexicon, size: int, stride: int):
        words = Words.of(texts)
        self.words, self._size = words, size
        self.word_rows = _lookup_indices(
            words.distinct, lexicon.words["word"].cast(pa.large_binary())
        )
        word_ids, rows = zip(
            *(
                (ids[rows >= 0], rows[rows >= 0])
                for ids, rows in _gram_rows(words, lexicon)
            )
        )
        word_ids = np.concatenate(word_ids)
        self._gram_rows = np.concatenate(rows)[word_ids.argsort(kind="stable")]
        self._gram_counts = np.bincount(word_ids, minlength=len(words.distinct))
        self._gram_starts = self._gram_counts.cumsum() - self._gram_counts

        lengths = np.diff(words.bounds)
        max_offsets = np.maximum(lengths - size, 0)
        self.texts, window_indices = expand_counts(
            np.where(lengths > 0, -(-max_offsets // stride) + 1, 0)
        )
        self._starts = words.bounds[self.texts] + np.minimum(
            window_indices * stride, max_offsets[self.texts]
        )
        self._ends = words.bounds[self.texts + 1]

    def __len__(self) -> int:
        return len(self.texts)

    def windows(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows' word IDs, shaped (position, window). Short texts are filled with ``PADDING``."""
        positions = self._starts[indices] + np.arange(self._size)[:, None]
        return np.where(
            positions < self._ends[indices],
            self.words.sequence.take(positions, mode="clip"),
            PADDING,
        )

    def grams_of(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``word_ids``, embedding row and weight of each in-vocabulary n-gram of the words."""
        counts = self._gram_counts[word_ids]
        word_indices, offsets = expand_counts(counts)
        weights = (counts[word_indices, None] ** -0.5).astype(np.float32)
        return (
            word_indices,
            self._gram_rows[self._gram_starts[word_ids][word_indices] + offsets],
            weights,
        )

    def window_sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which holds one value per distinct word, over the words of each window."""
        prefix_sums = np.append(0, word_values[self.words.sequence].cumsum())
        return (
            prefix_sums[np.minimum(self._starts + self._size, self._ends)]
            - prefix_sums[self._starts]
        )


def _gram_rows(
    words: Words, lexicon: Lexicon
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        (word_ids, _lookup_indices(grams, lexicon.grams["gram"]))
        for word_ids, grams in words.grams()
    )


def _lookup_indices(
    values: pa.Array | np.ndarray, vocabulary: pa.ChunkedArray
) -> np.ndarray:
    return pc.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy()
