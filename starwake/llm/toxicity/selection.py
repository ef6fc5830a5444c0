"""Feature selection for the word and n-gram embedding vocabulary.

With an embedding for every feature, the network would overfit, memorizing a few thousand sampled documents by their
rare words. The vocabulary is therefore limited to toxicity indicators that no stronger indicator explains. Indicators
of clean text are excluded: texts would be penalized for lacking them, and could evade detection by adding them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.llm.support.workers import expand_counts, text_chunks
from starwake.llm.toxicity.inputs import Lexicon, WindowedTexts, Words

_CHUNK_BYTES = 1 << 20
# A word is dominant in a text if its log odds are at least this fraction of the highest log odds in that text.
_DOMINANCE_THRESHOLD = 0.5


def select_discriminative_features(
    sample_df: DataFrame,
    num_toxic: int,
    num_clean: int,
    min_evidence: float,
    max_features: int,
) -> Lexicon:
    """Select the top ``max_features`` toxicity indicators from a sample of ``num_toxic`` and ``num_clean`` texts.

    Evidence is the likelihood-ratio (G-test) statistic for a feature occurring in a text, or occurring in several of
    its words if that scores higher. Log odds shrink towards 0 as the evidence approaches ``min_evidence``.
    """

    def log_likelihood(doc_freq: Column, num_texts: int) -> Column:
        counts = (doc_freq, num_texts - doc_freq)
        return sum(
            F.when(count > 0, count * F.log(count / max(num_texts, 1))).otherwise(0.0)
            for count in counts
        )

    counts_df = sample_df.mapInArrow(
        _count_features, "word binary, gram long, several boolean, n long, toxic long"
    )
    toxic_freq = F.sum(F.col("n") * F.col("toxic"))
    clean_freq = F.sum(F.col("n") * (1 - F.col("toxic")))
    per_class_log_likelihood = log_likelihood(toxic_freq, num_toxic) + log_likelihood(
        clean_freq, num_clean
    )
    evidence = 2 * (
        per_class_log_likelihood
        - log_likelihood(toxic_freq + clean_freq, num_toxic + num_clean)
    )
    prior = 1 / max(num_toxic + num_clean, 1)
    log_odds = F.log(
        (toxic_freq / max(num_toxic, 1) + prior)
        / (clean_freq / max(num_clean, 1) + prior)
    )
    score = F.struct(evidence.alias("evidence"), log_odds.alias("log_odds")).alias(
        "rating"
    )
    scored_df = counts_df.groupBy("word", "gram", "several").agg(score)
    significant_df = scored_df.filter(
        f"rating.evidence > {min_evidence} AND rating.log_odds > 0"
    )
    features_df = (
        significant_df.groupBy("word", "gram")
        .agg(F.max("rating").alias("best"))
        .select("word", "gram", "best.*")
    )
    top_df = features_df.orderBy(F.desc("evidence"), "word", "gram").limit(max_features)
    return Lexicon(
        top_df.withColumn(
            "log_odds", F.col("log_odds") * (1 - min_evidence / F.col("evidence"))
        ).toArrow()
    )


def drop_confounded_features(lexicon: Lexicon, toxic_texts: pa.Array) -> Lexicon:
    """Drop features that mostly co-occur with much stronger ones, such as benign words in a duplicated toxic text."""
    windowed = WindowedTexts(toxic_texts, lexicon, size=1 << 30, stride=1 << 30)
    sequence = windowed.words.sequence
    text_ids = expand_counts(np.diff(windowed.words.bounds))[0]
    log_odds = word_log_odds(windowed, lexicon)[sequence]
    max_log_odds = np.zeros(len(toxic_texts))
    np.maximum.at(max_log_odds, text_ids, log_odds)
    votes = np.bincount(
        sequence,
        np.where(log_odds >= _DOMINANCE_THRESHOLD * max_log_odds[text_ids], 1, -1),
    )

    def filter_by_majority_vote(
        features: pa.Table, word_ids: np.ndarray, rows: np.ndarray
    ) -> pa.Table:
        return features.filter(np.bincount(rows, votes[word_ids], len(features)) > 0)

    known_word_ids = np.flatnonzero(windowed.word_rows >= 0)
    words = filter_by_majority_vote(
        lexicon.words, known_word_ids, windowed.word_rows[known_word_ids]
    )
    grams = filter_by_majority_vote(
        lexicon.grams, *windowed.grams_of(np.arange(len(votes)))[:2]
    )
    return Lexicon(pa.concat_tables([words, grams]))


def word_log_odds(windowed: WindowedTexts, lexicon: Lexicon) -> np.ndarray:
    """Return the maximum toxicity log odds over each distinct word and its n-grams, or 0 if none is in the lexicon."""
    log_odds = np.append(lexicon.words["log_odds"].to_numpy(), 0)[windowed.word_rows]
    word_ids, rows, _ = windowed.grams_of(np.arange(len(log_odds)))
    np.maximum.at(log_odds, word_ids, lexicon.grams["log_odds"].to_numpy()[rows])
    return log_odds


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, per class, the texts containing each word or n-gram, and those with an n-gram in ``several`` words."""
    for batch in batches:
        for label in (0, 1):
            for chunk in text_chunks(
                batch["text"].filter(batch["toxic"].to_numpy() == label), _CHUNK_BYTES
            ):
                for (
                    feature_type,
                    features,
                    is_repeated,
                    counts,
                ) in _document_frequencies(Words.of(chunk)):
                    columns = {
                        "word": pa.nulls(len(counts), pa.binary()),
                        "gram": pa.nulls(len(counts), pa.int64()),
                    }
                    columns |= {
                        feature_type: features,
                        "several": np.full(len(counts), is_repeated),
                        "n": counts,
                    }
                    yield pa.record_batch(
                        columns | {"toxic": np.full(len(counts), label)}
                    ).filter(counts > 0)


def _document_frequencies(
    words: Words,
) -> Iterator[tuple[str, pa.Array, bool, np.ndarray]]:
    """Yield document frequencies. Each (feature, text) pair is packed into one integer to deduplicate by sorting."""
    base = len(words.bounds)
    token_text_ids = expand_counts(np.diff(words.bounds))[0]
    word_ids, text_ids = np.divmod(
        np.unique_counts(
            words.sequence.astype(np.int64) * base + token_text_ids
        ).values,
        base,
    )
    word_counts = np.bincount(word_ids, minlength=len(words.distinct))
    yield "word", words.distinct.cast(pa.binary()), False, word_counts
    posting_starts = word_counts.cumsum() - word_counts
    for gram_word_ids, grams in words.grams():
        grams, gram_ids = np.unique_inverse(grams)
        occurrences, offsets = expand_counts(word_counts[gram_word_ids])
        pairs, pair_counts = np.unique_counts(
            gram_ids[occurrences] * base
            + text_ids[posting_starts[gram_word_ids[occurrences]] + offsets]
        )
        yield "gram", pa.array(grams), False, np.bincount(
            pairs // base, minlength=len(grams)
        )
        yield "gram", pa.array(grams), True, np.bincount(
            pairs[pair_counts > 1] // base, minlength=len(grams)
        )
