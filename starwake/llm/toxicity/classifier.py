"""Train a toxicity classifier on a bounded sample of labeled documents and score full corpora.

Labels are per document, but the network scores windows. A document's score is the maximum over its windows, so training
repeatedly finds each sampled document's top-scoring window and fits it to the document's label. Spark draws the sample
and counts its words and n-grams. Scoring is a single pass over the texts with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwake.llm.support.documents import KEY_COLUMNS, document_key
from starwake.llm.support.workers import ship_package, text_chunks
from starwake.llm.toxicity import network
from starwake.llm.toxicity.inputs import Lexicon, WindowedTexts
from starwake.llm.toxicity.selection import (
    select_discriminative_features,
    drop_confounded_features,
    word_log_odds,
)
from starwake.sources.scratch import Materializer, scratch_tables

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Each class contributes at most ``sample_documents`` whole documents and ``sample_bytes`` of text to the sample.
    Embeddings are learned for at most ``lexicon_size`` words and n-grams whose likelihood-ratio statistic against the
    label is at least ``min_evidence``. Windows are ``window`` words long and start every ``stride`` words.
    """

    sample_documents: int = 2000
    sample_bytes: int = 5 << 20
    lexicon_size: int = 8192
    min_evidence: float = 14.0
    window: int = 128
    stride: int = 96
    embedding_width: int = 8
    units: int = 16
    passes: int = 3
    steps_per_pass: int = 60
    batch_size: int = 48
    dropout: float = 0.25
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be positive and at most window, or words would go unread"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained, picklable classifier whose size is bounded by its training configuration."""

    lexicon: Lexicon
    weights: network.Weights
    window: int
    stride: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 if it is null or has no words."""
        scores = [np.empty(0)]
        for chunk in text_chunks(texts, _CHUNK_BYTES):
            windowed = WindowedTexts(chunk, self.lexicon, self.window, self.stride)
            max_logits = np.full(len(chunk), -np.inf)
            np.maximum.at(
                max_logits,
                windowed.texts,
                network.window_logits(self.weights, windowed).astype(np.float64),
            )
            scores.append(_sigmoid(max_logits))
        return np.concatenate(scores)

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Apply ``scores`` as a UDF. It only reads the text, so duplicates score equally and column names cannot clash."""
        ship_package(spark)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        return toxicity(text)


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Rows with a null id, label or text are skipped, duplicate rows count once, and conflicting labels resolve to toxic.
    If the sample has only one class, the model predicts that label for every text with words; if it is empty, the
    model predicts 0. Extra columns are ignored. The result is deterministic regardless of input partitioning.
    """
    ship_package(documents.sparkSession)
    with scratch_tables(documents.sparkSession) as keep:
        label_df = keep(
            labels.filter("toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("int").alias("toxic"))
        )
        toxic_rate = label_df.agg(F.avg("toxic")).first()[0]
        sample_df = _sample_by_class(documents, label_df, config, keep)
        sample = sample_df.toArrow().sort_by(
            [(name, "ascending") for name in KEY_COLUMNS]
        )
        texts = sample["text"].combine_chunks()
        is_toxic = sample["toxic"].to_numpy() == 1
        class_counts = int(is_toxic.sum()), int((~is_toxic).sum())
        candidates = select_discriminative_features(
            sample_df, *class_counts, config.min_evidence, config.lexicon_size
        )
    lexicon = drop_confounded_features(candidates, texts.filter(is_toxic))
    rng = np.random.default_rng(config.seed)
    weights = network.initialize_weights(
        lexicon, config.embedding_width, config.units, rng
    )
    windowed = WindowedTexts(texts, lexicon, config.window, config.stride)
    initial_scores = windowed.window_sums(word_log_odds(windowed, lexicon))
    window_labels = is_toxic[windowed.texts]
    if window_labels.any() and not window_labels.all():
        _fit(weights, windowed, window_labels, initial_scores, config, rng)
        _calibrate_bias(weights, windowed, window_labels, toxic_rate)
    else:
        weights["bias"][:] = np.inf if window_labels.any() else -np.inf
    return ToxicityModel(lexicon, weights, config.window, config.stride)


def _sample_by_class(
    documents: DataFrame, labels: DataFrame, config: Training, keep: Materializer
) -> DataFrame:
    """Sample each class in hash order, up to the document and byte limits. Only the sampled texts are shuffled."""
    sizes_df = documents.select(
        "doc_id", *document_key(), F.octet_length("text").alias("size")
    ).distinct()
    labeled_df = keep(
        sizes_df.filter(F.col("size").between(1, config.sample_bytes)).join(
            labels, "doc_id"
        )
    )
    hash_order = [F.xxhash64(F.lit(config.seed), *KEY_COLUMNS), *KEY_COLUMNS]

    def sample_keys(label: int) -> DataFrame:
        top_df = (
            labeled_df.filter(F.col("toxic") == label)
            .orderBy(*hash_order)
            .limit(config.sample_documents)
        )
        totals_df = top_df.withColumn(
            "total",
            F.sum("size").over(Window.partitionBy("toxic").orderBy(*hash_order)),
        )
        return totals_df.filter(F.col("total") <= config.sample_bytes).select(
            *KEY_COLUMNS, "toxic"
        )

    texts = documents.select(*document_key(), "text").join(
        F.broadcast(sample_keys(0).union(sample_keys(1))), KEY_COLUMNS
    )
    return keep(texts.distinct())


def _fit(
    weights: network.Weights,
    windowed: WindowedTexts,
    labels: np.ndarray,
    initial_scores: np.ndarray,
    config: Training,
    rng: np.random.Generator,
) -> None:
    """Train ``weights`` in place. ``labels`` holds the document label for each window.

    Each batch samples equally from three pools: the top-scoring windows of toxic texts, the top-scoring windows of
    clean texts, and all clean windows.
    """
    learning_rates = dict.fromkeys(weights, 0.02) | {
        "words": 0.005,
        "grams": 0.005,
        "heads": 0.05,
        "bias": 0.05,
    }
    optimizer = network.Adam(weights, learning_rates, decay=0.02)
    total_steps = config.passes * config.steps_per_pass
    for step in range(total_steps):
        if step % config.steps_per_pass == 0:
            top_idx = _top_scoring_windows(
                windowed,
                network.window_logits(weights, windowed) if step else initial_scores,
            )
            pools = (
                top_idx[labels[top_idx]],
                top_idx[~labels[top_idx]],
                np.flatnonzero(~labels),
            )
        batch_idx = np.concatenate(
            [rng.choice(pool, config.batch_size // len(pools)) for pool in pools]
        )
        windows = windowed.windows(batch_idx)
        keep_mask = (
            rng.random((*windows.shape, 2)).repeat(config.embedding_width, axis=2)
            >= config.dropout
        )
        _, grads = network.loss_and_gradients(
            weights, windowed, windows, labels[batch_idx].astype(np.float32), keep_mask
        )
        optimizer.step(grads, scale=1 - step / total_steps)


def _calibrate_bias(
    weights: network.Weights,
    windowed: WindowedTexts,
    labels: np.ndarray,
    toxic_rate: float,
) -> None:
    """Shift the bias so that the prior-weighted mean document score is ``toxic_rate``, correcting for oversampling."""
    logits = network.window_logits(weights, windowed)
    top_idx = _top_scoring_windows(windowed, logits)
    shifts = np.linspace(-8, 8, 321)
    scores = _sigmoid(logits[top_idx] + shifts[:, None])
    toxic_mean = scores[:, labels[top_idx]].mean(axis=1)
    clean_mean = scores[:, ~labels[top_idx]].mean(axis=1)
    weights["bias"] += np.interp(
        toxic_rate, toxic_rate * toxic_mean + (1 - toxic_rate) * clean_mean, shifts
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _top_scoring_windows(windowed: WindowedTexts, logits: np.ndarray) -> np.ndarray:
    order = np.lexsort([-logits, windowed.texts])
    return order[np.unique(windowed.texts, return_index=True)[1]]
