"""Production settings and pipeline stages for turning documents into training sequences.

A stage takes the Spark session, the input documents and the table directory. Every stage except packing returns the
document schema: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, with extra columns passed through. See each
stage's operator for how it handles nulls, empty text, duplicate rows and empty inputs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.llm.line_dedup import remove_repeated_lines
from starwake.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from starwake.llm.packing import pack
from starwake.llm.simhash import SimHash, drop_near_duplicates
from starwake.llm.support.documents import NON_SPACE
from starwake.llm.support.tokenizing import Vocabulary, encode_documents
from starwake.llm.toxicity.classifier import ToxicityModel, train_toxicity
from starwake.sources.files import unique_name
from starwake.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOXICITY_THRESHOLD = 0.3
NEAR_DEDUP_CONFIG = SimHash(shingle_words=3, max_distance=2, seed=42)
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the quarter of documents whose labels are held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity(documents, labels.filter(~is_held_out()))


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with cyclic source weights of 3, 1, 2 and at most two epochs per source."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, [3, 1, 2]),
        total_ratio=1.5,
        max_epochs=2,
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and keep the documents that score below the threshold."""
    return docs.filter(
        fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).score(spark)
        < TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank as a result."""
    runs_col = f"runs_{unique_name()}"
    cleaned = remove_repeated_lines(docs, runs_column=runs_col)
    return _recompute_char_counts(
        cleaned.filter((F.size(runs_col) == 0) | F.col("text").rlike(NON_SPACE)).drop(
            runs_col
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, drop and truncate documents so that each source meets its word budget."""
    return _recompute_char_counts(plan_training_mix(docs).documents())


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning token chunks with their positions in the training sequences."""
    return pack(
        encode_documents(docs, Vocabulary.from_file("byte_bpe_50k.json", EOS_TOKEN_ID)),
        SEQUENCE_TOKENS,
    )


def run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    """Apply the stages to ``documents`` in order, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
