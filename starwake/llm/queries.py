"""Run each corpus operator with production settings over a full table in a directory of ``<table>.parquet`` files.

The results are reports: they contain sizes and checksums in place of the text, tokens and files the operators return.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.llm import recipe
from starwake.llm.embedding_dedup import find_embedding_components
from starwake.llm.line_dedup import remove_repeated_lines
from starwake.llm.neighbours import nearest_neighbours
from starwake.llm.recipe import read_table
from starwake.llm.secret_scan import SPECIFIC_DETECTORS, scan_secrets
from starwake.llm.simhash import simhash_groups
from starwake.llm.support.tokenizing import Vocabulary
from starwake.llm.token_files import read_token_files, write_token_files
from starwake.llm.warc.archive import read_archived_pages, write_warc
from starwake.sources.scratch import new_scratch_path


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    return recipe.plan_training_mix(read_table(spark, sf_dir, "documents")).decisions()


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    chunks = recipe.pack_for_training(
        spark, read_table(spark, sf_dir, "documents"), sf_dir
    )
    return chunks.select(
        "doc_id", "start", "length", _checksum(), "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and list the removed runs."""
    return remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads of 1000 bytes or more, and list them from the archives."""
    path = new_scratch_path(spark, "archives")
    write_warc(
        read_table(spark, sf_dir, "pages"),
        path,
        datetime.now(UTC),
        min_revisit_bytes=1000,
    )
    return read_archived_pages(spark, path)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash_groups(
        read_table(spark, sf_dir, "documents"), recipe.NEAR_DEDUP_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with ``source`` as owner and ``doc_id`` as repository.

    The per-kind counts and ``base_sha256`` cover the matches of the specific detectors. ``spans`` also includes the
    values that corpus-wide counts classify as ``live``, ``example`` or ``shared`` by a few owners.
    """
    kinds = [detector.kind for detector in SPECIFIC_DETECTORS]
    verdicts = ["live", "example", "shared"]
    label_order = F.lit(kinds + verdicts)

    def extract_spans(label_field: str, start_field: str, labels: list[str]) -> Column:
        def to_span(finding: Column) -> Column:
            name = F.concat_ws(
                ":", finding[label_field], finding[start_field], finding["end"]
            )
            rank = F.array_position(label_order, finding[label_field])
            return F.struct(
                finding[start_field].alias("start"),
                rank.alias("place"),
                finding["end"],
                name.alias("name"),
            )

        return F.array_distinct(
            F.transform(
                F.filter("findings", lambda x: x[label_field].isin(labels)), to_span
            )
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(spans)["name"], ",")

    base_spans = extract_spans("kind", "start", kinds)
    verdict_spans = extract_spans("verdict", "value_start", verdicts)
    return scan_secrets(
        read_table(spark, sf_dir, "documents"), owner="source", repository="doc_id"
    ).select(
        "doc_id",
        *(
            F.size(extract_spans("kind", "start", [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.concat(base_spans, verdict_spans)).alias("spans"),
        *(
            F.size(extract_spans("verdict", "value_start", [v]))
            .cast("long")
            .alias(f"n_{v}")
            for v in verdicts
        ),
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return connected components of vectors with cosine similarity of at least 0.95, and each one's representative."""
    return find_embedding_components(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.95
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents = read_table(spark, sf_dir, "documents")
    score = recipe.fit_toxicity_model(
        documents, read_table(spark, sf_dir, "labels")
    ).score(spark)
    scored = documents.select(
        "doc_id", recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to flat token files, then read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.from_file("word_bpe_49k.json", recipe.EOS_TOKEN_ID)
    write_token_files(read_table(spark, sf_dir, "documents"), vocabulary, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def _checksum() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")
