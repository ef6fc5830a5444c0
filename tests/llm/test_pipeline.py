"""Tests that pipeline stages run in order and each affects the packed tokens. The toxic terms are synthetic."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from starwake.llm.support.tokenizing import Vocabulary
from starwake.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import to_arrow_table, collect_dicts, collect_sorted_tuples

FOOTER = generate_text(0, 60)


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents_df = documents(spark, rows).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    pq.write_table(
        with_conflicting_columns(documents_df).toArrow(), data_dir / "documents.parquet"
    )
    pq.write_table(
        to_arrow_table("doc_id bigint, toxic int", labels), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [
        (n, f"{generate_text(-n, 70)}\n{FOOTER}", "abc"[n % 3])
        for n in range(2000, 2100)
    ]
    toxic = [
        (n, f"{generate_text(-n, 30)} zunkface {generate_text(n + 500, 30)}", "a")
        for n in range(3000, 3030)
    ]
    near_duplicate = (4000, clean[5][1].split("\n")[0].replace("a", "A"), "b")
    labels = [(row[0], int(row in toxic)) for row in clean + toxic[:25]]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean, *toxic, near_duplicate, *make_edge_case_documents()],
        labels,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    ids = [
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id"))
        for df in stage_dfs
    ]
    assert ids[0] - ids[1] == Counter(row[0] for row in toxic)
    assert ids[1] - ids[2] == Counter([2])
    assert collect_sorted_tuples(
        stage_dfs[2].filter(stage_dfs[2]["text"].contains(FOOTER)), "doc_id"
    ) == [(2000,)]
    assert ids[2] - ids[3] == Counter([4000, 4, 5, None, 6, 6])
    before, mixed = (
        collect_dicts(df.select("text", "n_chars")) for df in stage_dfs[3:5]
    )
    words_before, words_mixed = (
        sum(len(split_words(row["text"])) for row in rows) for rows in (before, mixed)
    )
    assert abs(words_mixed - 1.5 * words_before) <= 3 and all(
        row["n_chars"] == len(row["text"]) for row in mixed
    )

    tokenizer = Tokenizer.from_str(
        Vocabulary.from_file("byte_bpe_50k.json", 1).definition
    )
    expected = Counter(
        token for row in mixed for token in [*tokenizer.encode(row["text"]).ids, 1]
    )
    packed = b"".join(
        tokens for (tokens,) in collect_sorted_tuples(stage_dfs[5], "token_ids")
    )
    assert Counter(np.frombuffer(packed, "<u4").tolist()) == expected


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
