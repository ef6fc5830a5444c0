"""Small test corpora. All texts are synthetic, and the edge cases are intentional."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "size",
        "id",
        "id_order",
        "text_hash",
        "start",
        "length",
        "runs",
        "lines",
        "rank",
        "score",
    ),
    *(
        "fingerprint",
        "component",
        "epochs",
        "copies",
        "vector",
        "digest",
        "payload",
        "toxic",
        "group",
        "a.b",
        "c d",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "ro", "mi", "ne", "tu", "sha", "ö", "él", "an", "is"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty, blank and long texts, duplicate rows, IDs and texts, and special characters."""
    return [
        (1, generate_text(1, 40), "a"),
        (2, generate_text(1, 40), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\n\r\v\f", "b"),
        (None, generate_text(2, 30), "a"),
        (None, None, None),
        *[(6, generate_text(3, 25), None)] * 3,
        (7, generate_text(4, 10), "é"),
        (7, generate_text(5, 10), "Z"),
        (-8, "One", "a"),
        (9, "ÄB  c d  😀 \x00 x\u0085y z <|endoftext|> it's 12 ́", "b"),
        (2**62, "\n".join(generate_text(seed, 50) for seed in range(100, 1300)), "a"),
    ]


def documents(spark, rows, partitions: int = 3):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_embeddings_df(spark, rows, element_type: pa.DataType = pa.float32()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    records = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in records], schema)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
