"""Test secret spans against Python's re module and verdicts against owner counts. All credentials are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from starwake.llm import queries
from starwake.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import collect_dicts, collect_sorted_tuples

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=:\"' \n😀é",
    "token",
    "Secret",
    "ſecret",
    "API_KEY",
    "AKIA",
    "Q7ZX4M2P",
    "0a1b2c3d4e5f",
    "abc",
    "x",
]


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def assert_same_spans(spark, data_dir: str, kinds: list[str]) -> None:
    texts = dict(sample_rows(data_dir, "documents", "doc_id", "text"))
    rows = collect_dicts(queries.secret_spans(spark, data_dir))
    assert len(rows) == len(texts) and all(
        any(row[f"n_{kind}"] for row in rows) for kind in kinds
    )
    for row in rows:
        spans = reference_spans(texts[row["doc_id"]])
        assert [
            span for span in row["spans"].split(",") if span.startswith(tuple(RULES))
        ] == spans
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span.startswith(kind) for span in spans) for kind in RULES
        ]


def test_spans_match_reference_on_sample_data(spark, folders):
    assert_same_spans(spark, folders["large"], kinds=["assign", "hex"])


def test_overlapping_spans_match_reference(spread, tmp_path):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([5, 80, 3000]))) for _ in range(60)
    ]
    rows = list(enumerate([*texts, None, "", "secret=token: abcdefg"]))
    pq.write_table(documents(spread, rows).toArrow(), tmp_path / "documents.parquet")
    assert_same_spans(spread, str(tmp_path), kinds=list(RULES))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    bare_token = "mk_" + "q7Zx4M2pW9" * 3
    example_token = "ex_" + "r5Ty8U1oP3" * 3
    rows = [
        *(
            (doc_id, f"token=k3Jd81Lq {example_token}", f"owner {doc_id}")
            for doc_id in range(5)
        ),
        *((doc_id, "token=z9Xw42Vb", "one owner") for doc_id in range(10, 20)),
        *(
            (20 + i, "token=p4Mn65Ts", owner)
            for i, owner in enumerate(["one owner", None, None])
        ),
        *[(30, f"see {bare_token}.", "one owner")] * 2,
        (31, "password: changeme1", "one owner"),
    ]
    scanned_df = scan_secrets(documents(spark, rows)).filter(
        "doc_id IN (0, 10, 20, 30, 31)"
    )
    findings_df = scanned_df.selectExpr("doc_id", "inline(findings)")
    assert collect_sorted_tuples(
        findings_df,
        "doc_id",
        "kind",
        "value_start",
        "owners",
        "repositories",
        "verdict",
    ) == [
        (0, "assign", 6, 5, 5, "example"),
        (10, "assign", 6, 1, 10, "live"),
        (20, "assign", 6, 2, 3, "shared"),
        *[(30, "mixed", 4, 1, 1, "live")] * 2,
        (31, "assign", 10, 1, 1, "weak"),
    ]


def test_bare_token_is_reported_in_duplicated_documents(spark, tmp_path):
    # Both tokens are synthetic.
    leaked = "mk_" + "q7Zx4M2pW9" * 3
    placeholder = "Example_" + "r5Ty8U1oP3" * 3
    rows = [
        (doc_id, f"see {leaked} or {placeholder}", f"owner {doc_id}")
        for doc_id in range(2)
    ]
    findings_df = scan_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "inline(findings)"
    )
    assert collect_sorted_tuples(
        findings_df, "doc_id", "kind", "owners", "verdict"
    ) == [(n, "mixed", 2, "shared") for n in range(2)]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    report_df = queries.secret_spans(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(report_df, "spans", "n_live", "n_shared")
        == [("shared:4:37", 0, 1)] * 2
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_documents(),
        (None, "a" * 500_000 + " token=k3Jd81Lq", None),
    ]
    scanned_df = scan_secrets(with_conflicting_columns(documents(spark, rows)))
    assert scanned_df.count() == len(rows)
    spans = collect_sorted_tuples(
        scanned_df.selectExpr("inline(findings)"), "kind", "start", "end", "verdict"
    )
    assert spans == [("assign", 500_001, 500_015, "live"), ("hex", 0, 500_000, "weak")]
    assert scan_secrets(documents(spark, [])).isEmpty()
