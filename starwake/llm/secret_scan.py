"""Finding credentials in a corpus and telling leaked ones from copied examples, with built-in functions only.

Patterns find candidate values. The hash of each value is then counted over the whole corpus by distinct repositories
and owners: what many owners publish is an example from some manual, while a random-looking value that one owner alone
holds is probably live. That evidence also lets a loose pattern find credentials that no specific one knows. Only
hashes and positions leave the task that reads a text, so no secret is shuffled or written.

Documents have ``doc_id`` and ``text``. A null text is empty. All null owners count as one owner, and all null
repositories of an owner as one. Repeated rows count once and get the same findings. An empty table gives no rows, and
further columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.support.documents import KEY_COLUMNS, document_key, text_or_empty
from starwake.sources.scratch import Materializer, materialize, scratch_tables


@dataclass(frozen=True)
class Detector:
    """Leftmost, non-overlapping matches of a Java ``pattern`` whose group ``value_group`` has ``min_length`` or more.

    The value ends the match. A match of a ``loose`` detector is reported unless it is an ``example`` or ``weak``.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    loose: bool = False


# An assignment to a telling name, a cloud access key id, and a long hexadecimal string.
SPECIFIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Any long token that mixes digits with both cases.
MIXED_TOKEN = Detector(
    "mixed",
    r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]+",
    loose=True,
)

# Words and runs that people put where a credential would go.
_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|passw(or)?d|123456|(.)\2{5}"
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    detectors: Sequence[Detector] = (*SPECIFIC_DETECTORS, MIXED_TOKEN),
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Per row: ``doc_id`` and its ``findings``, by start and then in the order of the detectors.

    ``owner`` and ``repository`` name columns. A finding has the ``start`` and exclusive ``end`` of the match and the
    ``value_start``, all in code points from 0, its ``kind``, the SHA-256 ``value_hash``, the numbers of ``owners`` and
    ``repositories`` with that value, and a ``verdict``:

    * ``example``: at least ``example_owners`` owners and ``example_repositories`` repositories have it;
    * ``weak``: it is a placeholder, or too plain to have been generated;
    * ``live``: neither of these, and it has one owner, in however many repositories;
    * ``shared``: the rest, which a few owners have.
    """
    holders = F.struct(
        F.col(owner).alias("owner"), F.col(repository).alias("repository")
    ).alias("holder")
    texts = documents.select(*document_key(), holders, text_or_empty().alias("text"))
    verdict = F.expr(
        f"CASE WHEN owners >= {example_owners} AND repositories >= {example_repositories} THEN 'example' "
        "WHEN NOT looks_generated THEN 'weak' WHEN owners = 1 THEN 'live' ELSE 'shared' END"
    )
    is_loose = F.lit([detector.loose for detector in detectors])[F.col("detector")]
    kind = F.lit([detector.kind for detector in detectors])[F.col("detector")].alias(
        "kind"
    )
    finding = F.struct(
        "start",
        "end",
        "value_start",
        kind,
        "value_hash",
        "owners",
        "repositories",
        "verdict",
    )
    ordered = F.sort_array(
        F.collect_set(F.struct("start", "detector", finding.alias("finding")))
    )
    with scratch_tables(documents.sparkSession) as keep:
        candidates = keep(_extract_candidates(texts, detectors))
        judged = candidates.join(
            _count_ownership(candidates, keep), "value_hash"
        ).withColumn("verdict", verdict)
        reported = judged.filter(~is_loose | ~F.col("verdict").isin("example", "weak"))
        found = materialize(
            reported.groupBy(*KEY_COLUMNS).agg(ordered["finding"].alias("findings"))
        )
    rows = documents.select("doc_id", *document_key()).join(found, KEY_COLUMNS, "left")
    return rows.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def _count_ownership(candidates: DataFrame, keep: Materializer) -> DataFrame:
    """Counts per value. Both steps combine before they shuffle, so a value that is everywhere overloads no task."""
    counts = F.count_distinct(F.struct("holder.owner")).alias("owners"), F.count(
        "*"
    ).alias("repositories")
    return keep(
        candidates.select("value_hash", "holder")
        .distinct()
        .groupBy("value_hash")
        .agg(*counts)
    )


def _extract_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """The matches with their positions, which are running sums of the lengths of matches and of the gaps between."""
    per_detector = [
        _find_matches(detector, number) for number, detector in enumerate(detectors)
    ]
    matches = texts.select(*KEY_COLUMNS, "holder", F.inline(F.concat(*per_detector)))
    described = matches.withColumns(
        {
            "value_length": F.length("value"),
            "value_hash": F.sha2("value", 256),
            "looks_generated": _looks_generated(F.col("value")),
        }
    )
    so_far = Window.partitionBy(*KEY_COLUMNS, "holder", "detector").orderBy("number")
    placed = (
        described.drop("value")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    )
    min_length = F.lit([detector.min_length for detector in detectors])[
        F.col("detector")
    ]
    starts = {
        "start": F.col("end") - F.col("length"),
        "value_start": F.col("end") - F.col("value_length"),
    }
    return placed.filter(F.col("value_length") >= min_length).withColumns(starts)


def _find_matches(detector: Detector, detector_number: int) -> Column:
    pattern = F.lit(detector.pattern)
    whole = F.regexp_extract_all("text", pattern, 0).alias("whole")
    values = F.regexp_extract_all("text", pattern, detector.value_group).alias("value")
    parts = F.arrays_zip(F.split("text", pattern).alias("gap"), whole, values)

    def measured(part: Column, number: Column) -> Column:
        return F.struct(
            F.lit(detector_number).alias("detector"),
            number.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            part["value"].alias("value"),
        )

    found = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), measured
    )
    return F.when(F.regexp_like("text", pattern), found).otherwise(F.array())


def _looks_generated(value: Column) -> Column:
    """No placeholder, varied, and with at least two of digits, lower case and upper case."""
    classes = sum(
        value.rlike(characters).cast("int")
        for characters in ("[0-9]", "[a-z]", "[A-Z]")
    )
    varied = F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    return (classes >= 2) & varied & ~value.rlike(_PLACEHOLDER)
