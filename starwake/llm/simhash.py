"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two 64-bit fingerprints differ in at most k bits and are split into k // 2 + 1 segments, one segment differs in at
most one bit. Each segment is therefore indexed once per bit with that bit as a wildcard; an equi-join on these
signatures finds every close pair, and the exact Hamming distance verifies it. Only distinct fingerprints are joined.

A hot key (a segment value shared by many fingerprints) would make that join quadratic. Fingerprints with hot keys are
still joined to all others, but are matched to each other by meet-in-the-middle search, which is exact and linear.

Documents have ``doc_id`` and ``text``. Null or blank text has fingerprint 0 and is matched like any other. Rows with
the same id and text are duplicates of each other. Null ids sort last. Empty input produces no rows.
"""

from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starwake.llm.support.components import connected_components
from starwake.llm.support.documents import KEY_COLUMNS, document_key, keyed_rows
from starwake.llm.support.workers import ship_package
from starwake.sources.scratch import Materializer, materialize, scratch_tables

_BITS = 64
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: shingles of ``shingle_words`` words are hashed by XXH64 with ``seed``.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``crowd`` is the hot key threshold: the
    maximum number of fingerprints sharing a segment value that are compared pairwise. It does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    crowd: int = 32

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError(
                "shingle_words must be positive, and max_distance from 0 to 4"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits that are set in more than half of the shingle hashes.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A short text forms a single shingle.
        """
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(self.seed))
        votes = np.zeros(_BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, _BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(batch)
        return int.from_bytes(np.packbits(votes > 0), "little", signed=True)


def simhash_groups(documents: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``, the smallest id in its component.

    ``component_id`` is null only if every id in the connected component is null. Extra input columns are ignored.
    """
    return _group_near_duplicates(documents, method).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns regardless of name."""
    representatives = _group_near_duplicates(documents, method).filter(
        " AND ".join(f"{name} = leader.{name}" for name in KEY_COLUMNS)
    )
    retained_keys = representatives.select(*KEY_COLUMNS).distinct().hint("merge")
    return (
        keyed_rows(documents)
        .dropDuplicates(KEY_COLUMNS)
        .join(retained_keys, KEY_COLUMNS, "semi")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, method: SimHash, keep: Materializer
) -> DataFrame:
    """Return enough edges (``one``, ``other``) within ``max_distance`` to connect all close, distinct fingerprints."""
    num_segments = method.max_distance // 2 + 1
    bounds = pairwise(_BITS * i // num_segments for i in range(num_segments + 1))
    layout = ", ".join(
        f"({low}, {high - 1}, {_to_signed_int64((1 << high) - (1 << low))}L)"
        for low, high in bounds
    )
    segments = fingerprints.selectExpr(
        "fingerprint", f"inline(array({layout})) AS (low, high, mask)"
    ).selectExpr("fingerprint", "low", "high", "fingerprint & mask AS value")
    hot_keys = keep(
        segments.groupBy("low", "value")
        .count()
        .filter(F.col("count") > method.crowd)
        .drop("count")
    )
    segments = keep(
        segments.join(
            hot_keys.withColumn("crowded", F.lit(True)), ["low", "value"], "left"
        )
    )
    regular = segments.filter("crowded IS NULL")
    skewed = segments.filter("crowded")

    # Force a sort-merge join: Spark estimates size before the explode and would broadcast 64 rows per fingerprint.
    index = _wildcard_signatures(regular, "other").hint("merge")
    regular_pairs = (
        _wildcard_signatures(regular, "one")
        .join(index, "signature")
        .filter("one < other")
    )
    candidates = regular_pairs.union(
        _wildcard_signatures(skewed, "one").join(index, "signature")
    ).select("one", "other")
    verified = candidates.filter(f"bit_count(one ^ other) <= {method.max_distance}")
    return verified.union(
        _meet_in_the_middle_edges(
            skewed.select("fingerprint").distinct(), method.max_distance
        )
    ).distinct()


def _group_near_duplicates(documents: DataFrame, method: SimHash) -> DataFrame:
    """Return each row's key and fingerprint, with its group representative's key and id in the ``leader`` struct."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [method.fingerprint(text.as_py() or b"") for text in texts], pa.int64()
        )

    with scratch_tables(documents.sparkSession) as keep:
        fingerprint_col = fingerprint(F.col("text").cast("binary")).alias("fingerprint")
        doc_fingerprints = keep(
            documents.select("doc_id", *document_key(), fingerprint_col)
        )
        edges = find_near_duplicate_edges(
            keep(doc_fingerprints.select("fingerprint").distinct()), method, keep
        )
        components = connected_components(edges, keep).withColumnRenamed(
            "node", "fingerprint"
        )
        clustered = doc_fingerprints.join(components, "fingerprint", "left")
        clustered = materialize(
            clustered.withColumn("component", F.coalesce("component", "fingerprint"))
        )
    representatives = materialize(
        clustered.groupBy("component").agg(
            F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("leader")
        )
    )
    # Avoid a broadcast: most groups are singletons, and these rows are several times larger in memory than in Parquet.
    return clustered.join(representatives.hint("merge"), "component")


def _wildcard_signatures(segments: DataFrame, alias: str) -> DataFrame:
    """Emit one signature per segment bit: the value with that bit cleared, shifted to append the wildcard position.

    The fingerprint is always aliased so that both sides of a self-join have the same plan and reuse one shuffle.
    """
    variants = segments.selectExpr(
        "fingerprint", "low", "value", "explode(sequence(low, high)) AS wildcard"
    )
    masked_value = "shiftrightunsigned(value & ~shiftleft(1L, wildcard), low)"
    return variants.selectExpr(
        f"shiftleft({masked_value}, 6) | wildcard AS signature",
        f"fingerprint AS {alias}",
    )


def _meet_in_the_middle_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance``.

    Two close fingerprints share a midpoint that each reaches by flipping half the differing bits, one rounding up and
    one down. Every fingerprint that reaches a midpoint is close to any that needed only the smaller half, so one of
    those serves as the hub. Group size per midpoint is bounded by the number of flip masks: 65 for a distance of 2.
    """
    flip_masks = [
        _to_signed_int64(sum(1 << bit for bit in bits))
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(_BITS), num_flips)
    ]
    variants = fingerprints.selectExpr(
        "fingerprint", f"explode(from_json('{flip_masks}', 'array<bigint>')) AS flip"
    )
    hub_candidate = F.when(
        F.bit_count("flip") <= max_distance // 2, F.col("fingerprint")
    )
    hub = F.min(hub_candidate).over(Window.partitionBy(F.expr("fingerprint ^ flip")))
    return variants.select("fingerprint", hub.alias("other")).filter(
        "fingerprint != other"
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (1 << _BITS) if bits >> (_BITS - 1) else bits
