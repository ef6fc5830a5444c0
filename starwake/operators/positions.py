"""Bitmap-encoded sets of Kafka positions (topic, partition, offset).

Offsets are nearly consecutive, so they are packed 64 to a ``word`` within each partition. Aggregating with ``bit_or``
deduplicates positions before the shuffle and makes that shuffle up to 64 times smaller.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.model.staging import PARTITION_COLUMNS
from starwake.operators.frames import union_all
from starwake.operators.numbering import with_prefix_sum

WORD_KEY = (*PARTITION_COLUMNS, "word")

_BIT_INDEX_SQL = "int(kafka_offset & 63)"


def with_position_bit(df: DataFrame) -> DataFrame:
    """Add the ``word`` index and ``bit`` mask for each row's offset."""
    return df.selectExpr(
        "*",
        "shiftright(kafka_offset, 6) AS word",
        f"shiftleft(1L, {_BIT_INDEX_SQL}) AS bit",
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge concatenated bitmaps with a bitwise OR per word."""
    return bitmaps.groupBy(*WORD_KEY).agg(F.bit_or("bits").alias("bits"))


def build_position_bitmap(df: DataFrame) -> DataFrame:
    """Build a bitmap of the positions in ``df``, with one ``bits`` value per Kafka partition and word."""
    return merge_bitmaps(with_position_bit(df).withColumnRenamed("bit", "bits"))


def find_unseen_positions(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return a bitmap of the positions in ``df`` that are not in ``seen_df``."""
    incoming_bits = with_position_bit(df).selectExpr(*WORD_KEY, "bit AS arrived")
    seen_bits = with_position_bit(seen_df).selectExpr(*WORD_KEY, "bit AS known")
    unseen_expr = F.expr("bit_or(arrived) & ~coalesce(bit_or(known), 0) AS bits")
    return (
        union_all([incoming_bits, seen_bits])
        .groupBy(*WORD_KEY)
        .agg(unseen_expr)
        .filter("bits != 0")
    )


def filter_by_bitmap(df: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose position is in the bitmap, with the bitmap's columns added."""
    return with_position_bit(df).join(bitmap, list(WORD_KEY)).filter("bits & bit != 0")


def number_by_position(
    df: DataFrame,
    bitmap: DataFrame,
    alias: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Return the rows in the bitmap, numbered from 1 by topic, partition and offset, and the bitmap's cardinality."""
    ranked_bitmap, position_count = with_prefix_sum(
        bitmap, WORD_KEY, "bit_count(bits)", "in_earlier_words", materialize
    )
    bit_rank_sql = f"bit_count(shiftleft(bits, 63 - {_BIT_INDEX_SQL}))"
    return (
        filter_by_bitmap(df, ranked_bitmap).selectExpr(
            *df.columns, f"in_earlier_words + {bit_rank_sql} AS {alias}"
        ),
        position_count,
    )


def extract_offset_ranges(bitmap: DataFrame) -> DataFrame:
    """Return the contiguous offset ranges within each word, from ``first_offset`` to ``last_offset`` inclusive."""

    def offsets_sql(bits_expr: str) -> str:
        return f"transform(filter(sequence(0, 63), i -> getbit({bits_expr}, i) = 1), i -> word * 64 + i)"

    starts = (
        f"IF(bits = -1, array(word * 64), {offsets_sql('bits & ~shiftleft(bits, 1)')})"
    )
    ends = f"IF(bits = -1, array(word * 64 + 63), {offsets_sql('bits & ~shiftrightunsigned(bits, 1)')})"
    return bitmap.selectExpr(
        *PARTITION_COLUMNS,
        f"inline(arrays_zip({starts}, {ends})) AS (first_offset, last_offset)",
    )
