"""Column expressions for DataFrames with an integer ``doc_id`` and a ``text`` column."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

KEY_COLUMNS = ["id_order", "text_hash"]

_NULL_ID_SORT_KEY = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(), F.lit(f"{NON_SPACE}+")).cast("long")


def document_key() -> list[Column]:
    """Return the ``KEY_COLUMNS`` expressions, which are never null and sort documents by id, nulls last.

    The key distinguishes different texts with the same id, and is equal for rows with the same id and text.
    """
    id_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SORT_KEY))
    return [id_order.alias("id_order"), F.xxhash64(text_or_empty()).alias("text_hash")]


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS`` and a ``row`` struct of all input columns, avoiding collisions with operator columns."""
    return documents.select(*document_key(), F.struct("*").alias("row"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), func)[0]
