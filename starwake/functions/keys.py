"""Deterministic surrogate keys and normalized keys for address matching.

Spark has no built-in BLAKE2b or Unicode case folding, so these are the library's two Python UDFs.
Both process Arrow batches and receive only business IDs and addresses. They are nested functions so that they are
serialized by value and executors do not need the library installed.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from starwake.functions.sql import quoted
from starwake.model.star import ADDRESS_COLUMNS

# All Unicode whitespace characters.
_WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def derive_surrogate_key(
    namespace: str, business_id: str, condition: str = "true"
) -> Column:
    """Derive a surrogate key from the 8-byte BLAKE2b digest of ``namespace:business_id``, with the sign bit set.

    Derived keys are negative, so they never collide with a snapshot's positive keys. They need no sequence, so retries
    and parallel tasks produce the same keys. Rows that do not satisfy ``condition`` are not hashed and get null.
    """

    def blake2b_key(values: pa.Array) -> pa.Array:
        def hash_value(value: bytes) -> int:
            digest = hashlib.blake2b(value, digest_size=8).digest()
            return int.from_bytes(digest, "big", signed=True) | -(2**63)

        return pa.array(
            [
                None if value is None else hash_value(value)
                for value in values.to_pylist()
            ],
            pa.int64(),
        )

    hash_input = F.expr(
        f"CASE WHEN {condition} THEN binary(concat('{namespace}:', {business_id})) END"
    )
    return F.arrow_udf(blake2b_key, LongType())(hash_input)


def strip_whitespace(text: str) -> str:
    """Build SQL that strips surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return f"btrim({text}, {quoted(_WHITE_SPACE)})"


def case_folded(text: Column | str) -> Column:
    """Apply full Unicode case folding, so that the German sharp s matches ``SS``. Null becomes an empty string."""

    def casefold(values: pa.Array) -> pa.Array:
        return pa.array(
            [value and value.casefold() for value in values.to_pylist()], values.type
        )

    # A non-nullable result also prevents joins from evaluating the UDF a second time to filter out nulls.
    return F.coalesce(
        F.arrow_udf(casefold, StringType())(F.make_valid_utf8(text)), F.lit("")
    )


def concat_address(prefix: str = "") -> Column:
    """Trim the five address columns that start with ``prefix`` and concatenate them with ``|``.

    Nulls become empty strings. Delimiters inside a field are escaped to keep field boundaries unambiguous.
    """
    trimmed_fields = (
        strip_whitespace(f"coalesce({prefix}{name}, '')") for name in ADDRESS_COLUMNS
    )
    escaped_fields = (
        rf"replace(replace({field}, '\\', '\\\\'), '|', '\\|')"
        for field in trimmed_fields
    )
    return F.expr(f"concat_ws('|', {', '.join(escaped_fields)})")


def address_hash(prefix: str = "") -> Column:
    """Hash an address so that equivalent addresses get the same value and distinct ones rarely collide.

    Lowercasing and then uppercasing matches everything that case folding matches, without a Python UDF.
    """
    return F.xxhash64(F.upper(F.lower(F.make_valid_utf8(concat_address(prefix)))))


def address_identity() -> Column:
    """Return the key used to match addresses: the case-folded result of ``concat_address``."""
    return case_folded(concat_address())
