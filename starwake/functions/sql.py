"""Building blocks for Spark SQL expressions.

Expressions generated from the model definitions are built as SQL strings. A string reaches the JVM in one call,
whereas the ``Column`` API needs several calls per operator, which for a wide entity takes longer than a small batch.
"""

from collections.abc import Iterable, Mapping


def quoted(text: str) -> str:
    """Return a SQL string literal. The dollar sign is escaped because Spark substitutes ``${...}`` in SQL text."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quoted_list(values: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(map(quoted, values))


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a ``named_struct`` expression from a mapping of field names to SQL expressions."""
    return (
        "named_struct("
        + ", ".join(f"{quoted(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once no matter how often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def if_present(name: str, value: str, body: str) -> str:
    """Build a ``let`` expression that evaluates to null when ``value`` is null."""
    return let(name, value, f"IF({name} IS NULL, NULL, {body})")


def count_below(sorted_array: str, value: str) -> str:
    """Build a binary search expression that counts the elements of an ascending array less than ``value``."""
    strides = ", ".join(str(2**power) for power in reversed(range(24)))
    return f"aggregate(array({strides}), 0, (i, s) -> IF(get({sorted_array}, i + s - 1) < {value}, i + s, i))"
