"""Explicit table definitions. The library never infers schemas."""

from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema (``name type, name type``), key and business ID.

    A table with an ``insert_seq`` column is *versioned*: it is append-only, and each row is a version of its key.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    alternate_key: str | None = None
    sorted_by: tuple[str, ...] = ()

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to Spark type, in schema order."""
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return list(self.types)

    @property
    def stored_order(self) -> tuple[str, ...]:
        """File sort columns, which enable page skipping: ``sorted_by`` if set, otherwise the key."""
        return self.sorted_by or self.key

    @property
    def versioned(self) -> bool:
        """Whether a key can have multiple versions, with the latest taking precedence."""
        return "insert_seq" in self.types

    @property
    def audited(self) -> bool:
        """Whether the table has the ``updated_at`` and ``is_deleted`` audit columns."""
        return "is_deleted" in self.types

    def columns_except(self, *excluded: str) -> list[str]:
        """Return all column names not in ``excluded``."""
        return [column for column in self.types if column not in excluded]
