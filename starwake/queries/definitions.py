"""Reference implementations of the queries in DuckDB SQL, used by the tests to validate the Spark plans.

``sql/<query>.sql`` defines a full query. ``sql/partial/<query>.sql`` defines only the exactly comparable columns of a
query that also returns others, such as estimates. A first line ``-- with: a, b`` lists dependencies in ``sql/shared``;
each becomes a CTE of the same name and may have its own dependencies. The statements assume the UTC time zone.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_WITH_DIRECTIVE = "-- with:"


def _resolve_sql_dependencies(sql_path: Path, ctes: dict[str, str]) -> str:
    """Return the file's SQL body and add its transitive dependencies to ``ctes`` in dependency order."""
    text = sql_path.read_text(encoding="utf-8")
    if not text.startswith(_WITH_DIRECTIVE):
        return text
    header, body = text.split("\n", 1)
    for name in header.removeprefix(_WITH_DIRECTIVE).replace(",", " ").split():
        if name not in ctes:
            ctes[name] = _resolve_sql_dependencies(
                _SQL_DIR / "shared" / f"{name}.sql", ctes
            )
    return body


def _build_statement(sql_path: Path) -> str:
    ctes: dict[str, str] = {}
    body = _resolve_sql_dependencies(sql_path, ctes)
    if not ctes:
        return body
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def load_sql_definitions(partial: bool = False) -> dict[str, str]:
    """Map each query name to a self-contained SQL statement that reads from views named after the tables."""
    sql_dir = _SQL_DIR / "partial" if partial else _SQL_DIR
    return {
        sql_path.stem: _build_statement(sql_path)
        for sql_path in sorted(sql_dir.glob("*.sql"))
    }
