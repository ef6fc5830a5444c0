"""Validation suites. Each returns one row per check with a ``passed`` flag, enforced by ``require_checks_passed``."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.sql import quoted_list
from starwake.model.entities import OPERATIONS
from starwake.model.star import (
    DIM_CUSTOMER,
    DIM_PRODUCTS,
    FACT_DIMENSION_KEYS,
    FACT_KEYS,
    FACT_ORDERS,
    FOREIGN_KEYS,
    STAR_TABLES,
    ForeignKey,
    get_star_tables,
)
from starwake.model.table import Table
from starwake.operators.frames import parse_expressions, from_records, union_all
from starwake.operators.joins import filter_by_keys
from starwake.operators.ranges import (
    compute_covering_ranges,
    in_ranges_sql,
    compute_ranges_by_group,
)
from starwake.operators.versions import VERSION_ORDER, get_versions_of_matching_keys
from starwake.plans.backlog import get_pending_events
from starwake.plans.events import entity_filter_sql
from starwake.sources.scratch import Materializer, materialize
from starwake.sources.tables import DataFrameSnapshot, TableSnapshot

_EXAMPLES_IN_ERRORS = 20

_FACT_COUNTS = {"active_facts": "is_deleted = 0", "deleted_facts": "is_deleted = 1"}
# Counts are indexed after the foreign keys so they never match a dimension and the facts are read and shuffled once.
_FACT_CHECKS = {
    **{
        f"orphans:{key.column}": f"IF(is_deleted = 0, {key.column}, NULL)"
        for key in FACT_DIMENSION_KEYS
    },
    **{name: f"IF({condition}, 0L, NULL)" for name, condition in _FACT_COUNTS.items()},
}
_INCREMENTAL_CHECKS = (
    *_FACT_CHECKS,
    "duplicate_customers",
    "duplicate_products",
    "duplicate_facts",
)


class ChecksFailed(RuntimeError):
    """Raised when a check fails during strict validation."""


def require_checks_passed(
    report: DataFrame, get_detail: Callable[[], str] = str
) -> DataFrame:
    """Materialize and return the report, or raise ``ChecksFailed`` with the failed check names and ``get_detail()``."""
    report = materialize(report)
    failed = sorted(
        row.check_name
        for row in report.filter("NOT passed").select("check_name").collect()
    )
    if failed:
        raise ChecksFailed(
            f"Failed checks: {', '.join(failed)}. {get_detail()}".strip()
        )
    return report


def describe_unsupported(events: DataFrame) -> str:
    """Format an error detail listing the source tables in ``events`` that have no entity definition."""
    table_names = (
        events.filter(f"NOT {entity_filter_sql()}")
        .selectExpr("coalesce(source_table, '(null)') AS name")
        .distinct()
    )
    return _format_examples("Unsupported tables", table_names)


def describe_unresolved(lookups: DataFrame) -> str:
    """Format an error detail with examples of failed lookups, or return an empty string if there are none."""
    return _format_examples(
        "Unresolved lookups", lookups.select("entity", "missing_id").distinct()
    )


def _format_examples(heading: str, df: DataFrame) -> str:
    examples = [
        " ".join(map(str, row))
        for row in df.orderBy(*df.columns).take(_EXAMPLES_IN_ERRORS + 1)
    ]
    if len(examples) > _EXAMPLES_IN_ERRORS:
        examples[-1] = f"and {df.count() - _EXAMPLES_IN_ERRORS} more"
    return f"{heading}: {', '.join(examples)}." if examples else ""


def check_staging_health(
    log: DataFrame, watermark: int, strict: bool = False
) -> DataFrame:
    """Check the log for pending events, unsupported tables, truncates and invalid values in a single scan."""
    violations = {
        "pending": f"event_id > {watermark}",
        "unsupported_table": f"event_id > {watermark} AND NOT {entity_filter_sql()}",
        "truncate": "operation = 't'",
        "null_operation": "operation IS NULL",
        "unknown_operation": f"operation NOT IN ({quoted_list(OPERATIONS)})",
        "negative_position": "kafka_partition < 0 OR kafka_offset < 0",
        "processed_mismatch": "processed = (processed_at IS NULL)",
    }
    checks = ", ".join(
        f"struct('{name}' AS check_name, count_if({condition}) AS violations, "
        f"min(IF({condition}, event_id, NULL)) AS first_event_id)"
        for name, condition in violations.items()
    )
    report = log.selectExpr(f"array({checks}) AS checks").selectExpr("inline(checks)")
    report = report.selectExpr("*", "violations = 0 AS passed")
    return (
        require_checks_passed(
            report, lambda: describe_unsupported(get_pending_events(log, watermark))
        )
        if strict
        else report
    )


def _unpivot_key_references(
    df: DataFrame, indexed_keys: Iterable[tuple[int, str]]
) -> DataFrame:
    """Unpivot indexed SQL expressions into rows of ``number`` (the index), ``key`` (the value) and ``observed`` = 1."""
    pairs = [f"{index}, {key}" for index, key in indexed_keys]
    return df.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (number, key)", "1L AS observed"
    )


def _label_by_index_sql(labels: Iterable[str]) -> str:
    return f"get(array({quoted_list(labels)}), number)"


def _count_unmatched_keys(
    references: DataFrame, warehouse: TableSnapshot, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Aggregate ``_unpivot_key_references`` output and return the keys missing from their referenced dimension.

    Pre-aggregating reduces a hot key to one row, and a single join covers all foreign keys. An outer join is used
    because Spark would push an anti join below the aggregation. Soft-deleted dimension rows count as present, since
    old facts may still reference them.
    """
    dimension_keys = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS dimension", f"{table.key[0]} AS key"
        )
        for table in dict.fromkeys(key.dimension for key in foreign_keys)
    )
    reference_counts = (
        references.filter("key IS NOT NULL")
        .groupBy("number", "key")
        .agg(F.expr("sum(observed) AS observed"))
    )
    referenced_keys = reference_counts.selectExpr(
        "*",
        f"{_label_by_index_sql(key.dimension.name for key in foreign_keys)} AS dimension",
    )
    existing_keys = dimension_keys.distinct().selectExpr("*", "true AS found")
    return (
        referenced_keys.join(existing_keys, ["key", "dimension"], "left")
        .filter("found IS NULL")
        .drop("found")
    )


def _sum_findings_by_check(
    check_names: Sequence[str], findings: Sequence[DataFrame]
) -> DataFrame:
    """Sum findings by check, including checks with no findings."""
    zero_counts = [
        {"check_name": name, "observed": 0, "expected": 0} for name in check_names
    ]
    defaults = from_records(
        findings[0].sparkSession,
        zero_counts,
        "check_name string, observed bigint, expected bigint",
    )
    sums = parse_expressions("sum(observed) AS observed", "sum(expected) AS expected")
    report = union_all([defaults, *findings]).groupBy("check_name").agg(*sums)
    return report.selectExpr("*", "observed = expected AS passed")


def find_orphan_keys(
    warehouse: TableSnapshot, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return keys referenced by active rows but missing from their dimension, with the referencing row count."""

    def get_key_references(table: Table) -> DataFrame:
        indexed_keys = (
            (index, key.column)
            for index, key in enumerate(foreign_keys)
            if key.table == table
        )
        return _unpivot_key_references(warehouse.active(table), indexed_keys)

    references = union_all(
        map(get_key_references, dict.fromkeys(key.table for key in foreign_keys))
    )
    return _count_unmatched_keys(references, warehouse, foreign_keys).selectExpr(
        f"{_label_by_index_sql(key.table.name for key in foreign_keys)} AS table_name",
        f"{_label_by_index_sql(key.column for key in foreign_keys)} AS column_name",
        "key AS missing_key",
        "observed AS referring_rows",
    )


def find_duplicate_business_keys(warehouse: TableSnapshot) -> DataFrame:
    """Find customers and current products (no end date) that have more than one active surrogate key."""

    def select_keys(entity: str, table: Table, condition: str) -> DataFrame:
        active_rows = warehouse.active(table).filter(condition)
        return active_rows.selectExpr(
            f"'{entity}' AS entity",
            f"string({table.alternate_key}) AS business_id",
            f"{table.key[0]} AS key",
        )

    return (
        union_all(
            [
                select_keys("customer", DIM_CUSTOMER, "true"),
                select_keys("product", DIM_PRODUCTS, "end_date IS NULL"),
            ]
        )
        .groupBy("entity", "business_id")
        .agg(
            *parse_expressions(
                "count(*) AS key_count",
                "min(key) AS least_key",
                "max(key) AS greatest_key",
            )
        )
        .filter("key_count > 1")
    )


def validate_initial_load(
    warehouse: TableSnapshot,
    expected_rows: Mapping[str, int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate all stored rows after the initial load: ten row counts and the fact table's eight foreign keys.

    Each table is expected to have one row per key. Each entry in ``expected_rows`` adds a separate row count check.
    """
    expected_rows = expected_rows or {}
    keys = union_all(
        warehouse.read(table).selectExpr(*padded_key_sql(table))
        for table in STAR_TABLES
    )
    row_counts = keys.groupBy("table_name").agg(
        *parse_expressions(
            "count(*) AS observed", "count(DISTINCT key, subkey) AS keys"
        )
    )
    orphan_checks = {f"orphans:{key.column}": key.column for key in FACT_KEYS}
    references = _unpivot_key_references(
        warehouse.read(FACT_ORDERS), enumerate(orphan_checks.values())
    )
    findings = [
        row_counts.selectExpr(
            "concat('rows:', table_name) AS check_name", "observed", "keys AS expected"
        ),
        _count_unmatched_keys(references, warehouse, FACT_KEYS).selectExpr(
            f"{_label_by_index_sql(orphan_checks)} AS check_name", "observed"
        ),
        *(
            warehouse.read(table).selectExpr(
                f"'expected_rows:{table.name}' AS check_name",
                "count(*) AS observed",
                f"bigint({int(expected_rows[table.name])}) AS expected",
            )
            for table in get_star_tables(expected_rows)
        ),
    ]
    report = _sum_findings_by_check(
        [*(f"rows:{table.name}" for table in STAR_TABLES), *orphan_checks], findings
    )
    return require_checks_passed(report) if strict else report


def validate_incremental_load(
    warehouse: TableSnapshot, strict: bool = False
) -> DataFrame:
    """Validate the latest versions: active key uniqueness, five foreign keys, and active and deleted fact counts."""
    report = build_incremental_report(compute_incremental_findings(warehouse))
    return require_checks_passed(report) if strict else report


def build_incremental_report(findings: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_incremental_findings`` into a validation report.

    Findings never include duplicate facts: each key has one latest version, and a table is only considered compacted
    if it was written from latest versions or its key counts were verified.
    """
    return _sum_findings_by_check(_INCREMENTAL_CHECKS, [findings]).selectExpr(
        "check_name",
        "observed",
        f"passed OR check_name IN ({quoted_list(_FACT_COUNTS)}) AS passed",
    )


def compute_incremental_findings(warehouse: TableSnapshot) -> DataFrame:
    """Run the incremental checks on the full warehouse, reporting ``observed`` per missing ``key`` (0 for totals)."""
    return _get_unresolved_findings(
        _get_incremental_key_references(warehouse), warehouse
    )


def update_incremental_findings(
    findings: DataFrame,
    warehouse: TableSnapshot,
    validated_seq: int,
    keep: Materializer,
) -> DataFrame:
    """Update ``findings`` from a ``compute_incremental_findings`` run whose max ``insert_seq`` was ``validated_seq``.

    Writes since then must have been append-only. For each changed key, the previous contribution is subtracted and the
    current one added, so only the versions of those keys are shuffled. Previously missing keys are looked up again.
    """

    def filter_to_changed_keys(table: Table, versions: DataFrame) -> DataFrame:
        changed_keys = (
            warehouse.read(table)
            .filter(f"insert_seq > {validated_seq}")
            .select(*table.key)
            .distinct()
        )
        return filter_by_keys(
            versions.filter(
                in_ranges_sql(
                    table.key[0], compute_covering_ranges(changed_keys, table.key[0])
                )
            ),
            changed_keys,
        )

    current_tables = {
        FACT_ORDERS.name: keep(
            filter_to_changed_keys(FACT_ORDERS, warehouse.read(FACT_ORDERS))
        )
    }
    for table in (DIM_CUSTOMER, DIM_PRODUCTS):
        required_columns = (
            *table.key,
            table.alternate_key,
            *VERSION_ORDER,
            "is_deleted",
            "end_date",
        )
        versions = warehouse.read(table).select(*required_columns)
        business_ids = filter_to_changed_keys(table, versions).select(
            table.alternate_key
        )
        current_tables[table.name] = keep(
            get_versions_of_matching_keys(versions, table, business_ids)
        )
    previous_tables = {
        name: versions.filter(f"insert_seq <= {validated_seq}")
        for name, versions in current_tables.items()
    }
    additions, retractions = (
        _get_incremental_key_references(DataFrameSnapshot(warehouse.spark, tables))
        for tables in (current_tables, previous_tables)
    )
    references = keep(
        union_all(
            [
                _index_findings(findings),
                additions,
                retractions.withColumn("observed", -F.col("observed")),
            ]
        )
    )

    ranges = compute_ranges_by_group(references, "string(number)", "key")
    referenced_dimensions = {
        key.dimension.name: filter_by_keys(
            warehouse.read(key.dimension).filter(
                in_ranges_sql(key.column, ranges.get(str(index), []))
            ),
            references.filter(f"number = {index}")
            .selectExpr(f"key AS {key.column}")
            .distinct(),
        )
        for index, key in enumerate(FACT_DIMENSION_KEYS)
    }
    return _get_unresolved_findings(
        references, DataFrameSnapshot(warehouse.spark, referenced_dimensions)
    )


def _get_incremental_key_references(warehouse: TableSnapshot) -> DataFrame:
    duplicates = find_duplicate_business_keys(warehouse).selectExpr(
        "concat('duplicate_', entity, 's') AS check_name",
        "0L AS key",
        "key_count - 1 AS observed",
    )
    return _unpivot_key_references(
        warehouse.newest(FACT_ORDERS), enumerate(_FACT_CHECKS.values())
    ).union(_index_findings(duplicates))


def _index_findings(findings: DataFrame) -> DataFrame:
    check_index_sql = f"int(array_position(array({quoted_list(_INCREMENTAL_CHECKS)}), check_name) - 1) AS number"
    return findings.selectExpr(check_index_sql, "key", "observed")


def _get_unresolved_findings(
    references: DataFrame, dimensions: TableSnapshot
) -> DataFrame:
    unmatched = _count_unmatched_keys(
        references, dimensions, FACT_DIMENSION_KEYS
    ).filter("observed != 0")
    return unmatched.selectExpr(
        f"{_label_by_index_sql(_INCREMENTAL_CHECKS)} AS check_name", "key", "observed"
    )


def padded_key_sql(table: Table) -> list[str]:
    """Return SQL for ``table_name``, ``key`` and ``subkey``, a common schema for aggregating all tables together."""
    key, subkey = (*table.key, "0L")[:2]
    return [f"'{table.name}' AS table_name", f"{key} AS key", f"{subkey} AS subkey"]
