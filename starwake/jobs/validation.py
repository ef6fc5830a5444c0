"""Post-load validation, with reports stored alongside the validated warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame

from starwake.functions.calendar import as_utc, timestamp_literal
from starwake.model.star import (
    CDC_TARGET_TABLES,
    NON_CDC_DIMENSIONS,
    VALIDATION_FINDINGS,
    VALIDATION_REPORTS,
)
from starwake.plans.checks import (
    update_incremental_findings,
    compute_incremental_findings,
    build_incremental_report,
)
from starwake.sources.scratch import scratch_tables
from starwake.sources.store import Transaction
from starwake.sources.warehouse import GENERATION, last_insert_seq

_FINDINGS_AS_OF = "findings_as_of"


def save_report(
    transaction: Transaction,
    suite: str,
    report: DataFrame,
    warehouse_version: int,
    run_time: datetime | None,
) -> DataFrame:
    """Append a validation suite's report for a warehouse version and return the written rows."""
    default_columns = (
        [] if "expected" in report.columns else ["bigint(NULL) AS expected"]
    )
    report_with_metadata = report.selectExpr(
        "*",
        *default_columns,
        f"'{suite}' AS suite",
        f"bigint({warehouse_version}) AS warehouse_version",
        f"{timestamp_literal(as_utc(run_time))} AS checked_at",
    )
    return transaction.append(VALIDATION_REPORTS, report_with_metadata)


def validate_changes(transaction: Transaction) -> DataFrame:
    """Validate incrementally and return a report covering the whole warehouse.

    Findings are stored for the next call, so the cost scales with the data loaded since the last validation. They are
    fully recomputed on the first call, and after a table is rewritten or modified by anything other than a load.
    """
    warehouse = transaction.base
    base_parts = [warehouse.base_part(table) for table in CDC_TARGET_TABLES]
    fingerprint = [
        warehouse.marks.get(GENERATION),
        base_parts,
        [warehouse.parts_of(table) for table in NON_CDC_DIMENSIONS],
    ]
    previous_fingerprint, validated_seq = warehouse.marks.get(_FINDINGS_AS_OF) or (
        None,
        None,
    )
    with scratch_tables(warehouse.spark) as keep:
        if fingerprint == previous_fingerprint:
            findings = update_incremental_findings(
                warehouse.read(VALIDATION_FINDINGS), warehouse, validated_seq, keep
            )
        else:
            findings = compute_incremental_findings(warehouse)
        findings = transaction.replace(VALIDATION_FINDINGS, findings)
    transaction.set_mark(_FINDINGS_AS_OF, [fingerprint, last_insert_seq(warehouse)])
    return build_incremental_report(findings)
