"""Platform-wide health check for monitoring and post-deployment verification."""

from pyspark.sql import DataFrame

from starwake.functions.sql import quoted_list
from starwake.model.staging import POSITION_COLUMNS, RUN_STATUSES
from starwake.model.star import FACT_ORDERS
from starwake.operators.frames import union_all
from starwake.plans.backlog import get_pending_events
from starwake.plans.checks import require_checks_passed, validate_incremental_load
from starwake.plans.reports import FILTER_NAMES, get_filter_values
from starwake.sources.tables import TableSnapshot


def check_platform_health(
    log: DataFrame,
    runs: DataFrame,
    watermark: int,
    warehouse: TableSnapshot,
    strict: bool = False,
) -> DataFrame:
    """Validate the staging log, ingest ``runs`` and warehouse, and check that each dashboard filter has a value.

    Staging checks fail if an event is pending or has a null position column, or if a run has a null or unknown status.
    """
    violations = {
        "pending_events": get_pending_events(log, watermark),
        "null_position": log.filter(
            " OR ".join(f"{column} IS NULL" for column in POSITION_COLUMNS)
        ),
        "unknown_run_status": runs.filter(
            f"status IS NULL OR status NOT IN ({quoted_list(RUN_STATUSES)})"
        ),
    }
    staging_checks = union_all(
        df.selectExpr(
            f"'{name}' AS check_name", "count(*) AS observed", "count(*) = 0 AS passed"
        )
        for name, df in violations.items()
    )
    filter_counts_sql = ", ".join(
        f"struct('filter_values:{name}' AS check_name, count_if(filter_name = '{name}') AS observed)"
        for name in FILTER_NAMES
    )
    filter_counts = get_filter_values(
        warehouse.active(FACT_ORDERS), warehouse
    ).selectExpr(f"array({filter_counts_sql}) AS checks")
    components = {
        "staging": staging_checks,
        "warehouse": validate_incremental_load(warehouse),
        "dashboard": filter_counts.selectExpr("inline(checks)").selectExpr(
            "*", "observed > 0 AS passed"
        ),
    }
    report = union_all(
        checks.selectExpr(f"'{name}' AS component", "*")
        for name, checks in components.items()
    )
    return require_checks_passed(report) if strict else report
