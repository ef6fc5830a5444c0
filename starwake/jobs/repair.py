"""Targeted repair of orders whose warehouse data has drifted from the log, without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame

from starwake.functions.calendar import as_utc
from starwake.jobs.applying import append_changes, plan_changes
from starwake.jobs.incremental import LoadOptions, find_backlog
from starwake.model.entities import ORDER_DETAILS, ORDERS
from starwake.model.staging import SUBJECT_KEY
from starwake.operators.frames import parse_expressions, union_all
from starwake.operators.joins import lookup_join
from starwake.plans.events import extract_affected_ids
from starwake.plans.warehouse_audit import get_latest_order_events, diff_order_lines
from starwake.sources.scratch import materialize, scratch_tables
from starwake.sources.staging_log import DEFAULT_LOAD_NAME, StagingLog
from starwake.sources.store import Store


def repair_drift(
    log: StagingLog,
    warehouse: Store,
    run_time: datetime | None = None,
    load_name: str = DEFAULT_LOAD_NAME,
) -> DataFrame:
    """Reload every order whose facts differ from the log as of the watermark, without advancing the watermark.

    Orders with pending events are skipped because the next load rebuilds them. Returns the number of mismatched order
    lines per problem type, before and after the repair. Remaining mismatches are lines of skipped orders and lines
    with unresolved lookups, which are now quarantined.
    """
    transaction = warehouse.begin()
    backlog = find_backlog(
        log, transaction.base, LoadOptions(run_time=run_time, load_name=load_name)
    )
    order_events = get_latest_order_events(log.events(backlog.log), backlog.watermark)
    diff_before = materialize(diff_order_lines(order_events, transaction.base))

    drifted_ids = diff_before.selectExpr(
        f"'{ORDERS.subject}' AS entity", "string(order_id) AS business_id"
    )
    pending_ids = (
        extract_affected_ids(backlog.events, [ORDERS, ORDER_DETAILS])
        .select(*SUBJECT_KEY)
        .distinct()
    )
    with scratch_tables(log.spark) as materializer:
        ids_to_repair = lookup_join(drifted_ids, pending_ids, SUBJECT_KEY, "left_anti")
        run_time_utc = as_utc(run_time)
        changes = plan_changes(
            ids_to_repair,
            backlog.log,
            backlog.end,
            transaction.base,
            run_time_utc,
            materializer,
            not backlog.is_empty,
        )
        append_changes(transaction, changes, last_write_wins=True)
    diff_after = diff_order_lines(order_events, transaction.commit())

    mismatches = union_all(
        [
            diff_before.selectExpr("problem", "1 AS before"),
            diff_after.selectExpr("problem", "1 AS after"),
        ]
    )
    return mismatches.groupBy("problem").agg(
        *parse_expressions(
            "count(before) AS lines_before", "count(after) AS lines_after"
        )
    )
