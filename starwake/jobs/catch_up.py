"""Scheduler entry point that processes a backlog in repeated load-and-validate runs."""

import logging
from collections.abc import Callable
from typing import TypeVar

from starwake.jobs.incremental import (
    LoadOptions,
    LoadResult,
    applied_watermark_key,
    load_batch,
)
from starwake.jobs.validation import save_report, validate_changes
from starwake.plans.checks import ChecksFailed, require_checks_passed
from starwake.sources.lease import DEFAULT_LEASE_SECONDS, AlreadyRunning, Lease
from starwake.sources.staging_log import StagingLog
from starwake.sources.store import Store

Result = TypeVar("Result")

_logger = logging.getLogger(__name__)


def catch_up(
    log: StagingLog,
    warehouse: Store,
    options: LoadOptions | None = None,
    lease_seconds: float = DEFAULT_LEASE_SECONDS,
) -> list[LoadResult]:
    """Load and validate batches until all events pending at the start have been applied.

    Only one catch-up per load name can be active at a time; a second raises ``AlreadyRunning``. Each run reads the
    stored watermark and commits its own, so the job can be stopped and resumed at any point. A failed run is retried
    once. Every run's validation report is saved; a strict load also stops on a failed check.
    """
    options = options or LoadOptions()
    runs: list[LoadResult] = []
    with Lease(warehouse, options.load_name, lease_seconds) as lease:
        _validate_last_run(warehouse, options, strict=False)
        while not runs or runs[-1].watermark < runs[0].log_end:
            runs.append(
                _run_with_retry(
                    lambda: load_batch(log, warehouse, options, confirm=lease.renew)
                )
            )
            _run_with_retry(
                lambda: _validate_last_run(warehouse, options, options.strict)
            )
            _logger.info(
                "loaded up to event %d of %d", runs[-1].watermark, runs[-1].log_end
            )
    return [run for run in runs if run.events]


def _validate_last_run(warehouse: Store, options: LoadOptions, strict: bool) -> None:
    """Save a validation report for the last run if it has none. With ``strict``, the current warehouse must pass."""
    transaction = warehouse.begin()
    snapshot = transaction.base
    validated_key = f"validated:{options.load_name}"
    applied_watermark = snapshot.marks.get(applied_watermark_key(options.load_name))
    has_report = applied_watermark == snapshot.marks.get(validated_key)
    if has_report and not strict:
        return
    report = validate_changes(transaction)
    if not has_report:
        report = save_report(
            transaction, "incremental", report, snapshot.version, options.run_time
        )
        transaction.set_mark(validated_key, applied_watermark)
    transaction.commit()
    if strict:
        require_checks_passed(report)


def _run_with_retry(step: Callable[[], Result]) -> Result:
    try:
        return step()
    except (ChecksFailed, AlreadyRunning):
        raise
    except Exception:
        _logger.warning("a step failed and is tried once more", exc_info=True)
        return step()
