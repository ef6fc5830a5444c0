"""Seed data and failure injection for the staging log and the warehouse."""

from pathlib import Path

from starwake.model.staging import CDC_EVENTS
from starwake.sources.staging_log import StagingLog
from tests.support.builders import stored
from tests.support.rows import frame

NON_CDC_ROWS = {
    "dim_suppliers": [stored(supplier_key=11, supplier_alternate_key=1)],
    "dim_employees": [stored(employee_key=21, employee_alternate_key=1)],
    "dim_shippers": [stored(shipper_key=31, shipper_alternate_key=1)],
}


class InjectedFailure(RuntimeError):
    """An error raised deliberately by a test."""


def stage_events(log: StagingLog, *events: dict) -> None:
    """Append events to the staging log unchanged."""
    transaction = log.store.begin()
    transaction.append(CDC_EVENTS, frame(log.spark, CDC_EVENTS, events).coalesce(1))
    transaction.commit()


def inject_failure(
    instance,
    method_name: str,
    times: int = 1,
    when=lambda *_: True,
    message: str = "outage",
) -> None:
    """Patch this instance's method to raise ``InjectedFailure`` on the next ``times`` calls whose args satisfy ``when``."""
    original = getattr(instance, method_name)
    pending_failures = [InjectedFailure(message) for _ in range(times)]

    def wrapper(*args, **kwargs):
        if pending_failures and when(*args):
            raise pending_failures.pop()
        return original(*args, **kwargs)

    setattr(instance, method_name, wrapper)
