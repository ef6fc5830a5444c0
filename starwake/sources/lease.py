"""An expiring lease that prevents concurrent runs without letting a killed job hold a lock forever."""

import logging
import threading
import time
from collections.abc import Mapping
from typing import Any

from starwake.sources.files import unique_name
from starwake.sources.store import Store

DEFAULT_LEASE_SECONDS = 90

_RENEWALS_PER_LEASE = 3
_MIN_SLEEP_SECONDS = 0.1

_logger = logging.getLogger(__name__)


class AlreadyRunning(RuntimeError):
    """Raised when another run holds the lease."""


class Lease:
    """A context manager that holds a lease, persisted as a store mark and renewed by a heartbeat thread.

    A live run holds the lease for as long as it needs, while a killed run's lease expires quickly. A holder paused past
    the expiry detects a lost lease through ``renew``, so it should call that before committing. Correctness does not
    depend on clocks: if two runs do overlap, only one can commit.
    """

    def __init__(
        self, store: Store, name: str, ttl_seconds: float = DEFAULT_LEASE_SECONDS
    ):
        self._store = store
        self._mark = f"lease:{name}"
        self._seconds = ttl_seconds
        self._owner = unique_name()
        self._ended = threading.Event()
        self._heartbeat = threading.Thread(
            target=self._keep_renewing, name=self._mark, daemon=True
        )

    def __enter__(self) -> "Lease":
        self.renew()
        self._heartbeat.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._ended.set()
        self._heartbeat.join()
        self._store.update_marks(self._released)

    def renew(self) -> None:
        """Acquire or extend the lease. Raise ``AlreadyRunning`` if another run holds it."""
        self._store.update_marks(self._claimed)

    def _keep_renewing(self) -> None:
        while not self._ended.wait(
            max(self._seconds / _RENEWALS_PER_LEASE, _MIN_SLEEP_SECONDS)
        ):
            try:
                self.renew()
            except AlreadyRunning:
                return
            except Exception:
                _logger.warning(
                    "could not renew %s and will try again", self._mark, exc_info=True
                )

    def _claimed(self, marks: Mapping[str, Any]) -> dict[str, Any]:
        holder, now = marks.get(self._mark), time.time()
        if holder and holder["owner"] != self._owner and holder["expires"] > now:
            raise AlreadyRunning(
                f"another run holds {self._mark} for {holder['expires'] - now:.0f} more seconds"
            )
        return {self._mark: {"owner": self._owner, "expires": now + self._seconds}}

    def _released(self, marks: Mapping[str, Any]) -> dict[str, Any]:
        holder = marks.get(self._mark)
        return {self._mark: None} if holder and holder["owner"] == self._owner else {}
