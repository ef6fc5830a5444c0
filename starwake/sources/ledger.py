"""The run ledger: an audit log of each batch's status, record counts and errors."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.calendar import as_utc
from starwake.model.staging import MAX_ERROR_LENGTH, RUN_LEDGER
from starwake.operators.frames import create_empty_df
from starwake.operators.versions import latest_per_key
from starwake.sources.files import Folder, unique_name

_logger = logging.getLogger(__name__)


@dataclass
class Run:
    """A run ledger entry. Timestamps are ISO 8601 strings."""

    run_id: str
    job_name: str
    started_at: str
    records_read: int
    status: str = "RUNNING"
    finished_at: str | None = None
    records_written: int = 0
    records_failed: int = 0
    error_message: str | None = None


class RunLedger:
    """Writes one small JSON file per status change, so failures are recorded even when no Spark task can run.

    Files are grouped into one directory per day, which makes old entries easy to purge.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    @contextmanager
    def record(self, job_name: str, records_read: int) -> Iterator[Run]:
        """Record a run as RUNNING on entry and as SUCCESS or FAILED on exit. The caller sets ``records_written``."""
        run = Run(unique_name(), job_name, as_utc().isoformat(), records_read)
        self._write(run)
        try:
            yield run
            run.status = "SUCCESS"
        except BaseException as error:
            run.status, run.records_failed = "FAILED", records_read
            run.error_message = (str(error) or repr(error))[:MAX_ERROR_LENGTH]
            raise
        finally:
            run.finished_at = as_utc().isoformat()
            self._write(run)
            _logger.info(
                "%s: %s, read %d, wrote %d",
                job_name,
                run.status,
                records_read,
                run.records_written,
            )

    @contextmanager
    def record_failure(self, job_name: str) -> Iterator[None]:
        """Record a FAILED run only if the block raises. Use this when reading a batch that may be empty."""
        try:
            yield
        except BaseException:
            with self.record(job_name, records_read=0):
                raise

    def runs(self) -> DataFrame:
        """Return one row per run with its latest status. A run stuck in RUNNING was killed."""
        if not self._folder.exists():
            return create_empty_df(self._spark, RUN_LEDGER)
        entries_df = self._spark.read.schema(RUN_LEDGER.ddl).json(
            self._folder.path, recursiveFileLookup=True
        )
        return latest_per_key(entries_df, RUN_LEDGER.key, ["finished_at"])

    def _write(self, run: Run) -> None:
        run_date = run.started_at.partition("T")[0]
        self._folder.create_text(
            f"{run_date}/{run.run_id}-{run.status.lower()}.json",
            json.dumps(asdict(run)),
        )
