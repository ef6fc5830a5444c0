"""Starwake keeps a star schema in sync with a change data capture (CDC) feed, using Apache Spark.

This package exports the entry points for running the platform. See ``starwake.plans`` for reports and audits, and
``starwake.queries`` for predefined queries over a folder of tables.
"""

from starwake.jobs.catch_up import catch_up
from starwake.jobs.control import initialize_load_control
from starwake.jobs.full_refresh import full_refresh, load_mapped_tables
from starwake.jobs.incremental import LoadOptions, load_batch
from starwake.jobs.publishing import refresh_dashboard
from starwake.jobs.staging import stage_messages
from starwake.plans.checks import ChecksFailed
from starwake.plans.reports import Filters
from starwake.session import build_session
from starwake.sources.mapped import ColumnMap
from starwake.sources.staging_log import StagingLog
from starwake.sources.tables import ParquetFolder
from starwake.streaming.ingest import start_ingest
from starwake.streaming.platform import keep_in_sync, run_end_to_end

__version__ = "0.2.0"

__all__ = [
    "ChecksFailed",
    "ColumnMap",
    "Filters",
    "LoadOptions",
    "ParquetFolder",
    "StagingLog",
    "build_session",
    "catch_up",
    "full_refresh",
    "initialize_load_control",
    "keep_in_sync",
    "load_batch",
    "load_mapped_tables",
    "refresh_dashboard",
    "run_end_to_end",
    "stage_messages",
    "start_ingest",
]
