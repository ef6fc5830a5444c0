"""Queries that stage change messages and audit their delivery."""

from pyspark.sql import DataFrame, SparkSession

from starwake.jobs.staging import write_dead_letters, stage_messages
from starwake.model.staging import (
    CDC_EVENTS,
    CHANGE_MESSAGES,
    PIPELINE_RUNS,
    POSITION_COLUMNS,
)
from starwake.operators.frames import union_all
from starwake.plans import delivery
from starwake.plans.messages import (
    filter_accepted_events,
    deduplicate_messages,
    parse_messages,
)
from starwake.queries.workspace import RUN_TIME, Workspace, read_log, read_messages
from starwake.sources.staging_log import StagingLog
from starwake.sources.tables import ParquetFolder
from starwake.streaming.ingest import ingest_available


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, accepted messages with their envelopes parsed into staging columns. Nothing is written."""
    return filter_accepted_events(
        parse_messages(deduplicate_messages(read_messages(spark, data_dir)))
    ).drop("deliveries")


def stream_ingest_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a copy of the log and return the events that were appended."""
    workspace = Workspace(spark, data_dir)
    initial_snapshot = workspace.log.store.snapshot()
    ingest_available(
        workspace.stream(CHANGE_MESSAGES), workspace.log, workspace.path("progress")
    )
    appended_events = workspace.log.store.snapshot().added_since(
        initial_snapshot, CDC_EVENTS
    )
    return appended_events.drop("processed", "processed_at", "ingested_at")


def backfill_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all messages in one batch and return the new events, whose IDs continue the log's sequence without gaps."""
    events = stage_messages(
        read_messages(spark, data_dir),
        Workspace(spark, data_dir).log,
        run_time=RUN_TIME,
    )
    return events.select("event_id", *POSITION_COLUMNS, "source_table", "operation")


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages to the dead-letter table and return their positions and rejection reasons."""
    log = StagingLog(spark, Workspace(spark, data_dir).path("staging"))
    dead_letters = write_dead_letters(
        read_messages(spark, data_dir), log, run_time=RUN_TIME
    )
    value_bytes_sql = "bigint(coalesce(length(message_value), 0)) AS value_bytes"
    return dead_letters.selectExpr(
        *POSITION_COLUMNS, "error_type", value_bytes_sql, "error_message"
    )


def ingest_replay_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream twice, each time with a fresh checkpoint, and return the ledger totals for each pass."""
    workspace = Workspace(spark, data_dir)
    logs_by_pass = {}
    for pass_number in (1, 2):
        ingest_available(
            workspace.stream(CHANGE_MESSAGES),
            workspace.log,
            workspace.path(f"progress_{pass_number}"),
            f"pass_{pass_number}",
        )
        logs_by_pass[pass_number] = workspace.log.events()
    successful_runs = workspace.log.ledger.runs().filter("status = 'SUCCESS'")
    metric_exprs = [
        f"coalesce(sum(records_{metric}), 0) AS records_{metric}"
        for metric in ("read", "written", "failed")
    ]
    return union_all(
        successful_runs.filter(f"job_name = 'pass_{pass_number}'")
        .selectExpr(f"{pass_number} AS pass_number", "count(*) AS runs", *metric_exprs)
        .withColumn("staged_events", log.selectExpr("count(*)").scalar())
        for pass_number, log in logs_by_pass.items()
    )


def partition_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered messages with the staging log per topic partition."""
    return delivery.audit_partition_delivery(
        read_messages(spark, data_dir), read_log(spark, data_dir)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are neither staged nor pending, which indicate lost messages."""
    return delivery.find_offset_gaps(
        read_messages(spark, data_dir), read_log(spark, data_dir)
    )


def reconcile_ledger_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the run ledger with staged events by day, and report failed or unfinished runs."""
    return delivery.ledger_against_log(
        ParquetFolder(spark, data_dir).read(PIPELINE_RUNS), read_log(spark, data_dir)
    )
