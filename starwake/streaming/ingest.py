"""Streaming ingestion of CDC messages into the staging log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwake.jobs.staging import stage_messages
from starwake.sources.feeds import DEFAULT_INTERVAL
from starwake.sources.staging_log import StagingLog
from starwake.streaming.batches import for_each_batch


def start_ingest(
    messages: DataFrame,
    log: StagingLog,
    checkpoint_path: str,
    interval: str | None = DEFAULT_INTERVAL,
    job_name: str = "ingest",
) -> StreamingQuery:
    """Stage a stream of messages in the background; see ``stage_messages`` for the per-batch logic.

    Messages are deduplicated by Kafka position rather than batch ID, so each position is staged exactly once
    even if messages are redelivered, a batch is replayed after a restart, or the checkpoint is lost.
    """
    return for_each_batch(
        messages,
        lambda batch_df: stage_messages(batch_df, log, job_name),
        checkpoint_path,
        interval,
    )


def ingest_available(
    messages: DataFrame, log: StagingLog, checkpoint_path: str, job_name: str = "ingest"
) -> None:
    """Stage all messages received since the last call in micro-batches, blocking until complete."""
    start_ingest(messages, log, checkpoint_path, None, job_name).awaitTermination()
