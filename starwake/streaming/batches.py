"""Helper for applying a function to each micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes the available data and stops if none is given.

    Spark commits a batch to ``checkpoint_path`` only after ``handler`` returns, so a failed or interrupted
    batch is replayed on restart. ``handler`` must therefore be idempotent.
    """
    writer = stream.writeStream.foreachBatch(lambda df, _: handler(df)).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
