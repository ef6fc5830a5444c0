"""Kafka and file-based streaming sources for change messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starwake.model.staging import CHANGE_MESSAGES
from starwake.model.table import Table

DEFAULT_INTERVAL = "5 seconds"
DEFAULT_MESSAGES_PER_BATCH = 10_000
DEFAULT_FILES_PER_BATCH = 1_000

# Columns of Spark's Kafka source, ordered to match the change message schema.
_BROKER_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")

_MESSAGES_PER_TASK = 100_000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "3650000d"


def kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str],
    messages_per_batch: int = DEFAULT_MESSAGES_PER_BATCH,
) -> dict[str, str]:
    """Build options that read from the earliest offsets and skip expired ones, which ``find_offset_gaps`` reports later.

    High-volume partitions are split across tasks, so parallelism is not limited by the Kafka partition count.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": str(messages_per_batch),
        "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
    }


def to_change_messages(records: DataFrame) -> DataFrame:
    """Map batch or streaming Kafka source records to the change message schema."""
    return records.select(*_BROKER_COLUMNS).toDF(*CHANGE_MESSAGES.columns)


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream change messages from Kafka; see ``kafka_options``. Requires the spark-sql-kafka package."""
    return to_change_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: Table = CHANGE_MESSAGES,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from files as they arrive in a directory, oldest file first. Files are never skipped due to age."""
    reader = spark.readStream.schema(table.ddl).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.format(file_format).load(path)
