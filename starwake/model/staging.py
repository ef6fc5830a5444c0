"""Staging table definitions, between the message broker and the warehouse."""

from starwake.model.table import Table

PARTITION_COLUMNS = ("kafka_topic", "kafka_partition")
POSITION_COLUMNS = (*PARTITION_COLUMNS, "kafka_offset")
# Identifies a row in a source table.
ROW_KEY = ("source_table", "business_key")
# Identifies a customer, product or order. An order's header and lines share the order's key.
SUBJECT_KEY = ("entity", "business_id")

MAX_ERROR_LENGTH = 4000
RUN_STATUSES = ("RUNNING", "SUCCESS", "FAILED")

_POSITION_DDL = "kafka_topic string, kafka_partition int, kafka_offset bigint"

CHANGE_MESSAGES = Table(
    "change_messages",
    f"{_POSITION_DDL}, kafka_timestamp timestamp, message_key binary, message_value binary",
    key=POSITION_COLUMNS,
)

CDC_EVENTS = Table(
    "cdc_events",
    f"event_id bigint, {_POSITION_DDL}, kafka_timestamp timestamp, event_key string, before_data string, "
    "after_data string, operation string, source_database string, source_schema string, "
    "source_table string, source_change_lsn string, source_commit_lsn string, "
    "source_timestamp timestamp, is_snapshot boolean, processed boolean, processed_at timestamp, "
    "ingested_at timestamp",
    key=("event_id",),
)

ARCHIVED_EVENTS = Table("archived_events", CDC_EVENTS.ddl, key=CDC_EVENTS.key)

SOURCE_STATE = Table(
    "source_state",
    "source_table string, business_key string, source_event_id bigint, source_operation string, "
    "source_timestamp timestamp, is_live boolean, after_data string, entity string, business_id string, "
    "id_number bigint",
    key=ROW_KEY,
    sorted_by=("entity", "id_number"),
)

MESSAGE_ERRORS = Table(
    "message_errors",
    f"job_name string, {_POSITION_DDL}, error_type string, error_message string, message_key binary, "
    "message_value binary, created_at timestamp",
    key=POSITION_COLUMNS,
)

RUN_LEDGER = Table(
    "run_ledger",
    "run_id string, job_name string, status string, started_at timestamp, finished_at timestamp, "
    "records_read bigint, records_written bigint, records_failed bigint, error_message string",
    key=("run_id",),
)

# Run history of a legacy ingestion pipeline, from before its event log was adopted.
PIPELINE_RUNS = Table(
    "pipeline_runs",
    "run_id bigint, pipeline_name string, started_at timestamp, finished_at timestamp, status string, "
    "records_read bigint, records_written bigint, records_failed bigint, error_message string",
    key=("run_id",),
)

OFFSET_SPANS = Table(
    "offset_spans",
    "kafka_topic string, kafka_partition int, first_offset bigint, last_offset bigint",
    key=PARTITION_COLUMNS,
)

PROCESSED_STEPS = Table(
    "processed_steps",
    "last_event_id bigint, processed_at timestamp",
    key=("last_event_id",),
)

LOAD_WATERMARKS = Table(
    "load_watermarks",
    "load_name string, last_event_id bigint, created_at timestamp, updated_at timestamp",
    key=("load_name",),
)
