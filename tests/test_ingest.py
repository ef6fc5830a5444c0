"""Tests for exactly-once staging across restarts, failures and redeliveries. Malformed messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from starwake.jobs.compaction import compact_log
from starwake.jobs.staging import write_dead_letters, stage_messages
from starwake.model.entities import CUSTOMERS
from starwake.model.staging import CHANGE_MESSAGES
from starwake.plans.state import get_current_rows
from starwake.sources.feeds import to_change_messages, read_file_stream, kafka_options
from starwake.sources.staging_log import StagingLog
from starwake.streaming.ingest import ingest_available
from tests.support.builders import (
    MARCH,
    RUN_TIME,
    make_customer,
    make_envelope,
    make_message,
)
from tests.support.rows import deliver, frame, collect_dicts, collect_sorted_tuples

LEDGER_COUNTS = ("status", "records_read", "records_written", "records_failed")


def change(offset, **kwargs) -> dict:
    return make_message(
        offset, make_envelope("Customers", "u", make_customer()), **kwargs
    )


@pytest.fixture
def log(spark, tmp_path):
    return StagingLog(spark, tmp_path / "staging")


@pytest.fixture
def ingest(spark, tmp_path, log):
    """Return a function that writes each message list to a file, then ingests available files, one per micro-batch."""

    def run_ingest(*batches):
        for messages in batches:
            deliver(tmp_path / "inbox", CHANGE_MESSAGES, messages)
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
        ingest_available(stream_df, log, str(tmp_path / "progress"))

    return run_ingest


def test_stream_resumes_and_skips_redeliveries(log, ingest):
    ingest([change(1), change(0), change(1), make_message(2, "{cut")], [])
    ingest([change(1), make_message(2, "{cut"), change(3), make_message(4, None)])

    staged = collect_sorted_tuples(
        log.events(), "event_id", "kafka_offset", "processed", "ingested_at IS NOT NULL"
    )
    assert staged == [(1, 0, False, True), (2, 1, False, True), (3, 3, False, True)]
    errors = collect_sorted_tuples(
        log.rejected_messages(),
        "kafka_offset",
        "job_name",
        "error_type",
        "message_value",
    )
    assert errors == [(2, "ingest", "malformed", b"{cut"), (4, "ingest", "empty", None)]
    assert collect_sorted_tuples(log.ledger.runs(), *LEDGER_COUNTS) == [
        ("SUCCESS", 2, 1, 0),
        ("SUCCESS", 3, 2, 0),
    ]


def test_backdated_file_is_staged_after_restart(tmp_path, log, ingest):
    ingest([change(0)])
    deliver(tmp_path / "inbox", CHANGE_MESSAGES, [change(1)], days_old=365)
    ingest([change(2)])
    assert collect_sorted_tuples(log.events(), "kafka_offset") == [(0,), (1,), (2,)]


def test_unreadable_batch_is_recorded_as_failed(tmp_path, log, ingest):
    ingest([change(0)])
    (tmp_path / "inbox" / "damaged.parquet").write_text("no Parquet at all")
    with pytest.raises(StreamingQueryException):
        ingest()
    runs = collect_sorted_tuples(
        log.ledger.runs(), *LEDGER_COUNTS, "error_message IS NOT NULL"
    )
    assert runs == [("FAILED", 0, 0, 0, True), ("SUCCESS", 1, 1, 0, False)]


def test_unbalanced_brackets_and_trailing_content_are_malformed(spark, log):
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        ']},"x":{"":[1',
        '],"":[{"op":"c"}',
        "]}}",
        ',{"op":"c"}',
    ]
    messages = [
        make_message(offset, '{"op":"c"}' + suffix)
        for offset, suffix in enumerate(suffixes)
    ]
    errors_df = write_dead_letters(frame(spark, CHANGE_MESSAGES, messages), log)
    assert collect_sorted_tuples(errors_df, "error_type") == [("malformed",)] * len(
        suffixes
    )


def test_unquoted_numbers_in_string_fields_are_preserved_end_to_end(spark, log):
    image = r'{"CustomerID": "A\"}", "Phone": 555.1200, "PostalCode": 12E3}'
    value = f'{{"payload": {{"op": "c", "after": {image}, "source": {{"table": "Customers"}}}}}}'
    staged_df = stage_messages(
        frame(spark, CHANGE_MESSAGES, [make_message(0, value)]), log
    )
    assert collect_sorted_tuples(
        get_current_rows(staged_df, CUSTOMERS), "phone", "postal_code"
    ) == [("555.1200", "12E3")]


def test_ledger_records_in_progress_run(log):
    with log.ledger.record("ingest", 5):
        assert collect_sorted_tuples(
            log.ledger.runs(), *LEDGER_COUNTS, "finished_at"
        ) == [("RUNNING", 5, 0, 0, None)]


def test_dead_letters_are_deduplicated_across_jobs(spark, log):
    long_message = make_message(1, "?" * 9000)
    messages_df = frame(
        spark,
        CHANGE_MESSAGES,
        [change(0), long_message, long_message, make_message(2, {"op": "C"})],
    )
    write_dead_letters(messages_df, log, run_time=RUN_TIME)
    write_dead_letters(messages_df, log)
    stage_messages(messages_df, log)
    errors = collect_sorted_tuples(
        log.rejected_messages(),
        "error_type",
        "length(message_value)",
        "created_at",
        "error_message",
    )
    assert [error[:3] for error in errors] == [
        ("malformed", 9000, RUN_TIME),
        ("unknown_operation", 11, RUN_TIME),
    ]
    assert all(0 < len(error[3]) <= 4000 for error in errors)


def test_kafka_source_reads_from_earliest_offset_with_rate_limit(spark):
    options = kafka_options("broker:9092", ["orders", "customers"], 500)
    expected = {
        "subscribe": "orders,customers",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected.items() <= options.items()

    ddl = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    records_df = frame(spark, ddl, [(b"k", b"v", "orders", 2, 7, MARCH, 0)])
    assert collect_dicts(to_change_messages(records_df)) == [
        make_message(7, b"v", b"k", "orders", 2)
    ]
