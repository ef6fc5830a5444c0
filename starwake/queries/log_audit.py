"""Checks and audits of the staging log."""

from pyspark.sql import DataFrame, SparkSession

from starwake.plans import checks, delivery, estimates, image_quality
from starwake.queries.workspace import read_log
from starwake.sources.staging_log import get_processed_watermark


def staging_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the log for backlog, unsupported tables, truncate events and out-of-domain values."""
    log = read_log(spark, data_dir)
    return checks.check_staging_health(log, get_processed_watermark(log))


def resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes that were staged again at a different offset."""
    return delivery.find_resent_changes(read_log(spark, data_dir))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were staged after a newer change to the same row."""
    return delivery.find_out_of_order_events(read_log(spark, data_dir))


def broken_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates and deletes inconsistent with the previous event, which suggests lost or reordered changes."""
    return delivery.find_broken_change_chains(read_log(spark, data_dir))


def image_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields present in row images to detect schema drift from added or dropped columns."""
    return image_quality.detect_field_drift(read_log(spark, data_dir))


def image_conversion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row image values that cannot be converted to their declared type."""
    return image_quality.find_conversion_errors(read_log(spark, data_dir))


def updated_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often update events change each source column's value."""
    return image_quality.count_field_updates(read_log(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of source-to-log ingestion lag per table and day."""
    return estimates.estimate_ingest_lag(read_log(spark, data_dir))


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: source rows that account for at least 0.1% of all events."""
    return estimates.find_hot_keys(read_log(spark, data_dir))
