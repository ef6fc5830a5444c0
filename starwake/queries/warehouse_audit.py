"""Checks and audits of the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starwake.model.staging import PIPELINE_RUNS
from starwake.model.star import FACT_ORDERS
from starwake.plans import checks, health, warehouse_audit
from starwake.queries.workspace import read_log
from starwake.sources.staging_log import get_processed_watermark
from starwake.sources.tables import ParquetFolder


def validate_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate row counts, key uniqueness and the fact table's eight foreign keys after the initial load."""
    return checks.validate_initial_load(ParquetFolder(spark, data_dir))


def validate_incremental_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the versioned warehouse: active key uniqueness, referential integrity, and active and deleted facts."""
    return checks.validate_incremental_load(ParquetFolder(spark, data_dir))


def platform_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the staging log and run ledger are healthy, the warehouse is valid and the dashboard has data."""
    log = read_log(spark, data_dir)
    tables = ParquetFolder(spark, data_dir)
    return health.check_platform_health(
        log, tables.read(PIPELINE_RUNS), get_processed_watermark(log), tables
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing dimension keys that violate referential integrity across all fifteen foreign keys."""
    return checks.find_orphan_keys(ParquetFolder(spark, data_dir))


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that are active under more than one surrogate key."""
    return checks.find_duplicate_business_keys(ParquetFolder(spark, data_dir))


def duplicate_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redundant key of a duplicated address with its active fact count and the key that loads use."""
    return warehouse_audit.duplicate_geographies(ParquetFolder(spark, data_dir))


def shadowed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose last write is shadowed by an earlier write with a later ``updated_at``."""
    return warehouse_audit.find_shadowed_versions(ParquetFolder(spark, data_dir))


def stale_month_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that incorrectly appear active in a single-month read."""
    return warehouse_audit.find_stale_month_facts(
        ParquetFolder(spark, data_dir).read(FACT_ORDERS)
    )


def reconcile_log_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines where the warehouse differs from the log as of the watermark."""
    log = read_log(spark, data_dir)
    order_events = warehouse_audit.get_latest_order_events(
        log, get_processed_watermark(log)
    )
    return warehouse_audit.diff_order_lines(
        order_events, ParquetFolder(spark, data_dir)
    )


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and null count for every warehouse column."""
    return warehouse_audit.profile_columns(ParquetFolder(spark, data_dir))


def warehouse_row_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored, active, deleted and superseded rows per table."""
    return warehouse_audit.summarize_row_health(ParquetFolder(spark, data_dir))
