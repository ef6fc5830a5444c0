"""Warehouse load and maintenance jobs, each run on a copy of the input tables."""

from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.calendar import storage_month
from starwake.jobs import control
from starwake.jobs.catch_up import catch_up
from starwake.jobs.compaction import compact_facts, compact_facts_before, compact_log
from starwake.jobs.full_refresh import full_refresh, load_mapped_tables
from starwake.jobs.incremental import LoadOptions, load_batch
from starwake.jobs.rebuild import rebuild_from_log
from starwake.jobs.repair import repair_drift
from starwake.model.staging import CHANGE_MESSAGES
from starwake.model.star import (
    DIM_CUSTOMER,
    DIM_PRODUCTS,
    FACT_ORDERS,
    CDC_TARGET_TABLES,
    ORDER_MONTH,
    NON_CDC_DIMENSIONS,
)
from starwake.operators.joins import lookup_join
from starwake.plans.backlog import compute_load_coverage, get_pending_events
from starwake.plans.reports import order_totals, get_product_id_lookup
from starwake.queries.workspace import RUN_TIME, Workspace
from starwake.sources.mapped import ColumnMap
from starwake.sources.replay import compute_batch_size
from starwake.sources.snapshots import FileSnapshot
from starwake.streaming.platform import keep_in_sync, run_end_to_end

_LOADED_TABLES = (*CDC_TARGET_TABLES, *NON_CDC_DIMENSIONS)
_FULL_BACKLOG_OPTIONS = LoadOptions(batch_size=None, run_time=RUN_TIME)
_CATCH_UP_RUNS = 3
_COMPACTION_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)
_SERVED_MONTHS = (202503, 202505)

# Map the wholesale schema to warehouse tables. A part can repeat in an order, so lines are aggregated by order and part.
_WHOLESALE_MAPPINGS = {
    "dim_customer": ColumnMap(
        "customer",
        {
            "customer_key": "c_custkey",
            "customer_alternate_key": "c_custkey",
            "company_name": "c_name",
        },
    ),
    "dim_products": ColumnMap(
        "part",
        {
            "product_key": "p_partkey",
            "product_alternate_key": "p_partkey",
            "category_name": "p_type",
            "unit_price": "p_retailprice",
        },
    ),
    "fact_orders": """
        SELECT lines.*, o_custkey AS customer_key, o_orderdate AS order_date
        FROM (SELECT l_orderkey AS order_id,
                     l_partkey AS product_key,
                     sum(l_quantity - l_quantity % 1) FILTER (WHERE abs(l_quantity) < double('Infinity')) AS quantity,
                     max(l_discount) FILTER (WHERE abs(l_discount) < double('Infinity')) AS discount,
                     max(l_shipdate) AS shipped_date
              FROM {lineitem}
              WHERE l_partkey IS NOT NULL
              GROUP BY l_orderkey, l_partkey) AS lines
        LEFT JOIN {orders} ON o_orderkey = order_id
    """,
}


def full_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten tables into a new warehouse and compare source and target counts."""
    workspace = Workspace(spark, data_dir)
    return full_refresh(workspace.tables, workspace.store("warehouse"), RUN_TIME)


def load_source_by_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers, products and facts from a source with a different schema and grain, and return the facts."""
    warehouse = Workspace(spark, data_dir).store("warehouse")
    load_mapped_tables(
        FileSnapshot(spark, data_dir, suffix=".parquet"),
        warehouse,
        _WHOLESALE_MAPPINGS,
        RUN_TIME,
    )
    customers = warehouse.read(DIM_CUSTOMER).select("customer_key", "company_name")
    products = warehouse.read(DIM_PRODUCTS).selectExpr(
        "product_key", "category_name", "unit_price AS list_price"
    )
    populated_columns = (
        "customer_key",
        "quantity",
        "discount",
        "order_date",
        "shipped_date",
        "updated_at",
        "is_deleted",
    )
    facts = warehouse.read(FACT_ORDERS).select(*FACT_ORDERS.key, *populated_columns)
    return lookup_join(
        lookup_join(facts, customers, "customer_key"), products, "product_key"
    )


def initialize_load_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the watermark to the end of the log and mark all events up to it as processed."""
    return control.initialize_load_control(Workspace(spark, data_dir).log, RUN_TIME)


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending events as one batch and count the rows appended to each table."""
    workspace = Workspace(spark, data_dir)
    return load_batch(
        workspace.log, workspace.warehouse(*_LOADED_TABLES), _FULL_BACKLOG_OPTIONS
    ).summary(spark)


def scheduled_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog in at least three load-and-validate runs, then return the totals for each order."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(*_LOADED_TABLES)
    pending_count = get_pending_events(
        workspace.log.events(), workspace.log.watermark()
    ).count()
    catch_up(
        workspace.log,
        warehouse,
        LoadOptions(
            batch_size=compute_batch_size(pending_count, _CATCH_UP_RUNS),
            run_time=RUN_TIME,
        ),
    )
    return order_totals(warehouse.snapshot().active(FACT_ORDERS))


def messages_to_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw messages through staging, load and validation, and return monthly revenue."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse(*_LOADED_TABLES)
    return run_end_to_end(
        workspace.stream(CHANGE_MESSAGES),
        workspace.log,
        warehouse,
        workspace.path("progress"),
        _FULL_BACKLOG_OPTIONS,
    )


def continuous_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and loading concurrently until both finish, then report load coverage per source table."""
    workspace = Workspace(spark, data_dir)
    log = workspace.log
    initial_watermark = workspace.log.watermark()
    options = LoadOptions(batch_size=None, run_time=RUN_TIME, last_write_wins=True)
    stream = workspace.stream(CHANGE_MESSAGES)
    warehouse = workspace.warehouse(*_LOADED_TABLES)
    applied_counts = Counter()
    for run in keep_in_sync(
        stream,
        log,
        warehouse,
        workspace.path("progress"),
        options,
        ingest_interval=None,
    ):
        applied_counts.update(run.events)
    return compute_load_coverage(
        get_pending_events(log.events(), initial_watermark),
        applied_counts,
        log.watermark(),
    )


def rebuild_warehouse_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the log and the supplier, employee and shipper dimensions, and return its facts."""
    workspace = Workspace(spark, data_dir)
    warehouse = rebuild_from_log(
        workspace.log, workspace.warehouse(*NON_CDC_DIMENSIONS), RUN_TIME
    )
    foreign_keys = (
        f"{name}_key"
        for name in (
            "product",
            "customer",
            "geography",
            "employee",
            "shipper",
            "order_date",
        )
    )
    facts = lookup_join(
        warehouse.read(FACT_ORDERS),
        get_product_id_lookup(warehouse),
        "product_key",
        "inner",
    )
    return facts.select(
        "order_id",
        "product_id",
        *foreign_keys,
        "unit_price",
        "quantity",
        "discount",
        "updated_at",
    )


def repair_drifted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload orders whose facts differ from the log, and count mismatched lines before and after the repair."""
    workspace = Workspace(spark, data_dir)
    return repair_drift(workspace.log, workspace.warehouse(*_LOADED_TABLES), RUN_TIME)


def compact_staging_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events that are no longer needed and return the retained events."""
    return compact_log(Workspace(spark, data_dir).log).select(
        "event_id", "source_table", "operation", "processed"
    )


def compact_facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the facts to one version per key, partitioned by order month, and return counts per month."""
    return compact_facts(Workspace(spark, data_dir).warehouse(FACT_ORDERS))


def read_facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact fact versions before the cutoff, then read three months from their partitions and any later versions."""
    warehouse = Workspace(spark, data_dir).warehouse(FACT_ORDERS)
    compact_facts_before(warehouse, _COMPACTION_CUTOFF)
    facts = (
        warehouse.snapshot()
        .facts_in_months(*_SERVED_MONTHS)
        .withColumn(ORDER_MONTH, storage_month("order_date"))
    )
    output_columns = (
        ORDER_MONTH,
        "order_date",
        "customer_key",
        "unit_price",
        "quantity",
        "updated_at",
    )
    return facts.select(*FACT_ORDERS.key, *output_columns)
