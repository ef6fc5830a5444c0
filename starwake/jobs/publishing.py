"""Jobs that publish dashboard panels, monthly sketches and snapshot messages for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame

from starwake.functions.calendar import as_utc
from starwake.model.entities import ORDER_DETAILS
from starwake.model.star import DASHBOARD_PANELS, FACT_ORDERS, MONTHLY_SKETCHES
from starwake.model.table import Table
from starwake.operators.joins import lookup_join
from starwake.plans.capture import with_message_columns, build_snapshot_events
from starwake.plans.estimates import build_monthly_sketches
from starwake.plans.reports import (
    DASHBOARD_COLUMNS,
    Filters,
    build_dashboard_panels,
    get_filtered_facts,
    apply_filters,
    get_product_id_lookup,
)
from starwake.sources.scratch import scratch_tables
from starwake.sources.store import Store
from starwake.sources.tables import TableSnapshot


def _publish(target: Store, table: Table, df: DataFrame) -> DataFrame:
    transaction = target.begin()
    written_df = transaction.replace(table, df)
    transaction.commit()
    return written_df


def refresh_dashboard(
    warehouse: TableSnapshot, target: Store, filters: Filters | None = None
) -> DataFrame:
    """Compute all dashboard panels from a single warehouse snapshot and overwrite the published ones.

    The panels share one narrow table. Compacted facts are partition-pruned by month and counted without a shuffle.
    Otherwise all versions must be shuffled, which is done once and reused for the filtered panels and the count.
    """
    filters = filters or Filters()
    with scratch_tables(warehouse.spark) as materializer:
        all_facts = warehouse.active(FACT_ORDERS).select(*DASHBOARD_COLUMNS)
        if warehouse.is_compacted(FACT_ORDERS):
            facts = materializer(
                get_filtered_facts(warehouse, filters).select(*DASHBOARD_COLUMNS)
            )
        else:
            all_facts = materializer(all_facts)
            facts = (
                all_facts
                if filters == Filters()
                else materializer(apply_filters(all_facts, warehouse, filters))
            )
        return _publish(
            target,
            DASHBOARD_PANELS,
            build_dashboard_panels(facts, all_facts, warehouse),
        )


def refresh_monthly_sketches(warehouse: TableSnapshot, target: Store) -> DataFrame:
    """Publish monthly sketches that can be merged to get distinct counts for any set of months."""
    return _publish(
        target,
        MONTHLY_SKETCHES,
        build_monthly_sketches(warehouse.active(FACT_ORDERS), warehouse),
    )


def publish_order_line_snapshot(
    warehouse: TableSnapshot,
    path: str,
    run_time: datetime | None = None,
    topic: str = "snapshot.Order_Details",
) -> DataFrame:
    """Write the active facts to a new directory as snapshot (read) messages that can bootstrap a change log.

    Each row contains the event's columns alongside its message. Returns the data read back from the written files.
    """
    spark = warehouse.spark
    lines = lookup_join(
        warehouse.active(FACT_ORDERS),
        get_product_id_lookup(warehouse),
        "product_key",
        "inner",
    )
    messages = with_message_columns(
        build_snapshot_events(lines, ORDER_DETAILS, FACT_ORDERS.key, as_utc(run_time)),
        topic,
    )
    messages.write.parquet(path)
    return spark.read.schema(messages.schema).parquet(path)
