"""Warehouse audits: column profiling, row version checks and reconciliation with the staging log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.calendar import storage_month
from starwake.functions.keys import address_identity
from starwake.model.entities import ORDER_DETAILS, ORDERS
from starwake.model.star import DIM_GEOGRAPHY, DIM_PRODUCTS, FACT_ORDERS, STAR_TABLES
from starwake.model.table import Table
from starwake.operators.frames import parse_expressions, from_records, union_all
from starwake.operators.joins import lookup_join
from starwake.operators.versions import VERSION_ORDER, latest_per_key
from starwake.plans.checks import padded_key_sql
from starwake.plans.events import get_keyed_events
from starwake.sources.scratch import materialize
from starwake.sources.tables import TableSnapshot


def profile_columns(
    warehouse: TableSnapshot, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Return each column's ordinal position, data type, row count and null count, scanning each table once."""

    def profile_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        column_stats_sql = ", ".join(
            f"struct('{name}' AS column_name, {position} AS column_number, '{data_type}' AS data_type, "
            f"count(*) AS row_count, count(*) - count({name}) AS null_count)"
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        column_stats = df.selectExpr(f"array({column_stats_sql}) AS columns")
        return column_stats.selectExpr(
            f"'{table.name}' AS table_name", "inline(columns)"
        )

    return union_all(map(profile_table, tables))


def summarize_row_health(
    warehouse: TableSnapshot, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Count stored, active, deleted and superseded rows per table. Many superseded rows mean compaction is due."""
    table_names = from_records(
        warehouse.spark,
        [{"table_name": table.name} for table in tables],
        "table_name string",
    )
    key_summaries = [table_names.selectExpr("*", "0L AS versions")]
    for table in tables:
        df = warehouse.read(table)
        table_name_sql = f"'{table.name}' AS table_name"
        if table.versioned:
            latest_version_sql = (
                f"max(struct({', '.join(VERSION_ORDER)}, is_deleted)) AS newest"
            )
            per_key = df.groupBy(*table.key).agg(
                *parse_expressions("count(*) AS versions", latest_version_sql)
            )
            key_summaries.append(
                per_key.selectExpr(
                    table_name_sql, "versions", "newest.updated_at", "newest.is_deleted"
                )
            )
        else:
            audit_columns = (
                ["updated_at", "is_deleted"] if table.audited else ["0 AS is_deleted"]
            )
            key_summaries.append(
                df.selectExpr(table_name_sql, "1L AS versions", *audit_columns)
            )
    return (
        union_all(key_summaries)
        .groupBy("table_name")
        .agg(
            *parse_expressions(
                "sum(versions) AS stored_rows",
                "count_if(is_deleted = 0) AS active_rows",
                "count_if(is_deleted = 1) AS deleted_rows",
                "sum(greatest(versions - 1, 0)) AS superseded_rows",
                "max(updated_at) AS last_updated_at",
            )
        )
    )


def find_shadowed_versions(warehouse: TableSnapshot) -> DataFrame:
    """Find keys whose last write is shadowed by an earlier write with a later ``updated_at``."""
    versions = union_all(
        warehouse.read(table).selectExpr(
            *padded_key_sql(table),
            f"{len(table.key)} AS key_length",
            "updated_at",
            "insert_seq",
            "is_deleted",
        )
        for table in STAR_TABLES
        if table.versioned
    )
    per_key = versions.groupBy("table_name", "key_length", "key", "subkey").agg(
        *parse_expressions(
            "max(struct(updated_at, insert_seq, is_deleted)) AS newest",
            "max(struct(insert_seq, updated_at, is_deleted)) AS last",
        )
    )
    return per_key.filter("newest.insert_seq != last.insert_seq").selectExpr(
        "table_name",
        "concat_ws('/', key, IF(key_length > 1, subkey, NULL)) AS row_key",
        "newest.insert_seq AS newest_seq",
        "last.insert_seq AS last_seq",
        "newest.updated_at AS newest_updated_at",
        "last.updated_at AS last_updated_at",
        "last.is_deleted = 0 AND newest.is_deleted != 0 AS hides_live_row",
    )


def find_stale_month_facts(fact_versions: DataFrame) -> DataFrame:
    """Find facts that appear active in a single-month read even though their order has moved to another month.

    The window processes one row per fact and month, regardless of the number of versions.
    """
    key_columns = FACT_ORDERS.key
    versions_with_month = fact_versions.withColumn("month", storage_month("order_date"))
    current_month_sql = f"first(month) OVER (PARTITION BY {', '.join(key_columns)} ORDER BY updated_at DESC, insert_seq DESC)"
    return (
        latest_per_key(versions_with_month, [*key_columns, "month"], VERSION_ORDER)
        .selectExpr("*", f"{current_month_sql} AS current_month")
        .filter("month != current_month AND is_deleted = 0")
        .selectExpr(
            *key_columns,
            "month AS stale_month",
            "current_month",
            "insert_seq AS stale_seq",
        )
    )


def duplicate_geographies(warehouse: TableSnapshot) -> DataFrame:
    """Return each redundant key of a duplicated address with its active fact count and the key that loads use."""
    keys = materialize(
        warehouse.active(DIM_GEOGRAPHY).select(
            "geography_key", address_identity().alias("identity")
        )
    )
    per_address = keys.groupBy("identity").agg(
        *parse_expressions("max(geography_key) AS preferred_key", "count(*) AS keys")
    )
    duplicates = lookup_join(
        keys, per_address.filter("keys > 1"), "identity", "inner"
    ).filter("geography_key != preferred_key")
    fact_counts = (
        warehouse.active(FACT_ORDERS)
        .groupBy("geography_key")
        .agg(F.expr("count(*) AS facts"))
    )
    return duplicates.join(fact_counts, "geography_key", "left").selectExpr(
        "geography_key", "preferred_key", "coalesce(facts, 0) AS active_facts"
    )


def get_latest_order_events(log: DataFrame, watermark: int) -> DataFrame:
    """Return the latest event per order header and line up to the watermark, with the values to reconcile with facts."""
    entities = [
        ORDERS.only("shipped_date"),
        ORDER_DETAILS.only("unit_price", "quantity"),
    ]
    events = get_keyed_events(
        log.filter(f"event_id <= {watermark}"), entities
    ).selectExpr(
        "event_id",
        "is_live",
        "order_id",
        f"IF(source_table = '{ORDERS.table}', NULL, product_id) AS product_id",
        *(column for entity in entities for column in entity.attribute_columns),
    )
    return materialize(
        latest_per_key(events, ORDER_DETAILS.key_columns, ["event_id"]).drop("event_id")
    )


def diff_order_lines(order_events: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return order lines where the active facts differ from the output of ``get_latest_order_events``.

    ``problem`` is missing, extra, duplicate or different. Orders that do not appear in the log are ignored.
    """
    line_key = ORDER_DETAILS.key_columns
    headers = order_events.filter("is_live AND product_id IS NULL").select(
        "order_id", "shipped_date"
    )
    details = order_events.filter("is_live AND product_id IS NOT NULL").drop(
        "shipped_date"
    )
    expected = lookup_join(details, headers, "order_id", "inner")

    products = warehouse.newest(DIM_PRODUCTS).selectExpr(
        "product_key", "product_alternate_key AS product_id"
    )
    facts = lookup_join(
        warehouse.active(FACT_ORDERS),
        order_events.select("order_id").distinct(),
        "order_id",
        "inner",
    )
    facts = lookup_join(facts, products, "product_key", "inner")

    values_sql = "struct(unit_price, quantity, shipped_date)"
    sides = [
        expected.selectExpr(*line_key, f"{values_sql} AS logged"),
        facts.selectExpr(*line_key, f"{values_sql} AS stored"),
    ]
    lines = (
        union_all(sides)
        .groupBy(*line_key)
        .agg(
            *parse_expressions(
                "max(logged) AS logged",
                "max(stored) AS stored",
                "count(stored) AS facts",
                "sum(stored.quantity) AS fact_quantity",
            )
        )
    )
    mismatch_type_sql = """CASE WHEN facts = 0 THEN 'missing'
                      WHEN logged IS NULL THEN 'extra'
                      WHEN facts > 1 THEN 'duplicate'
                      WHEN NOT logged <=> stored THEN 'different' END"""
    return lines.selectExpr(
        *line_key,
        f"{mismatch_type_sql} AS problem",
        "bigint(logged.quantity) AS log_quantity",
        "fact_quantity",
    ).filter("problem IS NOT NULL")
