"""Sales dashboard queries: KPIs, trends and rankings, filterable by year, country and category.

Reports take ``facts``, the active facts to report on (see ``get_filtered_facts``), and the warehouse for
dimension lookups. Dimension values come from each key's latest version, even if it is deleted, so past sales
of a deleted customer or product keep their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions import measures
from starwake.functions.calendar import in_year, month_label, utc_month, utc_year
from starwake.model.star import (
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_PRODUCTS,
    FACT_ORDERS,
    STAR_TABLES,
)
from starwake.operators.frames import from_records, rank_top_n, union_all
from starwake.operators.joins import filter_by_keys, lookup_join
from starwake.operators.versions import business_id_precedence
from starwake.sources.scratch import materialize
from starwake.sources.tables import TableSnapshot

# The fact columns that the dashboard reads.
DASHBOARD_COLUMNS = (
    *FACT_ORDERS.key,
    "customer_key",
    "geography_key",
    "order_date",
    "unit_price",
    "quantity",
    "discount",
)

FILTER_NAMES = ("year", "country", "category")

_KPI_COLUMNS = (
    "net_revenue",
    "distinct_orders",
    "avg_order_value",
    "units_sold",
    "avg_discount",
)


@dataclass(frozen=True)
class Filters:
    """Dashboard filters on order year, ship country and product category."""

    year: int | None = None
    country: str | None = None
    category: str | None = None


def get_country_lookup(warehouse: TableSnapshot) -> DataFrame:
    """Return the country for each geography key."""
    return warehouse.newest(DIM_GEOGRAPHY).select("geography_key", "country")


def get_category_lookup(warehouse: TableSnapshot) -> DataFrame:
    """Return the category for each product key."""
    return warehouse.newest(DIM_PRODUCTS).select("product_key", "category_name")


def get_customer_id_lookup(warehouse: TableSnapshot) -> DataFrame:
    """Return the business id for each customer key."""
    return warehouse.newest(DIM_CUSTOMER).selectExpr(
        "customer_key", "customer_alternate_key AS customer_id"
    )


def get_product_id_lookup(warehouse: TableSnapshot) -> DataFrame:
    """Return the business id for each product key."""
    return warehouse.newest(DIM_PRODUCTS).selectExpr(
        "product_key", "product_alternate_key AS product_id"
    )


def get_filtered_facts(warehouse: TableSnapshot, filters: Filters) -> DataFrame:
    """Return the active facts matching the filters. Unset filters add no join, and a year prunes month partitions."""
    if filters.year is None:
        facts = warehouse.active(FACT_ORDERS)
    else:
        facts = warehouse.facts_in_months(
            filters.year * 100 + 1, filters.year * 100 + 12
        )
    return apply_filters(facts, warehouse, filters)


def apply_filters(
    facts: DataFrame, warehouse: TableSnapshot, filters: Filters
) -> DataFrame:
    """Return the rows of ``facts`` that match the filters."""
    if filters.year is not None:
        facts = facts.filter(in_year("order_date", filters.year))
    if filters.country is not None:
        facts = filter_by_keys(
            facts,
            get_country_lookup(warehouse)
            .filter(F.col("country") == filters.country)
            .drop("country"),
        )
    if filters.category is not None:
        category_products = get_category_lookup(warehouse).filter(
            F.col("category_name") == filters.category
        )
        facts = filter_by_keys(facts, category_products.drop("category_name"))
    return facts


def _kpi_aggregates() -> list[Column]:
    return [
        measures.net_revenue(),
        measures.distinct_orders(),
        measures.units(),
        measures.average_discount(),
        measures.line_count(),
    ]


def _select_kpis(aggregated: DataFrame, *groups: str) -> DataFrame:
    with_average = aggregated.selectExpr(
        "*", "try_divide(net_revenue, distinct_orders) AS avg_order_value"
    )
    return with_average.selectExpr(*groups, *_KPI_COLUMNS, "line_count")


def sales_kpis(facts: DataFrame) -> DataFrame:
    """Return one row with net revenue, order count, average order value, units, average discount and line count."""
    return _select_kpis(facts.agg(*_kpi_aggregates()))


def monthly_sales(facts: DataFrame) -> DataFrame:
    """Return line count, order count and revenue for each month with sales. Undated facts have a null month."""
    by_month = facts.groupBy(utc_month("order_date").alias("order_month"))
    return by_month.agg(
        measures.line_count(), measures.distinct_orders(), measures.net_revenue()
    )


def order_totals(facts: DataFrame) -> DataFrame:
    """Return line count, units and revenue per order."""
    return facts.groupBy("order_id").agg(
        measures.line_count(), measures.units("units"), measures.net_revenue()
    )


def top_markets(
    facts: DataFrame, warehouse: TableSnapshot, limit: int = 10
) -> DataFrame:
    """Return the top ship countries by revenue."""
    facts_with_country = lookup_join(
        facts,
        get_country_lookup(warehouse).filter("country IS NOT NULL"),
        "geography_key",
        "inner",
    )
    markets = facts_with_country.groupBy("country").agg(
        measures.net_revenue(), measures.distinct_orders()
    )
    return rank_top_n(markets, limit, F.desc("net_revenue"), "country")


def _aggregate_product_sales(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts by product key before any join, which also removes skew from best-selling products."""
    return facts.groupBy("product_key").agg(measures.net_revenue(), measures.units())


def _product_sales_aggregates() -> list[Column]:
    return [
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("units_sold").alias("units_sold"),
    ]


def category_sales(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return revenue and units per category. Facts for unknown products are grouped under a null category."""
    sales = _aggregate_product_sales(facts).join(
        get_category_lookup(warehouse), "product_key", "left"
    )
    return sales.groupBy("category_name").agg(*_product_sales_aggregates())


def category_revenue_mix(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return ``category_sales`` with each category's share of total revenue."""
    sales = materialize(category_sales(facts, warehouse))
    return sales.withColumn(
        "revenue_share",
        F.try_divide("net_revenue", sales.selectExpr("sum(net_revenue)").scalar()),
    )


def top_products(
    facts: DataFrame, warehouse: TableSnapshot, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue, summed across each product's surrogate keys."""
    product_name_sql = f"max_by(product_name, struct({', '.join(business_id_precedence(DIM_PRODUCTS))})) AS product_name"
    sales = warehouse.newest(DIM_PRODUCTS).join(
        _aggregate_product_sales(facts), "product_key", "left"
    )
    products = sales.groupBy(F.expr("product_alternate_key AS product_id")).agg(
        F.expr(product_name_sql), *_product_sales_aggregates()
    )
    return rank_top_n(
        products.filter("net_revenue IS NOT NULL"),
        limit,
        F.desc("net_revenue"),
        "product_id",
    )


def top_customers(
    facts: DataFrame, warehouse: TableSnapshot, limit: int = 10
) -> DataFrame:
    """Return the top customers by revenue, grouped by id so that customers with the same name are not merged."""
    sales = lookup_join(
        facts, get_customer_id_lookup(warehouse), "customer_key", "inner"
    )
    customers = sales.groupBy("customer_id").agg(
        measures.net_revenue(), measures.distinct_orders()
    )
    customer_names = warehouse.by_business_id(DIM_CUSTOMER).selectExpr(
        "customer_alternate_key AS customer_id", "company_name"
    )
    return rank_top_n(
        customer_names.join(customers, "customer_id"),
        limit,
        F.desc("net_revenue"),
        "customer_id",
    )


def recent_orders(
    facts: DataFrame, warehouse: TableSnapshot, limit: int = 20
) -> DataFrame:
    """Return the latest orders with customer, country and revenue. Header columns come from each order's first line."""
    header_template = "min_by({0}, product_key) AS {0}"
    orders = facts.groupBy("order_id").agg(
        *(
            F.expr(header_template.format(column))
            for column in ("order_date", "customer_key", "geography_key")
        ),
        measures.line_count(),
        measures.net_revenue(),
    )
    latest_orders = rank_top_n(
        orders.filter("order_date IS NOT NULL"),
        limit,
        F.desc("order_date"),
        F.desc("order_id"),
    )
    orders_with_customer = latest_orders.join(
        warehouse.newest(DIM_CUSTOMER).select("customer_key", "company_name"),
        "customer_key",
        "left",
    )
    return orders_with_customer.join(
        get_country_lookup(warehouse), "geography_key", "left"
    ).select(
        "place",
        "order_id",
        "order_date",
        "company_name",
        "country",
        "line_count",
        "net_revenue",
    )


def get_filter_values(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return the years, countries and categories that have sales. Lines are counted per key before the join."""
    filter_keys = facts.withColumn("year", utc_year("order_date")).selectExpr(
        "stack(3, 'year', bigint(year), 'country', geography_key, 'category', product_key) AS (filter_name, key)"
    )
    name_lookup = union_all(
        dimension.toDF("key", "name").selectExpr(f"'{filter_name}' AS filter_name", "*")
        for filter_name, dimension in (
            ("country", get_country_lookup(warehouse)),
            ("category", get_category_lookup(warehouse)),
        )
    )
    line_counts = (
        filter_keys.groupBy("filter_name", "key")
        .agg(measures.line_count())
        .join(name_lookup, ["filter_name", "key"], "left")
    )
    return (
        line_counts.selectExpr(
            "*", "IF(filter_name = 'year', string(key), name) AS filter_value"
        )
        .filter("filter_value IS NOT NULL")
        .groupBy("filter_name", "filter_value")
        .agg(F.sum("line_count").alias("line_count"))
    )


def kpis_for_all_filters(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return the KPIs for every combination of filters. A true ``all_*`` flag means that filter is unset."""
    flag_to_column = {
        "all_years": "order_year",
        "all_countries": "country",
        "all_categories": "category_name",
    }
    enriched_facts = lookup_join(
        lookup_join(facts, get_category_lookup(warehouse), "product_key"),
        get_country_lookup(warehouse),
        "geography_key",
    )
    cube = enriched_facts.withColumn("order_year", utc_year("order_date")).cube(
        *flag_to_column.values()
    )
    grouping_flags = (
        F.expr(f"grouping({column}) = 1 AS {flag}")
        for flag, column in flag_to_column.items()
    )
    return _select_kpis(
        cube.agg(*grouping_flags, *_kpi_aggregates()),
        *flag_to_column,
        *flag_to_column.values(),
    )


def _count_active_rows(all_facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    table_names = from_records(
        warehouse.spark,
        [{"table_name": table.name} for table in STAR_TABLES],
        "table_name string",
    )
    active_by_table = {
        table.name: all_facts if table == FACT_ORDERS else warehouse.active(table)
        for table in STAR_TABLES
    }
    active_rows = (
        df.selectExpr(f"'{name}' AS table_name", "true AS is_active")
        for name, df in active_by_table.items()
    )
    return (
        union_all([table_names, *active_rows])
        .groupBy("table_name")
        .agg(F.count("is_active").alias("active_rows"))
    )


def build_dashboard_panels(
    facts: DataFrame, all_facts: DataFrame, warehouse: TableSnapshot
) -> DataFrame:
    """Build all thirteen panels as rows of ``panel``, ``label`` and ``amount``. Row health counts ``all_facts``."""

    def unpivot_to_panels(
        report: DataFrame, label_sql: str, **amount_columns: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{panel}', string({label_sql}), double({column})"
            for panel, column in amount_columns.items()
        )
        return report.selectExpr(
            f"stack({len(amount_columns)}, {stack_args}) AS (panel, label, amount)"
        )

    monthly_report = monthly_sales(facts).withColumn(
        "month", month_label("order_month")
    )
    return union_all(
        [
            unpivot_to_panels(
                sales_kpis(facts), "'all'", **{name: name for name in _KPI_COLUMNS}
            ),
            unpivot_to_panels(
                monthly_report,
                "month",
                monthly_revenue="net_revenue",
                monthly_orders="distinct_orders",
            ),
            unpivot_to_panels(
                top_markets(facts, warehouse), "country", top_markets="net_revenue"
            ),
            unpivot_to_panels(
                category_sales(facts, warehouse),
                "category_name",
                category_mix="net_revenue",
            ),
            unpivot_to_panels(
                top_products(facts, warehouse), "product_id", top_products="net_revenue"
            ),
            unpivot_to_panels(
                top_customers(facts, warehouse),
                "customer_id",
                top_customers="net_revenue",
            ),
            unpivot_to_panels(
                recent_orders(facts, warehouse), "order_id", recent_orders="net_revenue"
            ),
            unpivot_to_panels(
                _count_active_rows(all_facts, warehouse),
                "table_name",
                row_health="active_rows",
            ),
        ]
    )
