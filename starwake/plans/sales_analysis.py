"""Analytical queries on the star schema beyond the dashboard. ``facts`` are the active facts to analyse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions import measures
from starwake.functions.calendar import utc_month
from starwake.model.star import (
    DIM_DATE,
    DIM_EMPLOYEES,
    DIM_GEOGRAPHY,
    DIM_PRODUCTS,
    DIM_SHIPPERS,
    DIM_SUPPLIERS,
    DIM_TERRITORIES,
    FACT_EMPLOYEE_TERRITORIES,
)
from starwake.operators.baskets import find_frequent_pairs
from starwake.operators.frames import parse_expressions
from starwake.operators.hierarchy import build_ancestor_paths, compute_subtree_sums
from starwake.operators.joins import lookup_join
from starwake.operators.versions import earliest_per_key
from starwake.plans.reports import get_customer_id_lookup, get_product_id_lookup
from starwake.sources.scratch import materialize
from starwake.sources.tables import TableSnapshot


def get_order_headers(facts: DataFrame) -> DataFrame:
    """Return one fact row per order, the one with the lowest product key, for reading order-level values."""
    return earliest_per_key(facts, ["order_id"], ["product_key"])


def product_catalog(warehouse: TableSnapshot) -> DataFrame:
    """Return each current product with its supplier and the supplier's location, which are null if unknown."""
    suppliers = warehouse.newest(DIM_SUPPLIERS).select(
        "supplier_key", "geography_key", "company_name"
    )
    locations = warehouse.newest(DIM_GEOGRAPHY).select(
        "geography_key", "city", "country"
    )
    products = warehouse.active(DIM_PRODUCTS).filter("end_date IS NULL")
    return lookup_join(
        products, lookup_join(suppliers, locations, "geography_key"), "supplier_key"
    ).selectExpr(
        "product_key",
        "product_alternate_key AS product_id",
        "product_name",
        "category_name",
        "unit_price",
        "units_in_stock",
        "company_name AS supplier_name",
        "city AS supplier_city",
        "country AS supplier_country",
    )


def _with_revenue(employees: DataFrame, facts: DataFrame) -> DataFrame:
    sales = facts.groupBy("employee_key").agg(measures.net_revenue())
    with_sales = employees.join(sales, "employee_key", "left")
    return with_sales.selectExpr(
        *employees.columns, "coalesce(net_revenue, 0) AS revenue"
    )


def territory_revenue(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Attribute employee revenue to territories, both in full and split evenly across each employee's territories."""
    assignments = warehouse.active(FACT_EMPLOYEE_TERRITORIES).select(
        "employee_key", "territory_key"
    )
    employees = _with_revenue(
        assignments.groupBy("employee_key").agg(F.expr("count(*) AS territories")),
        facts,
    )
    aggregates = parse_expressions(
        "count(*) AS employees",
        "sum(revenue) AS covered_revenue",
        "sum(revenue / territories) AS allocated_revenue",
    )
    territory_totals = (
        lookup_join(assignments, employees, "employee_key", "inner")
        .groupBy("territory_key")
        .agg(*aggregates)
    )
    territory_names = warehouse.newest(DIM_TERRITORIES).select(
        "territory_key", "territory_description"
    )
    return territory_names.join(territory_totals, "territory_key", "right")


def shipper_season_performance(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return orders, late orders, average days to ship and freight per shipper and season, counting each order once."""
    additive_measures = {
        "orders": "count(*)",
        "shipped_orders": "count(shipped_date)",
        "late_orders": "count_if(shipped_date > required_date)",
        "days": "sum((unix_micros(shipped_date) - unix_micros(order_date)) / 86400e6)",
        "timed_orders": "count(shipped_date, order_date)",
        "freight": "coalesce(sum(freight), 0)",
    }
    daily = get_order_headers(facts).groupBy("shipper_key", "order_date_key")
    daily = daily.agg(
        *parse_expressions(
            *(f"{measure} AS {name}" for name, measure in additive_measures.items())
        )
    )
    seasons = warehouse.read(DIM_DATE).selectExpr(
        "date_key AS order_date_key", "calendar_year", "season_name"
    )
    group_columns = ["shipper_key", "calendar_year", "season_name"]
    totals = lookup_join(daily, seasons, "order_date_key").groupBy(*group_columns)
    totals = totals.agg(
        *parse_expressions(*(f"sum({name}) AS {name}" for name in additive_measures))
    )
    return totals.join(
        warehouse.newest(DIM_SHIPPERS), "shipper_key", "left"
    ).selectExpr(
        *group_columns,
        "company_name AS shipper_name",
        "orders",
        "shipped_orders",
        "late_orders",
        "try_divide(days, timed_orders) AS avg_days_to_ship",
        "CAST(freight AS decimal(38,4)) AS freight",
    )


def customer_cohort_revenue(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return customer count, order count and revenue by cohort (month of first order) and months elapsed."""
    dated_facts = facts.filter("order_date IS NOT NULL").withColumn(
        "month", utc_month("order_date")
    )
    sales = lookup_join(
        dated_facts, get_customer_id_lookup(warehouse), "customer_key", "inner"
    )
    orders = materialize(
        sales.groupBy("customer_id", "month", "order_id").agg(measures.net_revenue())
    )
    cohorts = orders.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months_since_sql = "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS months_since"
    return (
        lookup_join(orders, cohorts, "customer_id", "inner")
        .groupBy("cohort_month", F.expr(months_since_sql))
        .agg(
            F.expr("count(DISTINCT customer_id) AS customers"),
            measures.distinct_orders(),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )


def products_bought_together(
    facts: DataFrame, warehouse: TableSnapshot, min_orders: int = 3
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    sales = lookup_join(facts, get_product_id_lookup(warehouse), "product_key", "inner")
    basket_items = materialize(
        sales.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_orders, materialize)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"item_{side}", f"orders_{side}"),
            f"item_{side}",
            "inner",
        )
    return pairs.withColumn(
        "all_orders", basket_items.selectExpr("count(DISTINCT basket)").scalar()
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS shared_orders",
        "orders_a",
        "orders_b",
        "double(shared) * all_orders / orders_a / orders_b AS lift",
    )


def _get_employee_hierarchy(warehouse: TableSnapshot) -> DataFrame:
    return warehouse.active(DIM_EMPLOYEES).selectExpr(
        "employee_key AS node", "parent_employee_key AS parent"
    )


def reporting_chains(warehouse: TableSnapshot) -> DataFrame:
    """Pair each employee with every direct or indirect manager. ``is_top`` marks managers who report to nobody."""
    hierarchy = _get_employee_hierarchy(warehouse)
    managers = lookup_join(
        hierarchy, hierarchy.selectExpr("node AS parent", "true AS reports"), "parent"
    )
    managers = managers.selectExpr("node AS ancestor", "reports IS NULL AS is_top")
    chains = lookup_join(
        build_ancestor_paths(hierarchy, materialize), managers, "ancestor", "inner"
    )
    return chains.selectExpr(
        "node AS employee_key", "ancestor AS manager_key", "depth", "is_top"
    )


def manager_revenue_rollup(facts: DataFrame, warehouse: TableSnapshot) -> DataFrame:
    """Return each employee's own and team revenue. A team is the employee plus all direct and indirect reports."""
    hierarchy = _get_employee_hierarchy(warehouse)
    revenue = materialize(
        _with_revenue(hierarchy.selectExpr("node AS employee_key"), facts).toDF(
            "node", "own_revenue"
        )
    )
    nodes = hierarchy.join(revenue, "node").selectExpr(
        "node", "parent", "1L AS team_size", "own_revenue AS team_revenue"
    )
    team_totals = compute_subtree_sums(
        nodes, ["team_size", "team_revenue"], materialize
    )
    return team_totals.join(revenue, "node").selectExpr(
        "node AS employee_key", "team_size", "own_revenue", "team_revenue"
    )
