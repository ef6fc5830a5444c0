"""Historical queries over the change log, covering past states that the warehouse overwrites."""

from pyspark.sql import DataFrame

from starwake.functions.calendar import utc_month
from starwake.model.entities import ORDER_DETAILS, ORDERS, PRODUCTS, Entity
from starwake.model.staging import ROW_KEY
from starwake.operators.asof import as_of_join
from starwake.operators.frames import parse_expressions
from starwake.operators.joins import filter_by_keys, lookup_join
from starwake.operators.sequences import (
    with_window_columns,
    preceding_aggregate,
    lead_column,
    lag_column,
)
from starwake.operators.versions import latest_per_key
from starwake.plans.events import get_keyed_events
from starwake.plans.state import get_current_rows
from starwake.sources.scratch import materialize


def find_deleted_and_restored_keys(log: DataFrame) -> DataFrame:
    """Return each key that was ever deleted, with its delete and restore counts and whether it currently exists.

    Deletes are rare, so the log is filtered to the deleted keys first and only their events are sorted.
    """
    deleted_keys = materialize(
        get_keyed_events(log.filter("operation = 'd'")).select(*ROW_KEY).distinct()
    )
    events = filter_by_keys(get_keyed_events(log), deleted_keys).selectExpr(
        *ROW_KEY,
        "event_id",
        "is_live",
        "operation <=> 'd' AS is_delete",
        "source_timestamp",
    )
    events = with_window_columns(
        events, ROW_KEY, "event_id", materialize, follows_delete=lag_column("is_delete")
    )
    return events.groupBy(*ROW_KEY).agg(
        *parse_expressions(
            "count_if(is_delete) AS deletes",
            "count_if(is_live AND follows_delete) AS restores",
            "max(IF(is_delete, event_id, NULL)) AS last_delete_event_id",
            "max_by(source_timestamp, IF(is_delete, event_id, NULL)) AS last_deleted_at",
            "max_by(is_live, event_id) AS is_current",
        )
    )


def build_version_history(log: DataFrame, entity: Entity) -> DataFrame:
    """Build an entity's SCD Type 2 history: numbered versions with their validity intervals and attributes.

    A version starts at a live event that changes an attribute or does not follow a live event. It ends at the
    next event that starts a version or is not live; the end columns of an open version are null.
    """
    key_columns = entity.key_columns
    attributes_sql = f"struct({', '.join(entity.attribute_columns)})"
    events = get_keyed_events(log, [entity]).selectExpr(
        *key_columns,
        "event_id",
        "source_timestamp",
        f"IF(is_live, {attributes_sql}, NULL) AS state",
    )
    changes = with_window_columns(
        events, key_columns, "event_id", materialize, before=lag_column("state")
    ).filter("NOT state <=> before")
    changes = changes.selectExpr(
        *key_columns,
        "event_id",
        "source_timestamp",
        "state IS NOT NULL AS starts",
        "state.*",
    )
    next_change = lead_column("struct(event_id, source_timestamp)")
    prior_version_count = preceding_aggregate("sum", "bigint(starts)")
    versions = with_window_columns(
        changes,
        key_columns,
        "event_id",
        materialize,
        ending=next_change,
        earlier_versions=prior_version_count,
    )
    return versions.filter("starts").selectExpr(
        *key_columns,
        "earlier_versions + 1 AS version_number",
        "event_id AS start_event_id",
        "ending.event_id AS end_event_id",
        "source_timestamp AS start_date",
        "ending.source_timestamp AS end_date",
        *entity.attribute_columns,
    )


def month_end_stock(log: DataFrame) -> DataFrame:
    """Return the month-end product count, units and stock value per category for each month with product events.

    To avoid expanding every product across all months, each product change emits two deltas: one subtracts the
    previous stock from its category and one adds the new stock to its category. Running sums of the deltas give
    the month-end levels. All windows run over months, so their size is bounded by the number of calendar months.
    """
    product_entity = PRODUCTS.only("category_id", "unit_price", "units_in_stock")
    events = get_keyed_events(
        log.filter("source_timestamp IS NOT NULL"), [product_entity]
    )
    events = events.withColumn("stock_month", utc_month("source_timestamp"))
    monthly_stock = latest_per_key(
        events, ["product_id", "stock_month"], ["event_id"]
    ).selectExpr(
        "product_id",
        "stock_month",
        """struct(event_id, category_id, int(is_live) AS products,
                  IF(is_live, coalesce(bigint(units_in_stock), 0), 0) AS units,
                  IF(is_live, coalesce(units_in_stock * unit_price, 0), 0) AS value) AS stock""",
    )
    latest_stock_template = "max(stock) OVER (PARTITION BY product_id ORDER BY stock_month ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    deltas = monthly_stock.selectExpr(
        "stock_month",
        f"{latest_stock_template.format('CURRENT ROW')} AS now",
        f"{latest_stock_template.format('1 PRECEDING')} AS was",
    ).selectExpr(
        "stock_month",
        """stack(2, now.category_id, now.products, now.units, now.value,
                    was.category_id, -was.products, -was.units, -was.value)
           AS (category_id, products, units, value)""",
    )
    measures = ("products", "units", "value")
    net_deltas = materialize(
        deltas.groupBy("stock_month", "category_id").agg(
            *parse_expressions(*(f"sum({m}) AS {m}" for m in measures))
        )
    )

    category_window = "OVER (PARTITION BY category_id ORDER BY stock_month)"
    stock_levels = net_deltas.withColumn(
        "last_month", net_deltas.selectExpr("max(stock_month)").scalar()
    ).selectExpr(
        "category_id",
        "stock_month AS first_month",
        f"coalesce(add_months(lead(stock_month) {category_window}, -1), last_month) AS last_month",
        *(f"sum({m}) {category_window} AS {m}" for m in measures),
    )
    month_span_sql = "(year(last_month) - year(first_month)) * 12 + month(last_month) - month(first_month)"
    forward_filled = stock_levels.filter("products > 0").selectExpr(
        "*", f"explode(sequence(0, {month_span_sql})) AS later"
    )
    forward_filled = forward_filled.selectExpr(
        "add_months(first_month, later) AS stock_month",
        "category_id",
        "products",
        "units AS units_in_stock",
        "CAST(value AS decimal(38,4)) AS stock_value",
    )
    return filter_by_keys(forward_filled, net_deltas.select("stock_month").distinct())


def list_price_at_order_time(log: DataFrame) -> DataFrame:
    """Compare each current order line's price with the product's list price as of the order date."""
    orders = get_current_rows(log, ORDERS.only("order_date")).select(
        "order_id", "order_date"
    )
    details = get_current_rows(log, ORDER_DETAILS.only("unit_price")).select(
        "order_id", "product_id", "unit_price"
    )
    order_lines = materialize(lookup_join(details, orders, "order_id", "inner"))
    price_history = get_keyed_events(log, [PRODUCTS.only("unit_price")]).selectExpr(
        "product_id",
        "source_timestamp",
        "event_id AS price_event_id",
        "IF(is_live, unit_price, NULL) AS list_price",
    )
    priced_lines = as_of_join(
        order_lines,
        price_history,
        ["product_id"],
        "order_date",
        "source_timestamp",
        ["price_event_id", "list_price"],
        materialize,
    )
    return priced_lines.selectExpr(
        "* EXCEPT (order_date)",
        "CAST(unit_price - list_price AS decimal(38,4)) AS price_gap",
    )
