"""Live views over a stream of fact versions."""

from pyspark.sql import DataFrame

from starwake.concurrency import run_concurrently
from starwake.functions import measures
from starwake.functions.calendar import utc_month
from starwake.model.star import FACT_ORDERS
from starwake.model.table import Table
from starwake.operators.frames import parse_expressions
from starwake.operators.versions import VERSION_ORDER
from starwake.sources.live_table import LiveTable
from starwake.sources.scratch import Materializer
from starwake.sources.store import Transaction
from starwake.streaming.live_view import LiveView

# Revenue is stored as a decimal so that retractions leave no rounding error. Lines whose revenue cannot
# be cast to a decimal (a NaN discount) are counted separately so that they can also be retracted.
_MEASURES = {
    "line_count": "bigint",
    "units_sold": "bigint",
    "revenue": "decimal(38,10)",
    "unpriced_lines": "bigint",
}
_MEASURES_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in _MEASURES.items()
)

LATEST_FACTS = LiveTable.of_latest(
    Table(
        "newest_facts",
        "order_id bigint, product_key bigint, updated_at timestamp, insert_seq bigint, "
        f"order_month date, {_MEASURES_DDL}",
        key=FACT_ORDERS.key,
    ),
    *VERSION_ORDER,
)

MONTHLY_REVENUE = LiveTable(
    Table(
        "monthly_revenue", f"order_month date, {_MEASURES_DDL}", key=("order_month",)
    ),
    lambda df: df.groupBy("order_month").agg(
        *parse_expressions(*(f"sum({name}) AS {name}" for name in _MEASURES))
    ),
)


class MonthlyRevenue(LiveView):
    """Line count, units and revenue per order month. Fact versions may arrive out of order.

    A newer version retracts the stored version's measures from their original month and adds its own.
    Stale and duplicate versions have no effect.
    """

    def prepare(self, df: DataFrame) -> DataFrame:
        revenue = f"try_cast(IF(is_deleted = 0, {measures.LINE_REVENUE}, 0) AS {_MEASURES['revenue']})"
        return df.withColumn("order_month", utc_month("order_date")).selectExpr(
            *FACT_ORDERS.key,
            *VERSION_ORDER,
            "order_month",
            "bigint(is_deleted = 0) AS line_count",
            "IF(is_deleted = 0, coalesce(quantity, 0), 0L) AS units_sold",
            f"coalesce({revenue}, 0) AS revenue",
            f"bigint({revenue} IS NULL) AS unpriced_lines",
        )

    def update(
        self, batch_df: DataFrame, transaction: Transaction, keep: Materializer
    ) -> None:
        incoming_df = keep(LATEST_FACTS.combine(batch_df))
        stored_df = LATEST_FACTS.stored_for(
            transaction.base, incoming_df.select("product_key", "order_id")
        )
        stored_df = LATEST_FACTS.combine(stored_df).selectExpr(
            *FACT_ORDERS.key, "struct(*) AS old"
        )
        upserts_df = incoming_df.join(stored_df, list(FACT_ORDERS.key), "left").filter(
            "old IS NULL OR (updated_at, insert_seq) > (old.updated_at, old.insert_seq)"
        )
        measure_cols = ", ".join(_MEASURES)
        retractions = ", ".join(f"-old.{name}" for name in _MEASURES)
        deltas_df = upserts_df.selectExpr(
            f"stack(2, order_month, {measure_cols}, old.order_month, {retractions}) AS (order_month, {measure_cols})"
        ).filter("line_count != 0")
        run_concurrently(
            self.store.spark,
            lambda: LATEST_FACTS.merge(transaction, incoming_df),
            lambda: MONTHLY_REVENUE.merge(
                transaction, MONTHLY_REVENUE.combine(deltas_df)
            ),
        )

    def result(self) -> DataFrame:
        monthly_df = MONTHLY_REVENUE.read(self.store.snapshot()).filter(
            "line_count > 0"
        )
        net_revenue = (
            "IF(unpriced_lines > 0, double('NaN'), double(revenue)) AS net_revenue"
        )
        return monthly_df.selectExpr(
            "order_month", "line_count", "units_sold", net_revenue
        )
