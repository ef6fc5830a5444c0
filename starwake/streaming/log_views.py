"""Live views over a stream of staged events."""

from pyspark.sql import DataFrame

from starwake.concurrency import run_concurrently
from starwake.jobs.source_state import LATEST_EVENTS
from starwake.model.entities import PRODUCTS
from starwake.model.staging import SUBJECT_KEY
from starwake.model.table import Table
from starwake.operators.joins import lookup_join
from starwake.operators.sequences import with_window_columns, lag_column
from starwake.plans.events import get_keyed_events
from starwake.plans.state import to_state_rows
from starwake.sources.live_table import LiveTable
from starwake.sources.scratch import Materializer
from starwake.sources.store import Transaction
from starwake.streaming.live_view import LiveView

STOCK_LEVELS = LiveTable.of_latest(
    Table(
        "stock_levels",
        "product_id bigint, event_id bigint, is_low boolean",
        key=("product_id",),
    ),
    "event_id",
)

LOW_STOCK_ALERTS = LiveTable(
    Table(
        "low_stock_alerts",
        "event_id bigint, product_id bigint, source_timestamp timestamp, "
        "units_in_stock smallint, reorder_level smallint",
        key=("event_id",),
    ),
    combine=lambda df: df,
)


class CurrentState(LiveView):
    """The latest event for each source row, regardless of arrival order.

    Deleted keys are retained as tombstones so that a late-arriving older event cannot restore them.
    """

    def prepare(self, df: DataFrame) -> DataFrame:
        return to_state_rows(df)

    def update(
        self, batch_df: DataFrame, transaction: Transaction, keep: Materializer
    ) -> None:
        LATEST_EVENTS.merge(transaction, LATEST_EVENTS.combine(batch_df))

    def result(self) -> DataFrame:
        return LATEST_EVENTS.read(self.store.snapshot()).drop(*SUBJECT_KEY, "id_number")


class LowStockAlerts(LiveView):
    """One alert each time a product's stock falls to its reorder level. Batches must arrive in ``event_id`` order."""

    needs_order = True

    def prepare(self, df: DataFrame) -> DataFrame:
        events_df = get_keyed_events(
            df, [PRODUCTS.only("units_in_stock", "reorder_level")]
        )
        is_low = (
            "coalesce(is_live AND units_in_stock <= reorder_level, false) AS is_low"
        )
        return events_df.selectExpr(*LOW_STOCK_ALERTS.table.columns, is_low)

    def update(
        self, batch_df: DataFrame, transaction: Transaction, keep: Materializer
    ) -> None:
        events_df = keep(
            with_window_columns(
                batch_df,
                ["product_id"],
                "event_id",
                keep,
                follows_low=lag_column("is_low"),
            )
        )
        stored_df = STOCK_LEVELS.combine(
            STOCK_LEVELS.stored_for(transaction.base, events_df.select("product_id"))
        )
        stored_df = stored_df.selectExpr(
            "product_id", "event_id AS known_event_id", "is_low AS was_low"
        )
        alerts_df = lookup_join(
            events_df.filter("is_low"), stored_df, "product_id"
        ).filter(
            "(known_event_id IS NULL OR event_id > known_event_id) AND NOT coalesce(follows_low, was_low, false)"
        )
        run_concurrently(
            self.store.spark,
            lambda: LOW_STOCK_ALERTS.merge(transaction, alerts_df),
            lambda: STOCK_LEVELS.merge(transaction, STOCK_LEVELS.combine(events_df)),
        )

    def result(self) -> DataFrame:
        return LOW_STOCK_ALERTS.read(self.store.snapshot())
