"""Live views that read a stream of CDC messages directly, upstream of the staging log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.concurrency import run_concurrently
from starwake.functions import measures
from starwake.model.entities import ORDER_DETAILS, ORDERS
from starwake.model.staging import POSITION_COLUMNS
from starwake.model.table import Table
from starwake.operators.frames import parse_expressions
from starwake.operators.positions import WORD_KEY, merge_bitmaps, with_position_bit
from starwake.plans.events import get_keyed_events
from starwake.plans.messages import (
    filter_accepted_events,
    parse_message_headers,
    parse_messages,
)
from starwake.sources.live_table import LiveTable
from starwake.sources.scratch import Materializer
from starwake.sources.store import Transaction
from starwake.streaming.live_view import LiveView

# Order headers are stored with a null product_id.
ORDER_ROWS = LiveTable.of_latest(
    Table(
        "order_rows",
        "order_id bigint, product_id bigint, kafka_topic string, kafka_partition int, kafka_offset bigint, "
        "is_live boolean, customer_id string, unit_price decimal(19,4), quantity smallint, discount float",
        key=("order_id", "product_id"),
    ),
    *POSITION_COLUMNS,
)

ORDER_TOTALS = LiveTable.of_latest(
    Table(
        "order_totals",
        "order_id bigint, customer_id string, line_count bigint, units bigint, net_revenue double, "
        "is_live boolean, version bigint",
        key=("order_id",),
    ),
    "version",
)

SEEN_POSITIONS = LiveTable(
    Table(
        "seen_positions",
        "kafka_topic string, kafka_partition int, word bigint, bits bigint",
        key=WORD_KEY,
    ),
    merge_bitmaps,
)

_HOUR_KEY = ("change_hour", "source_table", "operation")

HOURLY_CHANGES = LiveTable(
    Table(
        "hourly_changes",
        "change_hour timestamp, source_table string, operation string, changes bigint, last_arrival timestamp",
        key=_HOUR_KEY,
    ),
    lambda df: df.groupBy(*_HOUR_KEY).agg(
        F.sum("changes").alias("changes"), F.max("last_arrival").alias("last_arrival")
    ),
)


class OrderTotals(LiveView):
    """Line count, units and revenue per active order. Header and line messages may arrive out of order.

    Headers and lines are stored as separate state rows, so a line may arrive before its header and an order
    may have any number of lines. Each batch recomputes totals only for the affected orders.
    """

    def prepare(self, df: DataFrame) -> DataFrame:
        events_df = get_keyed_events(
            filter_accepted_events(parse_messages(df)),
            [ORDERS.only("customer_id"), ORDER_DETAILS],
        )
        product_id = (
            f"IF(source_table = '{ORDERS.table}', NULL, product_id) AS product_id"
        )
        return events_df.selectExpr(
            product_id, *ORDER_ROWS.table.columns_except("product_id")
        )

    def update(
        self, batch_df: DataFrame, transaction: Transaction, keep: Materializer
    ) -> None:
        incoming_df = keep(ORDER_ROWS.combine(batch_df))
        stored_df = ORDER_ROWS.stored_for(
            transaction.base, incoming_df.select("order_id")
        )
        latest_df = ORDER_ROWS.combine(incoming_df.unionByName(stored_df))
        header_filter = "is_live AND product_id IS NULL"
        line_filter = "is_live AND product_id IS NOT NULL"
        totals_df = latest_df.groupBy("order_id").agg(
            *parse_expressions(
                f"max(customer_id) FILTER (WHERE {header_filter}) AS customer_id",
                f"count_if({line_filter}) AS line_count",
                f"coalesce(sum(quantity) FILTER (WHERE {line_filter}), 0) AS units",
                f"coalesce(sum({measures.LINE_REVENUE}) FILTER (WHERE {line_filter}), 0) AS net_revenue",
                f"bool_or({header_filter}) AS is_live",
                f"bigint({transaction.base.version}) AS version",
            )
        )
        run_concurrently(
            self.store.spark,
            lambda: ORDER_ROWS.merge(transaction, incoming_df),
            lambda: ORDER_TOTALS.merge(transaction, totals_df),
        )

    def result(self) -> DataFrame:
        return (
            ORDER_TOTALS.read(self.store.snapshot())
            .filter("is_live")
            .drop("is_live", "version")
        )


class HourlyChangeCounts(LiveView):
    """Change counts per event-time hour, table and operation. Each Kafka position is counted once, even if late.

    An event-time watermark would drop late messages, so deduplication uses a bitmap with one bit per position.
    """

    def prepare(self, df: DataFrame) -> DataFrame:
        millis = "unix_millis(source_timestamp)"
        return with_position_bit(parse_message_headers(df)).selectExpr(
            f"timestamp_millis({millis} - pmod({millis}, 3600000)) AS change_hour",
            "source_table",
            "operation",
            *WORD_KEY,
            "bit",
            "kafka_timestamp",
        )

    def update(
        self, batch_df: DataFrame, transaction: Transaction, keep: Materializer
    ) -> None:
        grouped = batch_df.groupBy(*_HOUR_KEY, *WORD_KEY)
        incoming_df = keep(
            grouped.agg(
                F.bit_or("bit").alias("bits"),
                F.max("kafka_timestamp").alias("last_arrival"),
            )
        )
        seen_df = SEEN_POSITIONS.combine(
            SEEN_POSITIONS.stored_for(transaction.base, incoming_df.select(*WORD_KEY))
        )
        joined_df = incoming_df.join(
            seen_df.withColumnRenamed("bits", "seen"), list(WORD_KEY), "left"
        )
        counts_df = joined_df.selectExpr(
            *_HOUR_KEY,
            "bit_count(bits & ~coalesce(seen, 0)) AS changes",
            "last_arrival",
        )
        run_concurrently(
            self.store.spark,
            lambda: SEEN_POSITIONS.merge(
                transaction, SEEN_POSITIONS.combine(incoming_df)
            ),
            lambda: HOURLY_CHANGES.merge(
                transaction, HOURLY_CHANGES.combine(counts_df)
            ),
        )

    def result(self) -> DataFrame:
        return HOURLY_CHANGES.read(self.store.snapshot())
