"""Base class for jobs that incrementally maintain a materialized view from a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwake.model.staging import ARCHIVED_EVENTS, CDC_EVENTS
from starwake.model.table import Table
from starwake.operators.frames import union_all
from starwake.sources.scratch import Materializer, scratch_tables
from starwake.sources.store import Store, Transaction
from starwake.sources.warehouse import GENERATION
from starwake.streaming.batches import for_each_batch

_WATERMARK_KEY = "followed_up_to"


class LiveView(ABC):
    """A materialized view that is persisted in a store and updated one batch at a time.

    Each batch's state and output are committed atomically, and the state determines which input is new.
    Updates are therefore idempotent: replaying a batch after a restart, or an entire stream, has no effect.
    """

    # Whether batches must arrive in order.
    needs_order = False

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations. These run on the stream itself, so the source reads only what is needed."""

    @abstractmethod
    def update(
        self, batch_df: DataFrame, transaction: Transaction, keep: Materializer
    ) -> None:
        """Write the changes from a prepared batch to the transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the view as of the last committed batch."""

    def apply(self, df: DataFrame) -> None:
        """Process a batch of input rows outside a stream, e.g. for a backfill."""
        self._commit(self.prepare(df))

    def start(
        self, stream: DataFrame, checkpoint_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Consume the stream in the background every ``interval`` or, without one, until available data is read."""
        return for_each_batch(
            self.prepare(stream), self._commit, checkpoint_path, interval
        )

    def follow(self, source: Store, table: Table) -> None:
        """Process the rows committed to ``table`` in a staging log or warehouse since the last call.

        The view commits an ``event_id`` or ``insert_seq`` watermark along with its data. It never reads uncommitted
        files, and neither file merges nor compaction cause missed or duplicate rows. A refresh, rebuild or import
        starts a new sequence, in which case the view is recomputed from scratch.
        """
        snapshot = source.snapshot()
        transaction = self.store.begin()
        seq_col = "insert_seq" if table.versioned else "event_id"
        generation = snapshot.marks.get(GENERATION)
        last_generation, watermark = transaction.base.marks.get(_WATERMARK_KEY) or (
            generation,
            None,
        )
        if last_generation != generation:
            transaction.start_empty()
            watermark = None
        df = union_all(
            map(
                snapshot.read,
                [table, ARCHIVED_EVENTS] if table == CDC_EVENTS else [table],
            )
        )
        df = df if watermark is None else df.filter(f"{seq_col} > {watermark}")
        if (
            new_watermark := df.selectExpr(f"max({seq_col})").first()[0]
        ) is not None or last_generation != generation:
            transaction.set_mark(_WATERMARK_KEY, [generation, new_watermark])
            self._commit(self.prepare(df), transaction)

    def _commit(
        self, batch_df: DataFrame, transaction: Transaction | None = None
    ) -> None:
        transaction = transaction or self.store.begin()
        with scratch_tables(self.store.spark) as materializer:
            self.update(batch_df, transaction, materializer)
        transaction.commit()
