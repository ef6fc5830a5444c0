"""Track offset ranges per topic partition to find where a batch may duplicate already staged records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starwake.functions.sql import quoted
from starwake.model.staging import PARTITION_COLUMNS
from starwake.operators.frames import parse_expressions, union_all
from starwake.operators.joins import lookup_join
from starwake.sources.scratch import Materializer

# Each bucket adds six comparisons to the scan filter, which must stay small enough to compile.
_NUM_BUCKETS = 8


@dataclass(frozen=True)
class OffsetSpans:
    """Offset ranges per topic partition: the overall range including a batch, and the batch's overlap with stored data.

    ``bounds`` is a Parquet pushdown predicate that covers all overlaps with a few buckets of topic, partition and
    offset ranges. It is ``false`` when nothing overlaps, as with a feed whose offsets only advance.
    """

    spans: DataFrame
    bounds: str

    @classmethod
    def of_batch(
        cls, batch_df: DataFrame, stored_spans_df: DataFrame, keep: Materializer
    ) -> "OffsetSpans":
        """Compare the offsets in ``batch_df`` with ``stored_spans_df``, which may have several ranges per partition."""
        span_aggs = parse_expressions(
            "min(least(first_offset, kafka_offset)) AS first_offset",
            "max(greatest(last_offset, kafka_offset)) AS last_offset",
            "greatest(min(first_offset), min(kafka_offset)) AS first_shared",
            "least(max(last_offset), max(kafka_offset)) AS last_shared",
            "min(first_offset) <= max(kafka_offset) AND min(kafka_offset) <= max(last_offset) AS is_shared",
        )
        spans_df = keep(
            union_all(
                [batch_df.select(*PARTITION_COLUMNS, "kafka_offset"), stored_spans_df]
            )
            .groupBy(*PARTITION_COLUMNS)
            .agg(*span_aggs)
        )
        bucketed_df = spans_df.filter("is_shared").selectExpr(
            "*", f"ntile({_NUM_BUCKETS}) OVER (ORDER BY first_shared) AS box"
        )
        min_max_aggs = parse_expressions(
            *(
                f"{agg_func}({column})"
                for column in PARTITION_COLUMNS
                for agg_func in ("min", "max")
            )
        )
        bucket_bounds = (
            bucketed_df.groupBy("box")
            .agg(
                *min_max_aggs,
                *parse_expressions("min(first_shared)", "max(last_shared)"),
            )
            .collect()
        )
        predicates = (
            f"kafka_topic >= {quoted(min_topic)} AND kafka_topic <= {quoted(max_topic)} "
            f"AND kafka_partition >= {min_partition} AND kafka_partition <= {max_partition} "
            f"AND kafka_offset >= {min_offset} AND kafka_offset <= {max_offset}"
            for _, min_topic, max_topic, min_partition, max_partition, min_offset, max_offset in sorted(
                bucket_bounds
            )
        )
        return cls(spans_df, " OR ".join(predicates) or "false")

    def shared(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows within overlapping offset ranges. The batch can only duplicate these rows."""
        candidates_df = lookup_join(
            stored_df.filter(self.bounds),
            self.spans.filter("is_shared"),
            PARTITION_COLUMNS,
            "inner",
        )
        return candidates_df.filter(
            "kafka_offset >= first_shared AND kafka_offset <= last_shared"
        ).select(*stored_df.columns)
