"""Mix data sources to target weights with word-level precision, using only built-in Spark functions.

Each document gets a pseudorandom hash key. A range sort by source and key, followed by a distributed prefix sum of word
counts, finds the cutoff document that exhausts each source's budget. There is one cutoff row per source, so applying
the cutoffs does not shuffle any text as long as that table is small enough to broadcast.

Documents must have ``doc_id``, ``text`` and ``source``. A null source is treated like any other. Null or empty texts
have size 0 and are never sampled. Rows with the same id and text all count; if the cutoff falls on them, they split the
remaining budget evenly, rounded down. Empty input produces an empty mix. Extra columns pass through unchanged
regardless of name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.llm.support.documents import NON_SPACE, SPACE, word_count
from starwake.operators.numbering import with_prefix_sum
from starwake.sources.scratch import Materializer, materialize, scratch_tables


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``cuts`` has one row per source. All of the source's documents are included ``epochs`` times. A final partial epoch
    adds the documents with a key below ``cut_key`` and the first ``cut_words`` words of the document with that key.
    """

    source_documents: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (words sampled), ``source``.
        """
        partial_epoch_words = "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN least(size, cut_words) ELSE 0 END"
        return _join_on_source(self.sizes, self.cuts).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"epochs * size + {partial_epoch_words} AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and ``text`` truncated at the cutoff."""
        rows = self.source_documents.filter(F.col("text").rlike(NON_SPACE))
        rows = _join_on_source(
            rows.select("source", _random_key(self.seed), F.struct("*").alias("row")),
            self.cuts,
        )
        sampled = rows.withColumn(
            "copies", F.expr("epochs + if(key <= cut_key, 1, 0)")
        ).filter("copies > 0")
        repeated = sampled.withColumn("epoch", F.expr("explode(sequence(1, copies))"))
        words = F.split("row.text", f"(?<={NON_SPACE})(?={SPACE})")
        truncated_text = F.array_join(
            F.slice(words, 1, F.col("cut_words").cast("int")), ""
        )
        text = F.when(
            F.expr("key = cut_key AND epoch > epochs"), truncated_text
        ).otherwise(F.col("row.text"))
        non_empty = repeated.filter("epoch <= epochs OR key < cut_key OR cut_words > 0")
        return non_empty.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``total_ratio`` times the corpus word count across sources by ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight.
    Sources without a positive weight get no budget, and multiple weights for a source are summed. Each budget is the
    source's target rounded to whole words.
    """
    if total_ratio < 0 or max_epochs <= 0:
        raise ValueError(
            "total_ratio must not be negative, and max_epochs must be positive"
        )
    sizes = materialize(
        documents.select(
            "doc_id", "source", _random_key(seed), word_count().alias("size")
        )
    )
    with scratch_tables(documents.sparkSession) as keep:
        weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = _join_on_source(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
        limits = {
            "weight": F.greatest("weight", F.lit(0.0)),
            "most": F.col("source_size") * float(max_epochs),
        }
        targets = _allocate_word_budgets(keep(sources.withColumns(limits)), total_ratio)
        return MixPlan(
            documents,
            sizes,
            materialize(_find_epoch_cutoffs(sizes, targets, keep)),
            seed,
        )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = documents.selectExpr("source IS NULL AS unnamed", "source").distinct()
    numbered, _ = with_prefix_sum(
        sources, ["unnamed", "source"], "1", "place", materialize
    )
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[F.col("place") % len(cycle)].alias("weight")
    )


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed = source_lookup.withColumnRenamed("source", "its_source")
    return df.join(renamed, F.expr("source <=> its_source"), "left").drop("its_source")


def _allocate_word_budgets(sources: DataFrame, total_ratio: float) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources cover the excess."""
    words_per_weight = 0.0
    previous_uncapped_count = None
    while True:
        is_capped = F.col("weight") * words_per_weight >= F.col("most")
        remaining_budget = F.sum("source_size") * float(total_ratio) - F.sum(
            F.when(is_capped, F.col("most")).otherwise(0.0)
        )
        words_per_weight_expr = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        next_words_per_weight, uncapped_count = sources.agg(
            words_per_weight_expr, F.count_if(~is_capped)
        ).first()
        if next_words_per_weight is None or uncapped_count == previous_uncapped_count:
            return sources.select(
                "source",
                "source_size",
                F.least("most", F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = max(words_per_weight, next_words_per_weight)
        previous_uncapped_count = uncapped_count


def _find_epoch_cutoffs(
    sizes: DataFrame, targets: DataFrame, keep: Materializer
) -> DataFrame:
    """Find the document where each source's last epoch ends, using a prefix sum of word counts by source and key."""
    key_totals = (
        sizes.filter("size > 0")
        .groupBy("source", "key")
        .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    )
    key_offsets, _ = with_prefix_sum(
        key_totals, ["source", "key"], "words", "words_before", keep
    )
    source_offsets, _ = with_prefix_sum(
        targets, ["source"], "source_size", "source_start", keep
    )
    budgets = keep(
        source_offsets.withColumn("budget", F.round("target").cast("long")).selectExpr(
            *targets.columns,
            "budget DIV greatest(source_size, 1) AS epochs",
            "source_start + nullif(budget % greatest(source_size, 1), 0) AS cut_at",
        )
    )
    boundary_rows = _join_on_source(key_offsets, budgets).filter(
        "words_before < cut_at AND cut_at <= words_before + words"
    )
    cutoffs = boundary_rows.selectExpr(
        "source", "key AS cut_key", "(cut_at - words_before) DIV n AS cut_words"
    )
    return _join_on_source(budgets.drop("cut_at"), cutoffs)
