"""Exact counts of the item pairs that share at least a given number of baskets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.joins import lookup_join

LARGE_BASKET_THRESHOLD = 128

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    members: DataFrame,
    min_baskets: int,
    materialize: Callable[[DataFrame], DataFrame],
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """The pairs ``item_a < item_b`` with at least ``min_baskets`` ``shared`` baskets, among distinct members.

    Listing all pairs of a huge basket would swamp the job, so pairs are generated only where they can
    matter, and nothing is lost by it:

    * An item in fewer than ``min_baskets`` baskets is in no frequent pair.
    * Each item sets aside its ``min_baskets - 1`` biggest large baskets. The smallest basket that a frequent
      pair shares cannot have been set aside by either item, so the pair is still found there, and the
      baskets set aside are then checked for the pairs found. This is the prefix filter of similarity joins
      (Chaudhuri, Ganti and Kaushik, ICDE 2006).
    * What remains of a large basket is cut into tiles of about ``large_basket`` items, one join key each.
    """
    frequent = (
        members.groupBy("item").count().filter(f"count >= {min_baskets}").select("item")
    )
    members = lookup_join(members, frequent, "item", "inner")
    sizes = members.groupBy("basket").agg(F.expr("count(*) AS size"))
    members = materialize(lookup_join(members, sizes, "basket", "inner"))

    large = members.filter(f"size > {large_basket}")
    if min_baskets < 2 or large.isEmpty():
        return _count_shared_baskets(members, large_basket).filter(
            f"shared >= {min_baskets}"
        )

    # A window with a rank limit keeps only that many rows per item before the shuffle.
    place = "row_number() OVER (PARTITION BY item ORDER BY size DESC, basket DESC)"
    ranked = large.selectExpr("basket", "item", f"{place} AS place")
    aside = materialize(ranked.filter(f"place < {min_baskets}").drop("place"))
    candidates = materialize(
        _count_shared_baskets(
            members.join(aside, ["basket", "item"], "left_anti"), large_basket
        )
    )
    more = _find_deferred_shared_baskets(candidates, aside, members).selectExpr(
        *_PAIR_COLUMNS, "1L AS shared"
    )
    totals = (
        candidates.unionByName(more)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.filter(f"shared >= {min_baskets}")


def _count_shared_baskets(members: DataFrame, tile_size: int) -> DataFrame:
    tiles = f"((size - 1) DIV {tile_size} + 1)"
    left = members.selectExpr(
        "basket", "item AS item_a", f"explode(sequence(0L, {tiles} - 1)) AS tile"
    )
    right = members.selectExpr(
        "basket", "item AS item_b", f"pmod(xxhash64(item), {tiles}) AS tile"
    )
    pairs = left.join(right.hint("merge"), ["basket", "tile"]).filter("item_a < item_b")
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.expr("count(*) AS shared"))


def _find_deferred_shared_baskets(
    candidates: DataFrame, aside: DataFrame, members: DataFrame
) -> DataFrame:
    """Each candidate pair with every basket that one of its items set aside and the other is also in."""
    roles = candidates.selectExpr(
        *_PAIR_COLUMNS, "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)"
    )
    probes = lookup_join(roles, aside, "item", "inner")
    hits = lookup_join(
        probes,
        members.selectExpr("basket", "item AS partner"),
        ["basket", "partner"],
        "left_semi",
    )
    return hits.select(*_PAIR_COLUMNS, "basket").distinct()
