"""Transitive closure and subtree aggregation for parent-child hierarchies."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.frames import union_all
from starwake.operators.joins import filter_by_keys, lookup_join


def build_ancestor_paths(
    nodes: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a closure table of every ``node``, each ``ancestor`` and the ``depth`` between them, with no depth limit.

    ``nodes`` has a unique ``node`` and its ``parent``. Traversal stops at a null, unknown or already visited
    parent, so cycles terminate and no node is its own ancestor. Each iteration joins the longest paths to all
    known paths, doubling the depth covered: a chain of 1,000 nodes takes ten iterations.
    """
    valid_parents = nodes.selectExpr("node AS parent")
    edges = lookup_join(
        nodes.filter("parent != node"), valid_parents, "parent", "inner"
    )
    path_dfs = [
        materialize(edges.selectExpr("node", "parent AS ancestor", "1 AS depth"))
    ]
    depth = 1
    while not (frontier := path_dfs[-1].filter(f"depth = {depth}")).isEmpty():
        paths = union_all(path_dfs)
        extensions = paths.selectExpr(
            "node AS via", "ancestor", f"depth + {depth} AS depth"
        )
        extended = lookup_join(
            frontier.selectExpr("node", "ancestor AS via"), extensions, "via", "inner"
        ).drop("via")
        path_dfs.append(
            materialize(
                extended.filter("ancestor != node").join(
                    paths, ["node", "ancestor"], "left_anti"
                )
            )
        )
        depth *= 2
    return union_all(path_dfs)


def compute_subtree_sums(
    nodes: DataFrame,
    measures: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum the ``measures`` columns over each ``node`` and its descendants, counting each node once.

    ``nodes`` is as for ``build_ancestor_paths``, but no closure table is built, so a long chain costs one row per node.
    Uses pointer jumping: in each iteration a node propagates its sums to the ancestor it points to, then doubles the
    pointer's distance. Nodes in a cycle share the same descendants, so each cycle is first collapsed into one node.
    """
    nodes = materialize(nodes)
    cycles = _find_cycles(nodes, materialize)
    components = lookup_join(nodes, cycles, "node").withColumn(
        "team", F.coalesce("least", "node")
    )
    collapsed = lookup_join(
        components, cycles.toDF("parent", "parent_team"), "parent"
    ).selectExpr(
        "team AS node",
        "IF(least IS NULL, coalesce(parent_team, parent), NULL) AS ancestor",
        *measures,
    )
    aggregates = [
        F.max("ancestor").alias("ancestor"),
        *(F.sum(name).alias(name) for name in measures),
    ]
    sums = materialize(collapsed.groupBy("node").agg(*aggregates))
    while not (active := sums.filter("ancestor IS NOT NULL")).isEmpty():
        contributions = active.selectExpr("ancestor AS node", *measures)
        next_pointers = lookup_join(
            active,
            sums.selectExpr("node AS ancestor", "ancestor AS further"),
            "ancestor",
            "inner",
        )
        parts = [
            sums.drop("ancestor"),
            contributions,
            next_pointers.selectExpr("node", "further AS ancestor"),
        ]
        sums = materialize(union_all(parts).groupBy("node").agg(*aggregates))
    return lookup_join(
        components.select("node", "team"),
        sums.selectExpr("node AS team", *measures),
        "team",
    ).drop("team")


def _find_cycles(
    nodes: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each ``node`` in a cycle, with the cycle's minimum node ID as ``least``.

    Pointer jumping converges once every remaining pointer targets a cycle and has traversed all reachable nodes.
    """
    pointers = nodes.filter("parent IS NOT NULL").selectExpr(
        "node", "parent AS target", "node AS least"
    )
    previous_stats = None
    while (
        stats := pointers.selectExpr(
            "count(DISTINCT target)", "sum(CAST(least AS decimal(38)))"
        ).first()
    ) != previous_stats:
        if not stats[0]:
            break
        next_hops = pointers.selectExpr(
            "node AS target", "target AS further", "least AS least_further"
        )
        doubled = lookup_join(pointers, next_hops, "target", "inner")
        pointers = materialize(
            doubled.selectExpr(
                "node", "further AS target", "least(least, least_further) AS least"
            )
        )
        previous_stats = stats
    return filter_by_keys(
        pointers, pointers.selectExpr("target AS node").distinct()
    ).select("node", "least")
