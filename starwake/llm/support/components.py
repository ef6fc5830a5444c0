"""Connected components over a distributed edge list."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.support.workers import ship_package
from starwake.sources.scratch import Materializer

_EDGE_SCHEMA = "node long, parent long"


def connected_components(
    edges: DataFrame, keep: Materializer, links_per_task: int = 500_000
) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest reachable node, given edges as two integer columns.

    The smallest node of a component has no output row. Edges are first contracted within each partition, which leaves
    even a high-degree node with one parent per task. Two steps then alternate for a logarithmic number of iterations,
    until only star graphs remain: pointer jumping redirects each edge to its parent's smallest parent, and each task,
    holding all parents of its nodes, contracts its edges into stars.
    """
    ship_package(edges.sparkSession)
    edges = keep(edges.toDF("node", "parent"))
    num_tasks = max(math.ceil(edges.count() / links_per_task), 1)
    star_edges = keep(
        edges.coalesce(num_tasks).mapInArrow(
            partial(_contract_local_edges, limit=2 * links_per_task), _EDGE_SCHEMA
        )
    )
    while True:
        parent_bounds = keep(
            star_edges.groupBy("node").agg(
                F.min("parent").alias("component"), F.max("parent").alias("greatest")
            )
        )
        grandparents = parent_bounds.selectExpr(
            "node AS parent", "component AS grandparent"
        )
        joined = keep(star_edges.join(grandparents, "parent", "left"))
        multi_parent_nodes = parent_bounds.filter("component < greatest").select("node")
        if not multi_parent_nodes.union(
            joined.filter("grandparent IS NOT NULL").select("node")
        ).count():
            return parent_bounds.select("node", "component")
        by_node = joined.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        ).repartition(num_tasks, "node")
        star_edges = keep(
            by_node.mapInArrow(
                partial(_contract_local_edges, limit=math.inf), _EDGE_SCHEMA
            )
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update ``roots`` (each node's smallest connected node) in place for new edges between ``left`` and ``right``."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, buffering about ``limit`` edges at a time."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["parent"]], dtype=np.int64),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    union_components(roots, endpoints[: len(edges)], endpoints[len(edges) :])
    parents = nodes[roots]
    return pa.record_batch(
        {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
    )
