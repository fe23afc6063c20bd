"""Distributed connected components for graphs that need not fit on one machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, size, sort_array

from tillwise.llm.batches import Columns, map_batches
from tillwise.llm.corpus import store
from tillwise.operators.joins import lookup_join

EDGES_SCHEMA = "node long, other long"

# Number of Arrow batches a task contracts at a time (one million edges by default).
_BATCHES_PER_BLOCK = 100


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to its set's minimum."""
    while len(left):
        left, right = roots[left], roots[right]
        disconnected = left != right
        left = left[disconnected]
        right = right[disconnected]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(block).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield {"node": nodes, "root": nodes[roots]}


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Return each node with its sorted local ``roots``, at most one per block it appears in.

    Blocks are ranges of the sorted edges, so a node's neighbours all fall in one block unless its
    degree is high enough to span several.
    """
    symmetric_edges = edges.union(edges.select("other", "node")).distinct()
    blocks = symmetric_edges.repartitionByRange("node", "other").sortWithinPartitions(
        "node"
    )
    local_roots = map_batches(blocks, _find_local_roots, "node long, root long")
    return store(
        local_roots.groupBy("node").agg(sort_array(collect_set("root")).alias("roots"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must be materialized and match ``EDGES_SCHEMA``. Each block of edges is contracted to
    the smallest nodes of its local components. A node with several local roots adds edges between
    them, and the resulting, much smaller graph is solved recursively.
    """
    contracted = _contract_edges(edges)
    min_roots = contracted.select("node", col("roots")[0].alias("root"))
    multi_root_nodes = contracted.filter(size("roots") > 1)
    if multi_root_nodes.isEmpty():
        return min_roots
    root_edges = multi_root_nodes.selectExpr(
        "roots[0] AS node", "explode(roots) AS other"
    )
    root_mapping = connected_components(root_edges.filter("node != other")).toDF(
        "root", "higher"
    )
    joined = lookup_join(min_roots, root_mapping, "root", "left")
    return store(joined.select("node", coalesce("higher", "root").alias("root")))
