"""Pairwise comparison within buckets, without materializing candidate pairs as rows.

A members table has ``bucket``, ``node``, a ``resident`` flag and any columns the comparison needs.
Each resident is compared with every other member of its bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwise.llm.arrays import bounded_slices, concat_ranges
from tillwise.llm.batches import (
    Columns,
    find_group_starts,
    map_batches,
    rebatch_by_group,
)
from tillwise.llm.components import EDGES_SCHEMA, union_sets
from tillwise.llm.corpus import store
from tillwise.operators.joins import lookup_join

# Takes a members table and returns a vectorized match predicate over pairs of row indices.
Comparison = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_TILE_KEYS = ("bucket", "tile")
_PAIR_BATCH_SIZE = 2**17

# Bucket sizes are estimated from a sample with about this many residents per full tile.
_SAMPLES_PER_TILE = 32


class TileSize(NamedTuple):
    """Approximate number of residents and members that a task compares at once."""

    residents: int
    members: int


def find_skewed_buckets(members: DataFrame, tile: TileSize) -> DataFrame:
    """Return buckets larger than one tile, with the ``height`` and ``width`` of their tile grid.

    Sizes are estimates. They affect only partitioning, never which pairs are compared.
    """
    sample_factor = max(1, tile.residents // _SAMPLES_PER_TILE)
    sample = members.filter(xxhash64("node", lit("sample")) % sample_factor == 0)
    height = ceil(count_if("resident") * sample_factor / tile.residents)
    width = ceil(count("*") * sample_factor / tile.members)
    grids = sample.groupBy("bucket").agg(
        greatest(height, lit(1)).alias("height"), width.alias("width")
    )
    return store(grids.filter("height * width > 1"))


def _assign_tiles(members: DataFrame, tile: TileSize) -> DataFrame:
    """Tile skewed buckets, replicating residents across a grid row and all members down a column."""
    grids = find_skewed_buckets(members, tile)
    if grids.isEmpty():
        return members.withColumn("tile", lit(0))
    height, width = col("height"), col("width")
    row_start = pmod(xxhash64("node", lit("row")), height) * width
    column_start = pmod(xxhash64("node", lit("column")), width)
    row_tiles = sequence(row_start, row_start + width - 1)
    column_tiles = sequence(column_start, height * width - 1, width)
    tiles = (
        when(height.isNull(), array(lit(0)))
        .when(col("resident"), array_union(row_tiles, column_tiles))
        .otherwise(column_tiles)
    )
    in_assigned_row = height.isNull() | col("tile").between(
        row_start, row_start + width - 1
    )
    return (
        lookup_join(members, grids, "bucket", "left")
        .withColumn("tile", explode(tiles))
        .withColumn("resident", col("resident") & in_assigned_row)
        .drop("height", "width")
    )


def _count_following_members(members: pa.Table) -> np.ndarray:
    """Count the rows after each resident in its tile. Non-residents get zero."""
    offsets = np.append(find_group_starts(members, _TILE_KEYS), len(members))
    following = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(members)) - 1
    return following * members["resident"].to_numpy()


def _iter_candidate_pairs(
    candidate_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches pairing row ``i`` with the next ``candidate_counts[i]`` rows, closest first.

    Adjacent rows connect most of a near-duplicate cluster, so its other pairs can be skipped.
    """
    row_indices = np.arange(len(candidate_counts))
    for skipped, max_offset in pairwise([0, 1, 8, None]):
        counts = candidate_counts.clip(skipped, max_offset) - skipped
        for chunk in bounded_slices(counts, _PAIR_BATCH_SIZE):
            if counts[chunk].any():
                left = np.repeat(row_indices[chunk], counts[chunk])
                yield left, concat_ranges(
                    row_indices[chunk] + skipped + 1, counts[chunk]
                )


def _find_spanning_edges(
    compare: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for members in rebatch_by_group(batches, _TILE_KEYS):
        starts = find_group_starts(members, _TILE_KEYS)
        has_pairs = _count_following_members(members)[starts] > 0
        if not has_pairs.any():
            continue
        members = members.filter(
            np.repeat(has_pairs, np.diff(starts, append=len(members)))
        )
        predicate = compare(members)
        candidate_counts = _count_following_members(members)
        nodes, node_indices = np.unique(members["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_candidate_pairs(candidate_counts):
            row_roots = roots[node_indices]
            disconnected = row_roots[left] != row_roots[right]
            left = left[disconnected]
            right = right[disconnected]
            is_match = predicate(left, right)
            union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}


def link_within_buckets(
    members: DataFrame, compare: Comparison, tile: TileSize
) -> DataFrame:
    """Return materialized edges with the same connectivity as the matching pairs within buckets.

    Each task emits a spanning forest, so the edge count of a near-duplicate cluster is linear in
    its size rather than quadratic.
    """
    tiles = (
        _assign_tiles(members, tile)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, desc("resident"))
    )
    return store(
        map_batches(tiles, partial(_find_spanning_edges, compare), EDGES_SCHEMA)
    )
