"""Tests for connected components and within-bucket comparisons, checked against brute force."""

import random

import numpy as np
import pytest

from tests.llm.corpora import brute_force_components, table
from tillwise.llm.buckets import TileSize, link_within_buckets
from tillwise.llm.components import EDGES_SCHEMA, connected_components, union_sets


def test_union_sets_uses_smallest_node_as_root():
    pairs = np.random.default_rng(0).integers(300, size=(2, 250))
    roots = np.arange(300)
    edges = set(map(frozenset, pairs.T.tolist()))
    union_sets(roots, *pairs)
    assert dict(enumerate(roots)) == brute_force_components(
        range(300), lambda *pair: set(pair) in edges
    )


def test_merges_chain_and_star_components_across_blocks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 900)
    chain, star = nodes[:300], nodes[300:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(star, min(star))
    assert (
        dict(connected_components(table(spark, edges, EDGES_SCHEMA)).collect())
        == expected
    )


@pytest.mark.parametrize("tile", [TileSize(20, 40), TileSize(1000, 1000)])
def test_large_bucket_has_bounded_tile_size_and_edge_count(spark, tile):
    rows = [(0, node, node % 3 == 0) for node in range(300)]

    def make_remainder_matcher(members):
        max_tile_size = np.bincount(members["tile"].to_numpy()).max()
        assert max_tile_size <= 2 * (tile.residents + tile.members)
        remainders = members["node"].to_numpy() % 7
        return lambda left, right: remainders[left] == remainders[right]

    members_df = table(spark, rows, "bucket long, node long, resident boolean")
    edges_df = link_within_buckets(members_df, make_remainder_matcher, tile)
    assert edges_df.count() < 10 * len(rows)
    assert dict(connected_components(edges_df).collect()) == {
        node: node % 7 for node in range(300)
    }
