"""Hamming-distance similarity join for 64-bit fingerprints, using the anchors of a covering code.

Implements the anchor-point join of Afrati et al., "Fuzzy Joins Using MapReduce" (2012). A code over
all 64 bits would have thousands of anchors near each fingerprint, so each half is covered
separately. A matching pair meets a tighter threshold in one half: at distance 4, it is within two
bits in the low half or one bit in the high half.

The anchors are the 2^26 codewords of the Hamming code of length 31. This is a perfect code: every
value is within one bit of exactly one anchor, its home anchor. Any value within ``t`` bits of that
value is within ``1 + t`` bits of the home anchor, and is therefore replicated to its bucket.
"""

import json
from collections.abc import Callable
from functools import cache, partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    from_json,
    lit,
    shiftrightunsigned,
)

from tillwise.llm.buckets import TileSize, link_within_buckets
from tillwise.operators.rows import union_by_name

CHECK_BITS = 5
CODE_LENGTH = 2**CHECK_BITS - 1
COVERING_RADIUS = 1

# Larger distances would replicate each fingerprint to thousands of anchors.
MAX_SUPPORTED_DISTANCE = 7

ANCHOR_TILE = TileSize(residents=2048, members=2**18)


@cache
def flips_by_syndrome(reach: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to ``reach`` bits that map a value to an anchor.

    Masks are ordered by ascending Hamming weight. A value's syndrome is the XOR of the 1-based
    positions of its set bits. Anchors are the values whose syndrome is zero.
    """
    masks = [[] for _ in range(CODE_LENGTH + 1)]
    for weight in range(reach + 1):
        for positions in combinations(range(1, CODE_LENGTH + 1), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    return masks


def _syndrome(value: Column) -> Column:
    def compute_parity(bit: int) -> Column:
        parity_mask = sum(
            1 << pos - 1 for pos in range(1, CODE_LENGTH + 1) if pos >> bit & 1
        )
        return bit_count(value.bitwiseAND(parity_mask)) % 2

    return sum(compute_parity(bit) * 2**bit for bit in range(CHECK_BITS))


def _assign_anchors(fingerprints: DataFrame, half: int, threshold: int) -> DataFrame:
    """Assign each fingerprint to the anchors within ``COVERING_RADIUS + threshold`` of one half.

    A pair would be compared at both home anchors. Using only the lower one halves the replication.
    """
    masks_json = json.dumps(flips_by_syndrome(COVERING_RADIUS + threshold))
    value = shiftrightunsigned("node", 32 * half).bitwiseAND(2**CODE_LENGTH - 1)
    masks = from_json(lit(masks_json), "array<array<long>>")[_syndrome(value)]
    anchor = col("value").bitwiseXOR(col("flip"))
    return (
        fingerprints.withColumns({"value": value, "home": value.bitwiseXOR(masks[0])})
        .withColumn("flip", explode(masks))
        .filter(anchor <= col("home"))
        .select(
            (anchor * 2 + half).alias("bucket"),
            "node",
            (anchor == col("home")).alias("resident"),
        )
    )


def _make_hamming_predicate(limit: int, members: pa.Table) -> Callable:
    fingerprints = members["node"].to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        <= limit
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile: TileSize = ANCHOR_TILE
) -> DataFrame:
    """Return edges that connect all fingerprints within ``max_distance`` bits of each other.

    The input must be materialized and have distinct ``node`` values.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")
    low_threshold = max_distance // 2
    thresholds = enumerate([low_threshold, max_distance - low_threshold - 1])
    members = union_by_name(
        _assign_anchors(fingerprints, half, limit)
        for half, limit in thresholds
        if limit >= 0
    )
    return link_within_buckets(
        members, partial(_make_hamming_predicate, max_distance), tile
    )
