"""Test SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference."""

import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    read_sample_column,
    brute_force_components,
    table,
)
from tillwise.llm.anchors import link_fingerprints
from tillwise.llm.buckets import TileSize
from tillwise.llm.components import connected_components
from tillwise.llm.reports import near_duplicate_report
from tillwise.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def within(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def test_report_matches_brute_force(spark, medium_folder):
    texts = read_sample_column(medium_folder, "documents", "text")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = brute_force_components(
        fingerprints,
        lambda left, right: within(4)(fingerprints[left], fingerprints[right]),
    )
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    )
    assert collect_multiset(near_duplicate_report(spark, medium_folder)) == expected
    assert len(set(groups.values())) < len(set(fingerprints.values())) < len(texts)


@pytest.mark.parametrize(
    ("distance", "tile"),
    [
        (4, TileSize(2048, 4096)),
        (4, TileSize(2, 4)),
        (1, TileSize(9, 9)),
        (5, TileSize(9, 99)),
    ],
)
def test_anchor_edges_give_same_components_as_brute_force(spark, distance, tile):
    rng, fingerprints = random.Random(distance), set()
    for cluster in range(400):
        centre = rng.getrandbits(64)
        bit_positions = rng.choice(
            [range(64), range(32), range(32, 64), [31, 63, *range(8)]]
        )
        fingerprints.add(centre - 2**63)
        for _ in range(60 if cluster < 2 else 1):
            flipped_bits = rng.sample(
                bit_positions, rng.choice([distance, distance + 1])
            )
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)

    edges_df = link_fingerprints(
        table(spark, [(fp,) for fp in fingerprints], "node long"), distance, tile
    )
    components = dict(connected_components(edges_df).collect())
    assert {
        fp: components.get(fp, fp) for fp in fingerprints
    } == brute_force_components(fingerprints, within(distance))


def test_assigns_group_to_every_edge_case_row(odd_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (
            doc_id,
            doc_fp,
            min(
                (i for i, fp in fingerprints if fp == doc_fp and i is not None),
                default=None,
            ),
        )
        for doc_id, doc_fp in fingerprints
    ]
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert collect_multiset(deduplicated_df) <= collect_multiset(odd_documents)
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (i,) for i in [1, 2, 6, 7, 7, None, -9, 2**62, 11]
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
