"""Near-duplicate detection with SimHash (Charikar, 2002), linking fingerprints via anchor points.

Edge cases: null or blank text has fingerprint zero and is linked like any other. Rows with the
same id and text count as one document. Null ids sort last. Other columns are ignored, and
``drop_near_duplicates`` passes them through unchanged.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from tillwise.llm.anchors import link_fingerprints
from tillwise.llm.batches import Columns, compute_text_columns
from tillwise.llm.components import connected_components
from tillwise.llm.corpus import (
    join_on_doc_key,
    select_keyed_texts,
    document_sort_key,
    store,
)
from tillwise.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> Columns:
    binary_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "fingerprint": [
            _compute_simhash(text or b"", shingle_words) for text in binary_texts
        ]
    }


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_key``, ``doc_id`` and 64-bit ``fingerprint``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every window of ``shingle_words``
    words is counted, including duplicates; a shorter text forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = select_keyed_texts(documents)
    fingerprint_fn = partial(_fingerprint_batch, shingle_words)
    return texts.withColumns(
        compute_text_columns(texts, fingerprint_fn, "fingerprint long")
    ).drop("text")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` and ``is_first`` to the materialized output of ``compute_fingerprints``.

    Fingerprints are deduplicated first, so exact duplicates need no pairwise comparison.
    """
    fingerprints = fingerprints.withColumn("node", col("fingerprint"))
    nodes = store(fingerprints.select("node").distinct())
    components = connected_components(link_fingerprints(nodes, max_distance))
    with_roots = lookup_join(fingerprints, components, "node", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    groups = with_roots.groupBy("root").agg(
        F.min(document_sort_key()).alias("first"), count("*").alias("n")
    )
    canonical_docs = store(groups.filter("n > 1").drop("n"))
    canonical_key = coalesce("first", document_sort_key())
    return lookup_join(with_roots, canonical_docs, "root", "left").select(
        "doc_key",
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key["doc_key"] == col("doc_key")).alias("is_first"),
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint``, its group's smallest id, and whether it sorts first there.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and groups are the
    connected components. The search is exact: no matching pair is missed.
    """
    return group_fingerprints(
        store(compute_fingerprints(documents, shingle_words)), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy("doc_key", "is_first").count()
    duplicate_keys = store(key_counts.filter("NOT is_first OR count > 1"))
    canonical_copies = join_on_doc_key(
        documents, duplicate_keys.filter("is_first").select("doc_key"), "semi"
    )
    unique_docs = join_on_doc_key(documents, duplicate_keys.select("doc_key"), "anti")
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))
