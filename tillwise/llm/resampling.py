"""Selection of documents that resemble a target set, by importance resampling (Xie et al., 2023).

A generative model, a bag of hashed unigrams and bigrams, is fitted to each of the target and raw
text. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and taking the top k gives a weighted sample without replacement.

Edge cases: a null or empty text has no n-grams, so its log weight is 0. Rows with the same ID and
text count as one candidate and are selected together. Ties are broken by ascending ID, nulls last.
Without target documents, all weights are equal. Other columns are ignored, and ``resample`` passes
them through.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tillwise.llm.arrays import list_sums, hash_to_buckets
from tillwise.llm.batches import (
    Columns,
    map_batches,
    compute_text_columns,
    iter_text_chunks,
)
from tillwise.llm.corpus import join_on_doc_key, select_keyed_texts, store
from tillwise.llm.texts import TextBuffer, hash_bigrams
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_range_blocks, with_running_totals

BUCKET_BITS = 14

# Pseudocounts per bucket that smooth the target model towards the raw one, to reduce noise.
_PRIOR_PER_BUCKET = 1


def _hash_ngrams(column: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram hash buckets as two rows, and the token count per text."""
    texts = TextBuffer(column, lower=True)
    tokens = texts.tokens()
    hashes = texts.hashes(tokens)
    n_tokens = texts.count(tokens.starts)
    return (
        hash_to_buckets(np.stack([hashes, hash_bigrams(hashes, n_tokens)]), bits),
        n_tokens,
    )


def _count_partition(bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    raw_counts, target_counts = np.zeros((2, 2**bits), np.int64)
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            buckets, n_tokens = _hash_ngrams(batch["text"][chunk], bits)
            is_target = np.repeat(
                batch["is_target"][chunk].to_numpy(zero_copy_only=False), n_tokens
            )
            raw_counts += np.bincount(buckets.ravel(), minlength=2**bits)
            target_counts += np.bincount(
                buckets[:, is_target].ravel(), minlength=2**bits
            )
    yield {"bucket": np.arange(2**bits), "raw": raw_counts, "target": target_counts}


def fit_log_ratios(
    documents: DataFrame, target_ids: DataFrame, bits: int = BUCKET_BITS
) -> np.ndarray:
    """Return the log ratio of target to corpus probability for each of ``2 ** bits`` buckets.

    All n-grams for both models are counted in a single pass.
    """
    target_flags = store(
        target_ids.select("doc_id").distinct().withColumn("marked", lit(True))
    )
    texts = lookup_join(
        select_keyed_texts(documents).drop("doc_key"), target_flags, "doc_id", "left"
    )
    texts = texts.select("text", isnotnull("marked").alias("is_target"))
    partition_counts = map_batches(
        texts, partial(_count_partition, bits), "bucket int, raw long, target long"
    )
    totals = partition_counts.groupBy("bucket").sum("raw", "target").toArrow()

    raw_counts, target_counts = np.zeros((2, 2**bits))
    buckets, *sums = (column.to_numpy() for column in totals.columns)
    raw_counts[buckets], target_counts[buckets] = sums
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + _PRIOR_PER_BUCKET * len(raw_counts) * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def _compute_log_weights(log_ratios: np.ndarray, column: pa.Array) -> Columns:
    buckets, n_tokens = _hash_ngrams(column, len(log_ratios).bit_length() - 1)
    return {"log_weight": list_sums(log_ratios.take(buckets).sum(axis=0), n_tokens)}


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from a hash of the document key, so task retries are deterministic."""
    uniform = (shiftrightunsigned(xxhash64("doc_key", lit(seed)), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``gumbel_key``, its 1-based ``rank`` and ``selected`` to stored rows with ``log_weight``.

    Ranks are computed over range partitions of the key, so this scales even when k covers most of
    a large table.
    """
    perturbed = weights.withColumns(
        {"gumbel_key": col("log_weight") + _gumbel_noise(seed)}
    )
    order = [desc("gumbel_key"), asc_nulls_last("doc_id"), asc("doc_key")]
    ranked = with_running_totals(
        with_range_blocks(perturbed.withColumn("n", lit(1)), order), [], order, ["n"]
    )
    rank = col("n_running")
    return ranked.select(
        *perturbed.columns, rank.alias("rank"), (rank <= k).alias("selected")
    )


def importance_sample(
    documents: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Return each document's ``log_weight`` and ``rank``, with the top ``share`` ``selected``."""
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    texts = select_keyed_texts(documents)
    weight_columns = compute_text_columns(
        texts, partial(_compute_log_weights, log_ratios), "log_weight double"
    )
    weights = store(texts.withColumns(weight_columns).drop("text").distinct())
    return gumbel_top_k(weights, round(share * weights.count()), seed)


def resample(
    documents: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Return the input rows selected by ``importance_sample``."""
    selected = importance_sample(documents, log_ratios, share, seed).filter("selected")
    return join_on_doc_key(documents, store(selected.select("doc_key")), "semi")
