"""Quality filtering with heuristic rules and a calibrated logistic regression on hashed n-grams.

Features are the relative frequencies of word unigrams and bigrams, and of character bigrams and
trigrams (over UTF-8 bytes). Case and punctuation are preserved as strong signals of low quality.

Edge cases: a null text has no words and fails the rules. Rows are scored independently, regardless
of ID. Other columns pass through unchanged, unless they share a name with a result column. Empty or
single-class labels produce a model that predicts a constant probability.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillwise.llm.arrays import list_sums, parent_indices, sigmoid, hash_to_buckets
from tillwise.llm.batches import Columns, compute_text_columns, iter_text_chunks
from tillwise.llm.repetition import COUNTS_SCHEMA, compute_text_counts
from tillwise.llm.texts import NOT_SPACE, Spans, TextBuffer, hash_bigrams, lag_values
from tillwise.llm.training import (
    SampleLimit,
    fit_on_sample,
    sample_labelled_texts,
    minimise,
)

DEFAULT_SAMPLE_BOUND = SampleLimit(rows=3000, text_bytes=12 * 2**20)

_HASH_BITS = 18
_L2_PENALTY = 1e-4
_ITERATIONS = 25

# Every nth text of each class is held out of training and used for calibration.
_CALIBRATION_STRIDE = 4

_RESULT_SCHEMA = (
    f"{COUNTS_SCHEMA}, base_failed boolean, kept boolean, probability double"
)


class Thresholds(NamedTuple):
    """Inclusive limits that a text must all satisfy to pass the filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


DEFAULT_THRESHOLDS = Thresholds()


def _iter_ngram_buckets(
    texts: TextBuffer, words: Spans
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-text n-gram counts for each n-gram type."""
    n_words = texts.count(words.starts)
    hashes = texts.hashes(words)
    yield hash_to_buckets(hashes, _HASH_BITS, family=0), n_words
    yield hash_to_buckets(hash_bigrams(hashes, n_words), _HASH_BITS, family=1), n_words

    n_bytes = np.diff(texts.offsets)
    ngrams = texts.data.astype(np.uint64)
    for ngram_size in (2, 3):
        ngrams = lag_values(ngrams, n_bytes) << 8 | texts.data
        yield hash_to_buckets(ngrams, _HASH_BITS, family=ngram_size), n_bytes


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def logits(self, texts: TextBuffer, words: Spans | None = None) -> np.ndarray:
        """Return the log odds that each text is high quality."""
        return self.bias + sum(
            list_sums(self.weights.take(buckets), counts) / np.maximum(counts, 1)
            for buckets, counts in _iter_ngram_buckets(
                texts, words or texts.runs(NOT_SPACE)
            )
        )


def _build_sparse_features(
    texts: TextBuffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as bucket indices, relative frequencies and entry counts per text."""
    flat_indices, values = [], []
    for buckets, counts in _iter_ngram_buckets(texts, texts.runs(NOT_SPACE)):
        indices, bucket_counts = np.unique(
            parent_indices(counts) << _HASH_BITS | buckets, return_counts=True
        )
        flat_indices.append(indices)
        values.append(bucket_counts / counts[indices >> _HASH_BITS])
    flat_indices = np.concatenate(flat_indices)
    values = np.concatenate(values)
    order = np.argsort(flat_indices, kind="stable")
    buckets = (flat_indices[order] % 2**_HASH_BITS).astype(np.int32)
    return (
        buckets,
        values[order].astype(np.float32),
        np.bincount(flat_indices >> _HASH_BITS),
    )


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    return np.sum(np.logaddexp(0, logits) - targets * logits), sigmoid(logits) - targets


def _fit_logistic_regression(
    column: pa.ChunkedArray, labels: np.ndarray
) -> QualityModel:
    blocks = [
        (*_build_sparse_features(TextBuffer(column[chunk])), labels[chunk])
        for chunk in iter_text_chunks(column)
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        loss = _L2_PENALTY / 2 * weights @ weights
        gradient = np.append(_L2_PENALTY * weights, 0)
        for buckets, values, counts, targets in blocks:
            logits = bias + list_sums(weights.take(buckets) * values, counts)
            block_loss, errors = _log_loss(logits, targets)
            loss += block_loss
            gradient[:-1] += np.bincount(
                buckets, np.repeat(errors, counts) * values, len(weights)
            )
            gradient[-1] += errors.sum()
        return loss, gradient

    fitted_params = minimise(objective, np.zeros(2**_HASH_BITS + 1), _ITERATIONS)
    return QualityModel(fitted_params[:-1], fitted_params[-1])


def _calibrate(
    model: QualityModel, column: pa.ChunkedArray, labels: np.ndarray
) -> QualityModel:
    """Apply Platt scaling on held-out texts, with labels smoothed according to class size."""
    logits = np.concatenate(
        [model.logits(TextBuffer(column[chunk])) for chunk in iter_text_chunks(column)]
    )
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(params[0] * logits + params[1], targets)
        return loss, np.array([errors @ logits, errors.sum()])

    slope, intercept = minimise(objective, np.array([1.0, 0.0]), 100)
    return QualityModel(slope * model.weights, slope * model.bias + intercept)


def _fit(sample: pa.Table) -> QualityModel:
    column = sample["text"]
    labels = sample["label"].to_numpy().astype(bool)
    indices_by_class = [np.flatnonzero(labels), np.flatnonzero(~labels)]
    if not all(map(len, indices_by_class)):
        return QualityModel(
            np.zeros(2**_HASH_BITS), np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        )
    if min(map(len, indices_by_class)) < _CALIBRATION_STRIDE:
        return _fit_logistic_regression(column, labels)
    is_held_out = np.zeros(len(labels), bool)
    for indices in indices_by_class:
        is_held_out[indices[::_CALIBRATION_STRIDE]] = True
    model = _fit_logistic_regression(column.filter(~is_held_out), labels[~is_held_out])
    return _calibrate(model, column.filter(is_held_out), labels[is_held_out])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_BOUND,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` (1 is high quality) on a size-limited sample."""
    return fit_on_sample(
        sample_labelled_texts(documents, labels, "quality", sample_limit.rows),
        sample_limit,
        _fit,
    )


def _score_texts(
    model: QualityModel, thresholds: Thresholds, column: pa.Array
) -> Columns:
    texts = TextBuffer(column)
    words = texts.runs(NOT_SPACE)
    counts = compute_text_counts(texts, words)
    probability = sigmoid(model.logits(texts, words))
    too_short = counts["n_words"] < thresholds.min_words
    too_repetitive = (
        100 * counts["n_repeat_words"]
        > thresholds.max_repeat_percent * counts["n_words"]
    )
    fails_rules = too_short | too_repetitive
    passes_filter = ~fails_rules & (probability >= thresholds.min_probability)
    return {
        **counts,
        "base_failed": fails_rules,
        "kept": passes_filter,
        "probability": probability,
    }


def _build_quality_columns(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds
) -> dict[str, Column]:
    return compute_text_columns(
        documents, partial(_score_texts, model, thresholds), _RESULT_SCHEMA
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add the ``COUNTS_SCHEMA`` columns, quality ``probability``, ``base_failed`` and ``kept``."""
    return documents.withColumns(_build_quality_columns(documents, model, thresholds))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, without a shuffle."""
    return documents.filter(
        _build_quality_columns(documents, model, thresholds)["kept"]
    )
