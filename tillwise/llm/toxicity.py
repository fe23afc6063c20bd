"""Toxicity scoring with multiple-instance learning: sentence scores from document-level labels.

Each sentence has a logistic probability of being toxic, and a document is toxic if any of its
sentences is (noisy-OR; Maron and Lozano-Pérez, 1998), so one slur in a long text is not averaged
away. Weights are sparse and non-negative, so polite words cannot offset it either.

Edge cases: a null text or a text with no words scores 0. Rows are scored independently, regardless
of id. Other columns pass through unchanged unless they share a name with an output column. If the
labels do not include both classes, the model is empty and every score is near 0.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.arrays import (
    list_sums,
    mix64,
    parent_indices,
    sigmoid,
    hash_to_buckets,
)
from tillwise.llm.batches import (
    Columns,
    compute_text_columns,
    build_struct_lists,
    iter_text_chunks,
)
from tillwise.llm.texts import (
    LETTER_OR_DIGIT,
    LOW_BYTE_MASKS,
    Spans,
    TextBuffer,
    byte_class,
    hash_bigrams,
)
from tillwise.llm.training import (
    SampleLimit,
    fit_on_sample,
    sample_labelled_texts,
    minimise,
)

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=12_000, text_bytes=48 * 2**20)
THRESHOLD = 0.5

_SENTENCE_END = byte_class(rb"[.!?\n]")

# Prefix lengths in bytes that approximate a word's stem, so words with unseen suffixes still match.
_STEM_BYTES = (4, 5, 6)

# Feature selection: minimum document frequency in toxic texts, and minimum lift over clean texts.
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 3

# Log odds of a sentence with no known features. A million of them still score below the threshold.
_BIAS = -14.5

# Gradients of small weights vanish at such a negative bias, so the bias is lowered in stages.
_BIAS_SCHEDULE = (0.4, 0.65, 1.0)

# In training, a toxic sentence contributes only with this probability, as in dropout. Otherwise a
# few insults would explain all labels, and those that only co-occur with them would not be learned.
_MIN_GRADIENT_FRACTION = 0.02

# Noisy-OR leak: allows for toxic labels the text does not explain, to avoid overfitting rare words.
_LEAK_PROBABILITY = 0.005

_L1_PENALTY = 0.1
_MIN_WEIGHT = 0.01
_ITERATIONS = 50
_PREFILTER_BITS = 22

_SCORE_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


class _Sentences:
    """Sentence segmentation and word-level features for a batch of texts."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        self.texts = TextBuffer(column, lower=True)
        self._words = self.texts.runs(LETTER_OR_DIGIT)
        terminators = np.flatnonzero(self.texts.mapped(_SENTENCE_END))
        boundaries = np.unique(
            np.append(0, np.searchsorted(self._words.starts, terminators))
        )
        self.spans = Spans(
            self._words.starts[boundaries[:-1]], self._words.ends[boundaries[1:] - 1]
        )
        self.per_text = self.texts.count(self.spans.starts)
        self._n_words = np.diff(boundaries)
        self.of_word = parent_indices(self._n_words)

    def features(self) -> np.ndarray:
        """Return 64-bit unigram, bigram and stem hashes, with one column per word."""
        hashes = self.texts.hashes(self._words)
        prefixes = self.texts.heads(self._words)
        stems = (prefixes & LOW_BYTE_MASKS[size] | size << 56 for size in _STEM_BYTES)
        return np.stack([hashes, hash_bigrams(hashes, self._n_words), *stems])


class _Vocabulary:
    """Sorted feature hashes, matched in full to avoid bucket collisions with harmless words."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[hash_to_buckets(hashes, _PREFILTER_BITS)] = True

    def find(self, sentences: _Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of a known feature."""
        features = sentences.features()
        type_idx, word_idx = np.nonzero(
            self._sieve[hash_to_buckets(features, _PREFILTER_BITS)]
        )
        feature_idx = (
            np.searchsorted(self.hashes, features[type_idx, word_idx], "right") - 1
        )
        is_known = self.hashes[feature_idx] == features[type_idx, word_idx]
        return sentences.of_word[word_idx[is_known]], feature_idx[is_known]


class ToxicityModel(NamedTuple):
    features: np.ndarray
    weights: np.ndarray


def _iter_sentence_chunks(column: pa.ChunkedArray) -> Iterator[_Sentences]:
    return (_Sentences(column[chunk]) for chunk in iter_text_chunks(column))


def _select_features_by_lift(
    toxic: pa.ChunkedArray, clean: pa.ChunkedArray
) -> tuple[np.ndarray, ...]:
    """Return the features overrepresented in toxic texts and their lifts. Only these get weights."""
    distinct_per_text = []
    for sentences in _iter_sentence_chunks(toxic):
        features = sentences.features()
        text_idx = parent_indices(sentences.per_text)[sentences.of_word]
        distinct_per_text.append(
            features.flat[np.unique(features + mix64(text_idx), return_index=True)[1]]
        )
    hashes, toxic_freq = np.unique(
        np.concatenate(distinct_per_text), return_counts=True
    )
    hashes = hashes[toxic_freq >= _MIN_TOXIC_TEXTS]
    toxic_freq = toxic_freq[toxic_freq >= _MIN_TOXIC_TEXTS]

    vocabulary = _Vocabulary(hashes)
    clean_freq = np.zeros(len(hashes))
    for sentences in _iter_sentence_chunks(clean):
        sentence_idx, feature_idx = vocabulary.find(sentences)
        pairs, _ = np.unique_counts(
            feature_idx << 32 | parent_indices(sentences.per_text)[sentence_idx]
        )
        clean_freq += np.bincount(pairs >> 32, minlength=len(hashes))
    lifts = toxic_freq / len(toxic) / ((clean_freq + 1) / (len(clean) + 1))
    return hashes[lifts >= _MIN_LIFT], lifts[lifts >= _MIN_LIFT]


def _noisy_or_loss(
    logits: np.ndarray, sentence_counts: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log likelihood of the labels and its gradient w.r.t. sentence logits."""
    in_toxic_text = np.repeat(is_toxic, sentence_counts)
    probs = sigmoid(logits)
    scaled_probs = _MIN_GRADIENT_FRACTION * probs[in_toxic_text]
    log_p_clean = list_sums(
        np.log1p(-scaled_probs), sentence_counts[is_toxic]
    ) + np.log1p(-_LEAK_PROBABILITY)
    p_toxic = -np.expm1(log_p_clean)
    clean_odds = np.repeat(np.exp(log_p_clean) / p_toxic, sentence_counts[is_toxic])
    gradient = probs.copy()
    gradient[in_toxic_text] = (
        -clean_odds * scaled_probs * (1 - probs[in_toxic_text]) / (1 - scaled_probs)
    )
    return (
        np.logaddexp(0, logits[~in_toxic_text]).sum() - np.log(p_toxic).sum(),
        gradient,
    )


def _fit(sample: pa.Table) -> ToxicityModel:
    column = sample["text"]
    is_toxic = sample["label"].to_numpy().astype(bool)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    features, lifts = _select_features_by_lift(
        column.filter(is_toxic), column.filter(~is_toxic)
    )
    vocabulary, chunks, n_sentences = _Vocabulary(features), [], 0
    for sentences in _iter_sentence_chunks(column):
        sentence_idx, feature_idx = vocabulary.find(sentences)
        chunks.append((sentence_idx + n_sentences, feature_idx, sentences.per_text))
        n_sentences += sentences.per_text.sum()
    sentence_idx, feature_idx, sentence_counts = map(
        np.concatenate, zip(*chunks, strict=True)
    )

    def objective(bias: float, sqrt_weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return loss and gradient. Squaring keeps weights non-negative and the L1 penalty smooth."""
        logits = bias + np.bincount(
            sentence_idx, (sqrt_weights**2)[feature_idx], n_sentences
        )
        loss, logit_grad = _noisy_or_loss(logits, sentence_counts, is_toxic)
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], len(sqrt_weights))
            + _L1_PENALTY
        )
        return (
            loss + _L1_PENALTY * sqrt_weights @ sqrt_weights,
            2 * sqrt_weights * weight_grad,
        )

    weights = np.log(lifts) / 3
    for prev_scale, bias_scale in pairwise([_BIAS_SCHEDULE[0], *_BIAS_SCHEDULE]):
        initial_params = np.sqrt(weights * bias_scale / prev_scale)
        weights = (
            minimise(
                partial(objective, bias_scale * _BIAS), initial_params, _ITERATIONS
            )
            ** 2
        )
    return ToxicityModel(
        features[weights > _MIN_WEIGHT], weights[weights > _MIN_WEIGHT]
    )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = DEFAULT_SAMPLE_LIMIT
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on a labelled sample capped by ``limit``."""
    return fit_on_sample(
        sample_labelled_texts(documents, labels, "toxic", limit.rows), limit, _fit
    )


def _score_batch(model: ToxicityModel, threshold: float, column: pa.Array) -> Columns:
    sentences = _Sentences(column)
    text_idx = parent_indices(sentences.per_text)
    sentence_idx, feature_idx = _Vocabulary(model.features).find(sentences)
    logits = _BIAS + np.bincount(
        sentence_idx, model.weights[feature_idx], len(text_idx)
    )
    scores = -np.expm1(-list_sums(np.logaddexp(0, logits), sentences.per_text))

    probs = sigmoid(logits)
    max_probs = np.zeros(len(scores))
    np.maximum.at(max_probs, text_idx, probs)
    is_flagged = (scores[text_idx] >= threshold) & (
        probs >= np.minimum(threshold, max_probs[text_idx])
    )
    start, end = (
        sentences.texts.character_offsets(offsets[is_flagged])
        for offsets in sentences.spans
    )
    counts = np.bincount(text_idx[is_flagged], minlength=len(scores))
    offending = build_struct_lists(
        counts, start=start, end=end, score=probs[is_flagged]
    )
    return {"score": scores + 0.0, "offending": offending}


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each text's ``score`` (0 to 1) and its ``offending`` sentences as code point offsets.

    A sentence is flagged if it reaches the threshold. If only the text as a whole reaches it, the
    highest-scoring sentence is flagged. No shuffle is required.
    """
    score_fn = partial(_score_batch, model, threshold)
    return documents.withColumns(
        compute_text_columns(documents, score_fn, _SCORE_SCHEMA)
    )
