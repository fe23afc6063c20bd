"""Credential detection using regexes, plus a conditional random field (CRF) for what they miss.

The CRF assigns BIO (begin, inside, outside) labels to the tokens of each line. Its features are
the token's shape, the neighbouring words and shapes, and the inferred file type.

Edge cases: null or empty text has no findings. Rows are scanned independently, regardless of id.
Other columns pass through unchanged, unless one is named ``findings``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.arrays import mix64, parent_indices, hash_to_buckets
from tillwise.llm.batches import Columns, compute_text_columns
from tillwise.llm.crf import LinearChainCRF, fit_crf
from tillwise.llm.secret_patterns import Finding, find_pattern_matches
from tillwise.llm.texts import NOT_SPACE, Spans, TextBuffer, byte_class, lag_values
from tillwise.llm.training import SampleLimit, fit_on_sample

DEFAULT_SAMPLE_BOUND = SampleLimit(rows=3000, text_bytes=2 * 2**20)

# Kind assigned to findings detected only by the CRF.
TAGGED_KIND = "tagged"

OUTSIDE, BEGIN, INSIDE = LABELS = range(3)

# A shape encodes which of these character classes a span contains, plus its binned length.
_SHAPE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[g-zG-Z]",
    rb"[\x80-\xFF]",
    rb"[@:?]",
    rb"[-_+/=]",
    rb"[!-*,.;<>\[-^`{-~]",
)
_CLASS_BITS = sum(
    byte_class(pattern) << bit for bit, pattern in enumerate(_SHAPE_CLASSES)
)
_LENGTH_BINS = np.searchsorted([1, 3, 5, 7, 11, 15, 19, 23, 31, 47], np.arange(49))

_ASSIGNMENT_CHARS = byte_class(rb"[=:]")

_HASH_BITS = 18
_L2_PENALTY = 0.3
_ITERATIONS = 50

_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: long, end: long, secret_start: long>>"
)


def _compute_token_shapes(class_bits: np.ndarray, spans: Spans) -> np.ndarray:
    class_masks = np.bitwise_or.reduceat(class_bits, spans.starts)
    return (_LENGTH_BINS.take(spans.lengths, mode="clip") << 8 | class_masks).astype(
        np.uint64
    )


def _infer_file_types(texts: TextBuffer, line_ends: np.ndarray) -> np.ndarray:
    """Encode two config-file indicators per text: short lines and frequent assignments."""
    n_lines = texts.count(line_ends)
    has_short_lines = np.diff(texts.offsets) < 50 * n_lines
    has_many_assignments = (
        2 * texts.count(np.flatnonzero(texts.mapped(_ASSIGNMENT_CHARS))) > n_lines
    )
    return (2 * has_short_lines + has_many_assignments).astype(np.uint64)


class _TokenSequences:
    """Tokens and CRF features for a batch of texts. Each line is one sequence."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        self.texts = TextBuffer(column, lower=True)
        self.tokens = self.texts.tokens()
        line_ends = np.flatnonzero(self.texts.data == ord("\n"))
        self.lengths = np.diff(
            np.searchsorted(self.tokens.starts, line_ends), prepend=0
        )

        class_bits = TextBuffer(column).mapped(_CLASS_BITS.astype(np.uint8))
        is_adjacent = self.tokens.starts == np.roll(self.tokens.ends, 1)
        word = self.texts.hashes(self.tokens)
        shape = _compute_token_shapes(class_bits, self.tokens) << 1 | is_adjacent
        run_shape = _compute_token_shapes(class_bits, self.texts.runs(NOT_SPACE))[
            np.cumsum(~is_adjacent) - 1
        ]
        text_indices = parent_indices(self.texts.count(self.tokens.starts))
        lagged_words = [word]
        for _ in range(4):
            lagged_words.append(self._before(lagged_words[-1]))
        templates = (
            *lagged_words,
            self._after(word + is_adjacent),
            mix64(lagged_words[2]) + lagged_words[1],
            self.texts.heads(self.tokens, 3),
            shape,
            self._before(shape) << 1 | is_adjacent,
            self._after(shape),
            run_shape << 1 | is_adjacent,
            shape << 2 | _infer_file_types(self.texts, line_ends)[text_indices],
        )
        self.features = np.stack(
            [hash_to_buckets(t, _HASH_BITS, i) for i, t in enumerate(templates)]
        )

    def _before(self, values: np.ndarray) -> np.ndarray:
        return lag_values(values, self.lengths)

    def _after(self, values: np.ndarray) -> np.ndarray:
        return lag_values(values[::-1], self.lengths[::-1])[::-1]

    def labels_of(self, secret_spans: list[list[dict] | None]) -> np.ndarray:
        """Convert each text's secret spans to BIO labels, tagging tokens that start within a span."""
        starts = self.tokens.starts
        positions = self.texts.owners(starts) << 32 | self.texts.character_offsets(
            starts
        )
        labels = np.full(len(starts), OUTSIDE)
        for row, spans in enumerate(secret_spans):
            for span in spans or ():
                bounds = [row << 32 | span["start"], row << 32 | span["end"]]
                first, stop = np.searchsorted(positions, bounds)
                labels[first:stop] = np.maximum(labels[first:stop], BEGIN)
                labels[first + 1 : stop] = INSIDE
        return labels

    def spans_of(self, labels: np.ndarray) -> Spans:
        """Convert BIO labels to spans. An ``INSIDE`` with no tagged predecessor also starts a span."""
        is_tagged = labels != OUTSIDE
        is_continuation = (labels == INSIDE) & self._before(is_tagged)
        is_last = is_tagged & ~self._after(is_continuation)
        return Spans(
            self.tokens.starts[is_tagged & ~is_continuation], self.tokens.ends[is_last]
        )


def _fit(examples: pa.Table) -> LinearChainCRF:
    sequences = _TokenSequences(examples["text"])
    labels = sequences.labels_of(examples["secrets"].to_pylist())
    shape = (2**_HASH_BITS, len(LABELS))
    return fit_crf(
        sequences.features, sequences.lengths, labels, shape, _L2_PENALTY, _ITERATIONS
    )


def train_secret_tagger(
    examples: DataFrame, sample_limit: SampleLimit = DEFAULT_SAMPLE_BOUND
) -> LinearChainCRF:
    """Train the CRF on a bounded sample of ``text`` rows and their ``secrets`` (start, end) spans."""
    return fit_on_sample(examples.select("text", "secrets"), sample_limit, _fit)


def _scan_batch(tagger: LinearChainCRF, column: pa.Array) -> Columns:
    findings = find_pattern_matches(column)
    sequences = _TokenSequences(column)
    spans = sequences.spans_of(tagger.decode(sequences.features, sequences.lengths))
    starts, ends = (
        sequences.texts.character_offsets(positions).tolist() for positions in spans
    )
    regex_spans = {
        (row, f.secret_start, f.end)
        for row, matches in enumerate(findings)
        for f in matches
    }
    for row, start, end in zip(
        sequences.texts.owners(spans.starts), starts, ends, strict=True
    ):
        if (row, start, end) not in regex_spans:
            findings[row].append(Finding(TAGGED_KIND, start, end, start))
    return {
        "findings": [sorted(matches, key=lambda f: f.start) for matches in findings]
    }


def find_secrets(documents: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Add a ``findings`` column holding an array of ``Finding`` structs. Requires no shuffle.

    It contains all regex matches plus any additional secrets the tagger detects, sorted by start
    offset, then by pattern order, with tagger findings last.
    """
    return documents.withColumns(
        compute_text_columns(documents, partial(_scan_batch, tagger), _FINDINGS_SCHEMA)
    )
