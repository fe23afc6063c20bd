"""Exact counts of words, symbols and repetition within each text."""

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import list_sums, parent_indices
from tillwise.llm.texts import NOT_LINE_END, NOT_SPACE, Spans, TextBuffer, byte_class

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = byte_class(rb"[#*$%&|<>]")
_WINDOW_WORDS = 3


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as consecutive zero-based IDs, with equal values sharing an ID."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(texts: TextBuffer, words: Spans) -> np.ndarray:
    lines = texts.runs(NOT_LINE_END)
    start_word_idx, end_word_idx = np.searchsorted(words.starts, lines)
    lines = Spans(*(offsets[start_word_idx < end_word_idx] for offsets in lines))
    distinct_keys = np.unique(
        texts.owners(lines.starts) << 32 | _dictionary_encode(texts.cut(lines))
    )
    return texts.count(lines.starts) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(
    texts: TextBuffer, words: Spans, n_words: np.ndarray
) -> np.ndarray:
    text_idx = parent_indices(n_words)
    term_ids = _dictionary_encode(texts.cut(words))
    ngram_starts = np.flatnonzero(
        text_idx[: 1 - _WINDOW_WORDS] == text_idx[_WINDOW_WORDS - 1 :]
    )
    ngram_ids = text_idx[ngram_starts]
    for offset in range(_WINDOW_WORDS):
        ngram_ids = _dictionary_encode(
            ngram_ids << 32 | term_ids[ngram_starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_starts = ngram_starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_ngram = np.zeros(len(term_ids), bool)
    in_repeated_ngram[ngram_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return list_sums(in_repeated_ngram, n_words, np.int64)


def compute_text_counts(
    texts: TextBuffer, words: Spans | None = None
) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS_SCHEMA`` columns for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    words = words or texts.runs(NOT_SPACE)
    n_words = texts.count(words.starts)
    word_bytes = list_sums(words.lengths, n_words, np.int64)
    return {
        "n_words": n_words,
        "word_chars": word_bytes - texts.count(texts.continuation_bytes),
        "n_symbols": texts.count(np.flatnonzero(texts.mapped(_SYMBOL))),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words, n_words),
    }
