"""Vectorized text operations on a batch of texts stored in a single UTF-8 buffer."""

import re
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import mix64

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match a regex character class."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
NOT_LINE_END = byte_class(rb"[^\n]")

# Digits, ASCII letters and all non-ASCII characters.
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Spans(NamedTuple):
    """Byte ranges of a buffer in ascending order. Ends are exclusive."""

    starts: np.ndarray
    ends: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's concatenated bytes and offsets, treating nulls as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TextBuffer:
    """Concatenated texts, each terminated by a newline so that no word spans two texts.

    Nulls are treated as empty. ``lower`` lowercases A-Z only, which preserves byte offsets.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False) -> None:
        data, offsets = flatten_bytes(column)
        self.data = np.insert(data, offsets[1:], ord("\n"))
        self.offsets = offsets + np.arange(len(offsets))
        if lower:
            self.data = np.frombuffer(self.data.tobytes().lower(), np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mapped(self, table: np.ndarray) -> np.ndarray:
        """Translate every byte through a lookup table of 256 single-byte values."""
        return np.frombuffer(
            self.data.tobytes().translate(table.tobytes()), table.dtype
        )

    def runs(self, char_class: np.ndarray) -> Spans:
        """Find the maximal runs of bytes in a character class, which must exclude newline."""
        boundaries = np.flatnonzero(np.diff(self.mapped(char_class), prepend=False))
        return Spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def tokens(self) -> Spans:
        """Tokenize into alphanumeric runs, with every other non-whitespace character as its own token."""
        is_alnum = self.mapped(LETTER_OR_DIGIT)
        is_non_space = self.mapped(NOT_SPACE)
        is_continuation = is_alnum & np.roll(is_alnum, 1)
        ends = np.flatnonzero(is_non_space & ~np.roll(is_continuation, -1)) + 1
        return Spans(np.flatnonzero(is_non_space & ~is_continuation), ends)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall in each text. Positions must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def character_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within their own text."""
        text_starts = self.offsets[self.owners(positions)]
        n_before_text, n_before_position = np.searchsorted(
            self.continuation_bytes, [text_starts, positions]
        )
        return positions - text_starts - (n_before_position - n_before_text)

    def cut(self, spans: Spans) -> pa.Array:
        """Extract the bytes of each span. Spans must not overlap."""
        boundaries = np.append(np.column_stack(spans).ravel(), len(self.data))
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def heads(self, spans: Spans, max_bytes: int = 8) -> np.ndarray:
        """Pack the first ``max_bytes`` bytes (at most eight) of each span into a uint64."""
        return (
            self.windows[spans.starts]
            & LOW_BYTE_MASKS[np.minimum(spans.lengths, max_bytes)]
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Hash each span's length and its first and last eight bytes, for use as model features."""
        suffixes = self.heads(
            Spans(np.maximum(spans.starts, spans.ends - 8), spans.ends)
        )
        return (
            mix64(self.heads(spans) + (spans.lengths.astype(np.uint64) << 56))
            + suffixes
        )

    @cached_property
    def continuation_bytes(self) -> np.ndarray:
        """The positions of the UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    @cached_property
    def windows(self) -> np.ndarray:
        """A sliding window view with the eight bytes starting at each position as a uint64."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


def lag_values(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the previous value within each sequence, or zero for its first element."""
    lagged = np.roll(values, 1)
    lagged[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
    return lagged


def hash_bigrams(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word together with the previous word.

    All bigrams of a repeated word share one hash, so a model learns repetition as a single feature.
    """
    prev_hashes = lag_values(hashes, lengths)
    return (mix64(prev_hashes + 1) + hashes) * (prev_hashes != hashes)
