"""17-byte line sketches that reject most dissimilar pairs, but never one within the edit limit."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SKETCH_DTYPE = np.dtype([("size", "i1"), ("counts", "<u8"), ("outline", "<u8")])

_NUM_CHAR_BUCKETS = 16
_OUTLINE_CHARS = 64
_ALL_BITS = np.uint64(2**64 - 1)

# Cyclic Johnson code: incrementing or decrementing a count flips exactly one bit.
_COUNT_CODE = np.array(
    [0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000], np.uint8
)


def sketch_lines(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute sketches from the concatenated code points of newline-terminated lines.

    ``size`` is the line length and ``counts`` is a histogram of character buckets. Both wrap around,
    which can only underestimate differences. ``outline`` holds the lowest bit of each of the first
    ``_OUTLINE_CHARS`` characters.
    """
    char_buckets = code_points.astype(np.uint8) & _NUM_CHAR_BUCKETS - 1
    bins = np.repeat(np.arange(len(lengths)) * _NUM_CHAR_BUCKETS, lengths + 1)
    bins += char_buckets
    encoded_counts = _COUNT_CODE[
        np.bincount(bins, minlength=len(lengths) * _NUM_CHAR_BUCKETS) % len(_COUNT_CODE)
    ]
    prefixes = sliding_window_view(
        np.pad(char_buckets, (0, _OUTLINE_CHARS)), _OUTLINE_CHARS
    )[starts]
    prefixes &= np.arange(_OUTLINE_CHARS) < lengths[:, None]
    sketches = np.empty(len(lengths), SKETCH_DTYPE)
    sketches["size"] = lengths
    sketches["counts"] = (encoded_counts[::2] << 4 | encoded_counts[1::2]).view("<u8")
    sketches["outline"] = np.packbits(prefixes, bitorder="little").view("<u8")
    return sketches


def _outline_edit_distance(
    shorter: np.ndarray, longer: np.ndarray, length_diff: np.ndarray
) -> np.ndarray:
    """Compute the edit distance between outlines with the bit-vector algorithm of Myers (1999).

    The distance is read from the diagonal on which the full lines end. Distances never decrease
    along a diagonal, so this is a lower bound on the edit distance between the full lines.
    """
    vert_pos = np.full(len(shorter), _ALL_BITS)
    vert_neg = np.zeros_like(shorter)
    for column in range(_OUTLINE_CHARS if len(shorter) else 0):
        matches = shorter ^ (longer >> column & 1) - 1
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = horiz_neg | ~(diag_zero | horiz_pos)
        vert_neg = diag_zero & horiz_pos
    row_mask = _ALL_BITS >> length_diff.astype(np.uint64)
    return (
        _OUTLINE_CHARS
        + np.bitwise_count(vert_pos & row_mask)
        - np.bitwise_count(vert_neg & row_mask)
    )


class SketchFilter:
    """Filters pairs of line indices to those that may be within the left line's edit limit."""

    def __init__(self, sketches: np.ndarray, limits: np.ndarray) -> None:
        self._sizes, self._counts, self._outlines = (
            sketches[name].copy() for name in SKETCH_DTYPE.names
        )
        self._limits = limits.astype(np.uint8)

    def by_counts(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the cheap count filter: an edit changes two counts, or one count and the length."""
        length_diff = np.abs(self._sizes[left] - self._sizes[right]).view(np.uint8)
        count_diff = np.bitwise_count(self._counts[left] ^ self._counts[right])
        limits = self._limits[left]
        candidate_idx = np.flatnonzero(
            (length_diff <= limits) & (count_diff + length_diff <= 2 * limits)
        )
        return left[candidate_idx], right[candidate_idx]

    def by_outlines(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the more selective outline filter to pairs that passed ``by_counts``."""
        length_diff = self._sizes[left] - self._sizes[right]
        shorter, longer = self._outlines[
            np.where(length_diff > 0, [right, left], [left, right])
        ]
        is_candidate = (
            _outline_edit_distance(shorter, longer, np.abs(length_diff))
            <= self._limits[left]
        )
        return left[is_candidate], right[is_candidate]
