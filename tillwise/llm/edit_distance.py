"""Vectorized bounded edit distance checks for pairs of lines."""

from collections.abc import Sequence

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets, parent_indices

# The cost per pair is quadratic in its edit limit.
MAX_SUPPORTED_EDITS = 31

_DIAGONAL_BATCH_SIZE = 2**15
_CHARACTER_BATCH_SIZE = 2**20

# Most matching runs are coincidental and short, so characters are compared in increasing strides.
_FIRST_STRIDE = 32
_STRIDE_GROWTH = 4
_LONGEST_STRIDE = 2**13

# Characters are bucketed by the low bits of their code point, which distinguish the Latin letters.
_NUM_CHAR_BUCKETS = 32


def _compact_codes(codes: np.ndarray) -> np.ndarray:
    """Map code points to dense ids, using the smallest dtype that fits."""
    is_present = np.zeros(codes.max(initial=0) + 1, bool)
    is_present[codes] = True
    dense_ids = np.cumsum(is_present)
    return dense_ids.astype(np.min_scalar_type(dense_ids[-1]))[codes]


def _character_counts(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a bucketed character histogram per line. Overflow can only understate differences."""
    bin_indices = parent_indices(lengths + 1)
    bin_indices *= _NUM_CHAR_BUCKETS
    bin_indices += codes & _NUM_CHAR_BUCKETS - 1
    counts = np.bincount(bin_indices, minlength=len(lengths) * _NUM_CHAR_BUCKETS)
    return counts.astype(np.int8).reshape(-1, _NUM_CHAR_BUCKETS)


class EditDistanceMatcher:
    """Checks whether pairs of lines are within a Levenshtein distance limit, in code points.

    ``limit`` is a scalar or one value per line. Each pair uses the lower of its two limits.
    """

    def __init__(self, lines: Sequence[str], limit: int | np.ndarray) -> None:
        self._limits = np.broadcast_to(limit, len(lines)).astype(np.int64)
        self._lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._starts = lengths_to_offsets(self._lengths + 1)[:-1]
        codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le"), "<u4")
        self._counts = _character_counts(codes, self._lengths)
        self._text = np.pad(_compact_codes(codes), (0, _LONGEST_STRIDE))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the line index pairs that are within their edit limit."""
        is_match = np.zeros(len(left), bool)
        limits = np.minimum(self._limits[left], self._limits[right])
        swap = self._lengths[left] < self._lengths[right]
        longer = np.where(swap, right, left)
        shorter = np.where(swap, left, right)
        length_diffs = self._lengths[longer] - self._lengths[shorter]
        candidates = self._possible(left, right, limits, length_diffs)
        group_keys = (
            limits[candidates] * (MAX_SUPPORTED_EDITS + 1) + length_diffs[candidates]
        )
        for group_key in np.flatnonzero(np.bincount(group_keys)).tolist():
            limit, length_diff = divmod(group_key, MAX_SUPPORTED_EDITS + 1)
            group = candidates[group_keys == group_key]
            batch_size = _DIAGONAL_BATCH_SIZE // (limit + 1)
            for pairs in np.split(group, range(batch_size, len(group), batch_size)):
                is_match[pairs] = self._within(
                    longer[pairs], shorter[pairs], limit, length_diff
                )
        return is_match

    def _possible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        length_diffs: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of pairs that pass the length and character count filters.

        An edit changes at most two counts, or one count and the length.
        """
        count_diffs = self._counts.take(left, axis=0) - self._counts.take(right, axis=0)
        l1_distances = np.einsum(
            "ij->i", np.abs(count_diffs).view(np.uint8), dtype=np.uint16
        )
        return np.flatnonzero(
            (length_diffs <= limits) & (l1_distances + length_diffs <= 2 * limits)
        )

    def _stretches(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Gather ``width`` characters per start. Viewing a window as one item speeds up copying."""
        text, itemsize = self._text, self._text.itemsize
        windows = np.ndarray(
            len(text) - width + 1, f"V{width * itemsize}", text, strides=itemsize
        )
        return windows[starts].view(text.dtype).reshape(-1, width)

    def _common(
        self, left_pos: np.ndarray, right_pos: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of positions, capped at ``max_lengths``."""
        prefix_lengths = np.zeros(len(left_pos), np.int64)
        active, stride = np.flatnonzero(max_lengths), _FIRST_STRIDE
        while len(active):
            stride = min(stride, _LONGEST_STRIDE, _CHARACTER_BATCH_SIZE // len(active))
            offsets = prefix_lengths[active]
            left, right = (
                self._stretches(pos[active] + offsets, stride)
                for pos in (left_pos, right_pos)
            )
            mismatches = left != right
            mismatches[:, -1] = True
            n_matched = mismatches.argmax(axis=1)
            prefix_lengths[active] = offsets = offsets + n_matched
            active = active[(n_matched == stride - 1) & (offsets < max_lengths[active])]
            stride *= _STRIDE_GROWTH
        return np.minimum(prefix_lengths, max_lengths)

    def _within(
        self, longer: np.ndarray, shorter: np.ndarray, limit: int, length_diff: int
    ) -> np.ndarray:
        """Run Ukkonen's (1985) threshold test on pairs with the same limit and length difference.

        On diagonal d of the distance matrix, the longer line is d characters ahead. ``furthest``
        holds the furthest position in the shorter line reachable on each diagonal with the edits
        so far, so matching text is skipped in strides. Diagonals that cannot reach the final cell
        with the remaining edits are pruned.
        """
        start = self._starts[shorter]
        long_offset = self._starts[longer] - self._starts[shorter]
        end = start + self._lengths[shorter]
        main_diag = (limit - length_diff) // 2 + 1
        furthest = np.tile(start - 1, (limit + 3, 1))
        for edits in range(limit + 1):
            low, high = max(-edits, length_diff - limit + edits), min(
                edits, length_diff + limit - edits
            )
            diagonals = np.arange(low, high + 1)[:, None]
            below, current, above = (
                furthest[main_diag + low + d : main_diag + high + 1 + d]
                for d in (-1, 0, 1)
            )
            short_pos = np.maximum(current, above)
            short_pos += 1
            np.maximum(short_pos, below, out=short_pos)
            max_pos = end - np.maximum(diagonals - length_diff, 0)
            np.minimum(short_pos, max_pos, out=current)
            short_pos = current.ravel()
            long_pos = (current + long_offset + diagonals).ravel()
            active = np.flatnonzero(
                self._text.take(short_pos) == self._text.take(long_pos)
            )
            pos = short_pos[active]
            short_pos[active] = pos + self._common(
                pos, long_pos[active], max_pos.ravel()[active] - pos
            )
        return furthest[main_diag + length_diff] == end
