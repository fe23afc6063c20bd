"""A fixed-size, direct-mapped cache of token ids for recently seen words.

Each word hashes to one slot and evicts the previous entry. Lookups compare the full word, so the
cache only affects how often a word is encoded, never its ids.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.arrays import mix64, hash_to_buckets
from tillwise.llm.texts import flatten_bytes

# Entry layout (64 bytes): the word with its length in the last byte, the id count, and the ids.
_KEY_BYTES = 24
_COUNT_INDEX = _KEY_BYTES // 4
_MAX_IDS_PER_WORD = 9
_ENTRY_WIDTH = _COUNT_INDEX + 1 + _MAX_IDS_PER_WORD

# Row n is a mask that keeps the first n bytes of a key.
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255

SLOT_BITS = 18


class WordIds(NamedTuple):
    """A flat array of token ``ids``, with each word's start offset and token count."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _pack_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into three 64-bit integers, and flag the words that fit without truncation."""
    data, offsets = flatten_bytes(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES


class WordCache:
    """Token id cache that calls ``encode`` only for cache misses. Long words are never cached."""

    def __init__(
        self, encode: Callable[[pa.Array], WordIds], slot_bits: int = SLOT_BITS
    ) -> None:
        self._encode, self._slot_bits = encode, slot_bits
        self._table = np.zeros((2**slot_bits, _ENTRY_WIDTH), np.uint32)

    def __call__(self, words: pa.Array) -> WordIds:
        keys, fits_in_key = _pack_keys(words)
        slots = hash_to_buckets(
            mix64(mix64(keys[:, 0]) + keys[:, 1]) + mix64(keys[:, 2]), self._slot_bits
        )
        entries = self._table.take(slots, axis=0)
        key_diffs = entries.view(np.uint64)[:, :3] ^ keys
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])

        encoded = self._encode(words.take(misses))
        ids = np.concatenate([entries.ravel(), encoded.ids])
        starts = np.arange(len(words)) * _ENTRY_WIDTH + _COUNT_INDEX + 1
        counts = entries[:, _COUNT_INDEX].astype(np.int64)
        starts[misses], counts[misses] = entries.size + encoded.starts, encoded.counts

        inserts = misses[fits_in_key[misses] & (encoded.counts <= _MAX_IDS_PER_WORD)]
        inserts = inserts[np.unique(slots[inserts], return_index=True)[1]]
        new_ids = ids.take(
            starts[inserts, None] + np.arange(_MAX_IDS_PER_WORD), mode="clip"
        )
        self._table[slots[inserts]] = np.column_stack(
            [keys[inserts].view(np.uint32), counts[inserts], new_ids]
        )
        return WordIds(ids, starts, counts)
