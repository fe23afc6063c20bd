"""Tests that the word cache avoids re-encoding and never changes a word's token IDs."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.word_cache import WordCache, WordIds

# Words that differ only in their suffix, with lengths above and below the maximum cacheable length.
WORDS = st.builds(
    lambda prefix_length, suffix: b"a" * prefix_length + suffix,
    st.sampled_from([0, 1, 7, 15, 21, 22, 23, 24, 40]),
    st.sampled_from([b"", b"\0", b"\0\0", b"\x17", b"\x18", b"b", b"\xff"]),
)


def plain_ids(word):
    """Return 0 to 12 fake token IDs derived from all bytes of the word."""
    return [
        sum(word) * 100 + len(word) + i for i in range((sum(word) + len(word)) % 13)
    ]


def make_recording_cache(slot_bits):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        id_lists = [plain_ids(word) for word in words.to_pylist()]
        counts = np.array([len(ids) for ids in id_lists], np.int64)
        return WordIds(
            np.array(sum(id_lists, []), np.uint32),
            lengths_to_offsets(counts)[:-1],
            counts,
        )

    return WordCache(encode, slot_bits), cache_misses


def lookup_token_ids(cache, words):
    ids, starts, counts = cache(pa.array(words, pa.binary()))
    return [
        ids[start : start + n].tolist() for start, n in zip(starts, counts, strict=True)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(WORDS, max_size=20), max_size=6), st.integers(1, 6))
def test_slot_collisions_do_not_change_token_ids(batches, slot_bits):
    cache, _ = make_recording_cache(slot_bits)
    for words in batches * 2:
        assert lookup_token_ids(cache, words) == list(map(plain_ids, words))


def test_only_new_and_oversized_words_miss_the_cache():
    cache, cache_misses = make_recording_cache(slot_bits=12)
    lookup_token_ids(cache, [b"a", b"a" * 40])
    lookup_token_ids(cache, [b"a", b"b", b"a" * 40])
    assert cache_misses == [b"a", b"a" * 40, b"b", b"a" * 40]
