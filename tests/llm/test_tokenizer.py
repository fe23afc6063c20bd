"""Tests that token IDs match the ``tokenizers`` library on both the fast and fallback paths."""

import sys
import unicodedata
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    library_ids,
    make_edge_case_rows,
    read_sample_column,
    get_tokenizer_path,
)
from tillwise.llm.tokenizer import Tokenizer

EDGE_CASE_STRINGS = [
    *" \n\t\r\x01\x02\x1c\x85\xa0\u2003\u3000aZ9é日🙂.<",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    return [tuple(np.frombuffer(ids, "<u4").tolist()) for ids in encoded]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_matches_library_on_whitespace_and_special_tokens(tokenizer, texts):
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_matches_library_on_assigned_unicode_characters(tokenizer):
    assigned_chars = (
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c)[0] != "C"
    )
    texts = ["".join(f" a{char}'s" for char in assigned_chars)]
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_matches_library_on_sample_and_edge_case_texts(tokenizer, small_folder):
    texts = [
        *read_sample_column(small_folder, "documents", "text").values(),
        *dict(make_edge_case_rows()).values(),
    ]
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_matches_library_on_very_long_words_and_whitespace_runs(tokenizer):
    texts = ["ab" * 600_000, "one" + " " * 1_100_000 + "two " + "9" * 5000, "x"]
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_matches_library_on_all_short_whitespace_runs(tokenizer):
    symbols = [*" \n\t\x01\x02\x1c\xa0a«", "<|endoftext|>"]
    texts = ["".join(run) for run in product(symbols, repeat=4)]
    assert encode_texts(tokenizer, texts) == list(map(library_ids, texts))


def test_invalid_utf8_is_encoded_as_replacement_character(tokenizer):
    # The malformed inputs are synthetic.
    raw_texts = [b"cut off \xc3", b"\xa9 and \xff\xfe more", b"sound words"]
    texts = pa.array(raw_texts).view(pa.string())
    actual = [
        tuple(np.frombuffer(ids, "<u4")) for ids in tokenizer.encode(texts).to_pylist()
    ]
    assert actual == [
        library_ids(raw_text.decode(errors="replace")) for raw_text in raw_texts
    ]


def test_unsupported_tokenizer_falls_back_to_library():
    name = "word_bpe_49k.json"
    texts = ["Hello,  World", None, ""]
    tokenizer = Tokenizer(get_tokenizer_path(name))
    assert encode_texts(tokenizer, texts) == [library_ids(text, name) for text in texts]
