"""Encode text to token ids using a tokenizer in the ``tokenizers`` library's JSON format.

Any such tokenizer is supported. Plain byte-level BPE takes a much faster path with identical output:
each distinct word in a batch is looked up once, and encoded with ``tiktoken`` on a cache miss.
"""

import json
import os
import re
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame

from tillwise.llm.arrays import lengths_to_offsets, concat_ranges
from tillwise.llm.batches import Columns, compute_text_columns
from tillwise.llm.texts import to_binary_array, byte_class, flatten_bytes
from tillwise.llm.word_cache import WordCache, WordIds

DEFAULT_FILE = "byte_bpe_50k.json"
END_ID = 0

# Byte-level BPE pre-tokenization regex. The standard one also splits off the last whitespace before
# a non-whitespace character. That lookahead slows down the whole regex, so it is applied separately.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_SPACE = r"[^\S\x1c-\x1f]"
_VISIBLE = r"[\S\x1c-\x1f]"

# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_MAY_BEGIN_SPACE = byte_class(rb"[\x09-\x0D\x20\xC2\xE1-\xE3]")

# Cannot occur inside a word, because its space would start a new word.
_WORD_SEPARATOR = "\x01 \x02"

# In bytes. On longer words, ``tiktoken`` may take quadratic time or overflow the stack.
_MAX_FAST_WORD_LENGTH = 4096


def _is_plain_byte_level(spec: dict) -> bool:
    """Check that the spec uses only standard byte-level pre-tokenization and BPE merges in id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t[flag]
            for t in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(t["content"].split() != [t["content"]] for t in spec["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)


def _bytes_by_symbol() -> dict[int, int]:
    """Map vocabulary symbols from U+0100 upward back to bytes. Visible bytes represent themselves."""
    escaped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, start=0x100))


def _is_space_or_line_end(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _decode_utf8(words: pa.Array) -> pa.Array:
    """Decode words as UTF-8, substituting the replacement character for invalid bytes."""
    try:
        return words.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([word.decode(errors="replace") for word in words.to_pylist()])


class _LibraryEncoder:
    def __init__(self, definition: str) -> None:
        self._definition = definition

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and their offsets."""
        ids = [self._library_ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _ByteLevelEncoder(_LibraryEncoder):
    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        spec = json.loads(definition)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte_decoder = _bytes_by_symbol()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._separator = max(*ranks.values(), *added_tokens.values()) + 1
        special_tokens = {**added_tokens, _WORD_SEPARATOR: self._separator}
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        special_pattern = "|".join(map(re.escape, special_tokens))
        self._space_before_last = re.compile(
            f"{_SPACE}(?={_SPACE}(?!{special_pattern}){_VISIBLE})"
        )
        self._token_bytes = np.zeros(self._separator, np.int32)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._token_bytes[list(added_tokens.values())] = [
            len(token.encode()) for token in added_tokens
        ]
        self._begins_word = ~_MAY_BEGIN_SPACE
        self._begins_word[[token.encode()[0] for token in added_tokens]] = False
        self._cached_ids = WordCache(self._word_ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, returning the concatenated token ids and their offsets.

        Like the pre-tokenizer, this splits before each space or newline followed by non-whitespace.
        """
        data, text_offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(_is_space_or_line_end(data[:-1]))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[
            spaces[self._begins_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded_words = self._cached_ids(words.dictionary)
        indices = words.indices.to_numpy()
        lengths = encoded_words.counts.take(indices)
        ids = encoded_words.ids.take(
            concat_ranges(encoded_words.starts.take(indices), lengths)
        )
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _word_ids(self, words: pa.Array) -> WordIds:
        """Encode the words as one string, then recover word boundaries from token byte lengths.

        Most words already start at a pre-tokenizer boundary. Only the rest need a leading separator.
        """
        data, offsets = flatten_bytes(_decode_utf8(words))
        starts, lengths = offsets[:-1], np.diff(offsets)
        second_bytes = data.take(starts + 1, mode="clip")
        is_boundary = (
            _is_space_or_line_end(data[starts])
            & (lengths > 1)
            & self._begins_word[second_bytes]
        )
        needs_separator = ~is_boundary | (second_bytes == ord(_WORD_SEPARATOR[-1]))

        content, id_chunks, first = data.tobytes(), [], 0
        for stop in [*np.flatnonzero(lengths > _MAX_FAST_WORD_LENGTH), len(words)]:
            separator_offsets = starts[first:stop][needs_separator[first:stop]]
            bounds = pairwise([offsets[first], *separator_offsets, offsets[stop]])
            id_chunks.append(
                self._fast_ids([content[start:end].decode() for start, end in bounds])
            )
            if stop < len(words):
                id_chunks.append(
                    self._library_ids(
                        content[offsets[stop] : offsets[stop + 1]].decode()
                    )
                )
            first = stop + 1
        ids = np.concatenate(id_chunks)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(ids)), offsets
        )
        return WordIds(ids, bounds[:-1], np.diff(bounds))

    def _fast_ids(self, texts: list[str]) -> np.ndarray:
        """Return concatenated token ids from ``tiktoken``. Texts must not contain very long words."""
        joined = _WORD_SEPARATOR.join(texts)
        joined = self._space_before_last.sub(rf"\g<0>{_WORD_SEPARATOR}", joined)
        ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        return ids[ids != self._separator]


@lru_cache(maxsize=1)
def _create_encoder(definition: str) -> _LibraryEncoder:
    use_fast_path = _is_plain_byte_level(json.loads(definition))
    return (
        _ByteLevelEncoder(definition) if use_fast_path else _LibraryEncoder(definition)
    )


class Tokenizer:
    """Encodes texts to token ids and appends ``end_id`` to each. Nulls are treated as empty.

    The tokenizer file is read on the driver and serialized with the tasks. It defaults to
    ``byte_bpe_50k.json`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, path: str | os.PathLike | None = None, end_id: int = END_ID
    ) -> None:
        path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._definition = path.read_text(encoding="utf-8")
        self.end_id = end_id

    def narrowest_type(self) -> str:
        """Return the smallest NumPy dtype (16 or 32 bits) that can hold every token id."""
        ids = tokenizers.Tokenizer.from_str(self._definition).get_vocab().values()
        return "<u2" if max(*ids, self.end_id) < 2**16 else "<u4"

    def encode(self, texts: pa.Array, id_type: str = "<u4") -> pa.Array:
        """Encode each text as a binary value holding its token ids, packed as ``id_type``."""
        ids, offsets = _create_encoder(self._definition)(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            id_type, copy=False
        )
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    def ids(self, df: DataFrame, id_type: str = "<u4") -> Column:
        """Return a column expression that applies ``encode`` to the ``text`` column."""

        def encode_batch(texts: pa.Array) -> Columns:
            return {"ids": self.encode(texts, id_type)}

        return compute_text_columns(df, encode_batch, "ids binary")["ids"]
