"""Synthetic labelled data for the secret tagger, since real secrets cannot be collected for training.

Fake credentials and similar-looking non-secret values are inserted into corpus passages and
configuration lines. Regex matches in the generated text are also labelled as secrets.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import Columns, map_batches
from tillwise.llm.secret_patterns import find_pattern_matches
from tillwise.operators.sampling import sample_by_hash

EXAMPLES_SCHEMA = "text string, secrets array<struct<start: long, end: long>>"

_HEX = string.digits + "abcdef"
_UPPER_ALPHANUMERIC = string.digits + string.ascii_uppercase
_ALPHANUMERIC = string.digits + string.ascii_letters

# Publicly documented access token formats, as (prefix, body alphabet, body length).
_TOKEN_FORMATS = (
    ("AKIA", _UPPER_ALPHANUMERIC, 16),
    ("ASIA", _UPPER_ALPHANUMERIC, 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("sk-", _ALPHANUMERIC, 40),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "--", 44),
    ("eyJ", _ALPHANUMERIC + "._", 70),
)

_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key private_key "
    "client_secret auth credentials db_pass"
).split()
_NON_SECRET_NAMES = (
    "name user host port path version timeout color id url email mode level date phone size"
).split()

_ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ("{} = ", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
    ("--{} ", ""),
    ("export {}=", ""),
)

# A text segment, as (text, is_secret).
_Piece = tuple[str, bool]


class _ExampleGenerator:
    """Generates synthetic examples from the words of one document."""

    def __init__(self, words: list[str], seed: str) -> None:
        self._words = words or _NON_SECRET_NAMES
        self._dice = random.Random(seed)

    def example(self) -> list[_Piece]:
        is_prose = self._dice.random() < 0.75
        segments = []
        for _ in range(
            self._dice.randint(1, 3) if is_prose else self._dice.randint(2, 5)
        ):
            if not is_prose:
                segments += self._setting()
            else:
                (make_segments,) = self._dice.choices(
                    [self._setting, self._bare_value, list], [1, 2, 1]
                )
                segments += [
                    self._passage(),
                    *make_segments(),
                    (" ", False),
                    self._passage(),
                ]
            segments.append(("\n", False))
        return segments

    def _passage(self) -> _Piece:
        start = self._dice.randrange(len(self._words))
        words = self._words[start : start + self._dice.randint(0, 10)]
        return "".join(f"{word} " for word in words), False

    def _random(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        length = self._dice.randint(min_length, max_length or min_length)
        return "".join(self._dice.choices(alphabet, k=length))

    def _word(self) -> str:
        return (
            "".join(filter(str.isalpha, self._dice.choice(self._words)))[:24] or "word"
        )

    def _token(self) -> str:
        if self._dice.random() < 0.6:
            prefix, alphabet, length = self._dice.choice(_TOKEN_FORMATS)
            return (
                prefix
                + self._random(alphabet, length - 1)
                + self._random(_UPPER_ALPHANUMERIC, 1)
            )
        alphabet, suffix = self._dice.choice(
            [(_HEX, ""), (_ALPHANUMERIC, ""), (_ALPHANUMERIC + "+/", "==")]
        )
        return self._random(alphabet, 24, 64) + suffix

    def _password(self) -> str:
        word_based = (
            self._word().title()
            + self._random("!#@_", 0, 1)
            + self._random(_HEX[:10], 2, 4)
        )
        generated = self._random(
            self._dice.choice([_HEX, _ALPHANUMERIC, string.ascii_lowercase]), 8, 20
        )
        return self._dice.choice([word_based, generated, self._token()])

    def _harmless(self) -> str:
        def digits(min_length: int, max_length: int | None = None) -> str:
            return self._random(string.digits, min_length, max_length)

        word, other_word = self._word(), self._word()
        hard_negatives = (
            word,
            digits(1, 19),
            digits(16),
            ".".join(digits(1, 3) for _ in range(self._dice.randint(2, 4))),
            f"{digits(4)}-{digits(2)}-{digits(2)}",
            f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
            f"{word.lower()}.{digits(0, 2)}@{other_word.lower()}{digits(0, 1)}.example.com",
            f"https://example.org/{word}/{other_word}?page={digits(1, 3)}",
            f"/usr/share/{word}/{other_word}_{digits(1, 2)}.txt",
            f"{word.lower()}{other_word.title()}{self._word().title()}",
            f"{word}_{other_word}".upper(),
        )
        return self._dice.choice(hard_negatives)

    def _bare_value(self) -> list[_Piece]:
        if self._dice.random() < 0.6:
            return [(self._harmless(), False)]
        prefix, suffix = self._dice.choice(
            [("", ""), ("", ""), ("", "."), ("Bearer ", ""), "()"]
        )
        return [(prefix, False), (self._token(), True), (suffix, False)]

    def _setting(self) -> list[_Piece]:
        is_secret = self._dice.random() < 0.5
        name = self._dice.choice(_SECRET_NAMES if is_secret else _NON_SECRET_NAMES)
        prefix, suffix = self._dice.choice(_ASSIGNMENT_TEMPLATES)
        prefix = prefix.format(self._dice.choice([name, name.upper()]))
        value = self._password() if is_secret else self._harmless()
        return [(prefix, False), (value, is_secret), (suffix, False)]


def _labelled(segments: list[_Piece]) -> tuple[str, set[tuple[int, int]]]:
    text, secret_spans = "", set()
    for segment, is_secret in segments:
        if is_secret:
            secret_spans.add((len(text), len(text) + len(segment)))
        text += segment
    return text, secret_spans


def generate_synthetic_examples(
    documents: DataFrame, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` ``EXAMPLES_SCHEMA`` rows from up to ``count`` documents, deterministic per seed."""
    sample_df = sample_by_hash(documents.selectExpr("string(text) AS text"), count)
    # Add one empty document so that an empty corpus still produces examples.
    sample_df = sample_df.union(documents.sparkSession.sql("SELECT ''")).coalesce(1)

    def generate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sources = sorted(
            text or "" for batch in batches for text in batch["text"].to_pylist()
        )
        generators = (
            _ExampleGenerator(sources[i % len(sources)].split(), f"{seed}:{i}")
            for i in range(count)
        )
        texts, secret_spans = zip(
            *(_labelled(generator.example()) for generator in generators), strict=True
        )
        for spans, findings in zip(
            secret_spans, find_pattern_matches(pa.array(texts)), strict=True
        ):
            spans.update((finding.secret_start, finding.end) for finding in findings)
        yield {"text": texts, "secrets": list(map(sorted, secret_spans))}

    return map_batches(sample_df, generate_partition, EXAMPLES_SCHEMA)
