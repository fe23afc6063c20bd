"""Synthetic documents and brute-force reference implementations shared across tests."""

import os
import random
from collections import Counter
from functools import cache
from itertools import combinations

import pyarrow.parquet as pq
import tokenizers

from tillwise.llm.corpus import store

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "doc_key line node root bucket salt removed score ids start length part kept".split()

_SYLLABLES = "ba ké lo mi nu pra st ü ze ño th er".split()


def generate_text(seed, n_words, line_words=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def make_edge_case_rows():
    """Return rows covering null, empty and very long texts, null ids, and duplicate ids, texts and rows."""
    return [
        (1, generate_text(1, 120)),
        (2, None),
        (3, ""),
        (4, " \n\t\r\n "),
        (5, generate_text(1, 120)),
        (6, generate_text(6, 80)),
        (6, generate_text(6, 80)),
        (7, generate_text(7, 70)),
        (7, generate_text(70, 70)),
        (None, generate_text(8, 60)),
        (None, generate_text(1, 120)),
        (None, None),
        (-9, "ÜBER Über über 日本語 🙂\x00 <|endoftext|>  it's\r\n\r\nend "),
        (2**62, generate_text(9, 110_000, line_words=55_000)),
        (11, "again " * 3000),
    ]


def table(spark, rows, schema="doc_id long, text string"):
    return store(spark.createDataFrame(rows, schema).coalesce(2))


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_sample_column(data_dir, name, column):
    """Read a column of a sample table into a dict keyed by ``doc_id``."""
    data = pq.read_table(data_dir / f"{name}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column], strict=True))


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _library(name):
    return tokenizers.Tokenizer.from_file(get_tokenizer_path(name))


@cache
def library_ids(text, name="byte_bpe_50k.json"):
    return (*_library(name).encode(text or "", add_special_tokens=False).ids, 0)
