"""Test the CRF against brute force, the patterns on known cases, and the tagger on held-out data.

All credentials in this module are fake.
"""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_edge_case_rows, read_sample_column, table
from tillwise.llm.corpus import read_table
from tillwise.llm.crf import LinearChainCRF
from tillwise.llm.reports import secret_report
from tillwise.llm.secret_examples import generate_synthetic_examples
from tillwise.llm.secret_patterns import find_pattern_matches
from tillwise.llm.secret_scan import (
    DEFAULT_SAMPLE_BOUND,
    find_secrets,
    train_secret_tagger,
)


@pytest.mark.parametrize("lead_of_zero", [0, 3])
def test_crf_matches_brute_force_enumeration(lead_of_zero):
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(
        rng.normal(size=(30, 3)) + [lead_of_zero, 0, 0], 2 * rng.normal(size=(3, 3))
    )
    lengths = rng.integers(1, 6, 40)
    features = rng.integers(30, size=(2, lengths.sum()))

    best_labels = []
    log_partition = 0
    transition_counts = np.zeros((3, 3))
    for emissions in np.split(crf.emissions(features), np.cumsum(lengths)[:-1]):
        scores = {
            labels: emissions[range(len(emissions)), labels].sum()
            + sum(
                crf.transitions[transition] for transition in pairwise((0, *labels, 0))
            )
            for labels in product(range(3), repeat=len(emissions))
        }
        best_labels += max(scores, key=scores.get)
        log_partition += (log_z := np.logaddexp.reduce(list(scores.values())))
        for labels, score in scores.items():
            for transition in pairwise((0, *labels, 0)):
                transition_counts[transition] += np.exp(score - log_z)

    assert crf.decode(features, lengths).tolist() == best_labels
    actual_log_partition, _, actual_transition_counts = crf.expectations(
        features, lengths
    )
    assert actual_log_partition == pytest.approx(log_partition)
    assert actual_transition_counts == pytest.approx(transition_counts)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é🙂 PassWord\' : "abc-12"', [("assign", 3, 22, 16)]),
        ("apikey=short token\t=abcdefgh ſecret=abcdefgh", []),
        ("secret=token:abcdefgh", []),
        ("AKIA" + "A1" * 8 + " AKIA" + "B" * 15, [("access", 0, 20, 0)]),
        (
            "token=" + "0f" * 12 + " " + "a" * 23,
            [("assign", 0, 30, 6), ("hex", 6, 30, 6)],
        ),
        (None, []),
    ],
)
def test_patterns_match_expected_spans(text, expected):
    assert find_pattern_matches(pa.array([text], pa.string())) == [expected]


@pytest.fixture(scope="module")
def documents(spark, medium_folder):
    return read_table(spark, medium_folder, "documents")


@pytest.fixture(scope="module")
def tagger(documents):
    return train_secret_tagger(
        generate_synthetic_examples(
            documents.filter("doc_id % 2 = 0"), DEFAULT_SAMPLE_BOUND.rows
        )
    )


def test_detects_exact_spans_of_held_out_secrets(documents, tagger):
    held_out_df = generate_synthetic_examples(
        documents.filter("doc_id % 2 = 1"), 500, seed=1
    )
    rows = list(enumerate(find_secrets(held_out_df, tagger).collect()))
    expected = {(i, *span) for i, row in rows for span in row.secrets}
    detected = {(i, f.secret_start, f.end) for i, row in rows for f in row.findings}
    assert len(detected & expected) > 0.95 * max(len(expected), len(detected))


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    token, password = "ghp_" + "x7Kq2Lm9Zt" * 3 + "Ab3dE9", "Winter#2031"
    text = f"Éon clone with {token} from 10.20.30.40\npwd: {password}\nport: 8080"
    findings = find_secrets(table(spark, [(1, text)]), tagger).first().findings
    assert [(f.kind, text[f.start : f.end]) for f in findings] == [
        ("tagged", token),
        ("tagged", password),
    ]


def test_report_includes_all_pattern_matches_with_few_false_positives(
    spark, medium_folder
):
    texts = read_sample_column(medium_folder, "documents", "text")
    assignment = (
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [("assign", f"(?ai){assignment}", 6), ("access", "(AKIA[A-Z0-9]+)", 20)]
    rows = secret_report(spark, medium_folder).collect()
    for row in rows:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(
                [*rules, ("hex", "([0-9a-f]+)", 24)]
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        )
        base_spans = [span for *_, span in matches]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
    assert len(rows) == len(texts)
    assert sum(row.n_tagged for row in rows) <= 3 < sum(row.n_assign for row in rows)


def test_scans_every_edge_case_row(spark, odd_documents, no_documents, tagger):
    rows = find_secrets(odd_documents, tagger).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.findings == [] and row.start == "start" for row in rows)
    assert find_secrets(table(spark, [(1, None)]), tagger).first().findings == []
    empty_corpus_tagger = train_secret_tagger(
        generate_synthetic_examples(no_documents, 20)
    )
    assert find_secrets(no_documents, empty_corpus_tagger).collect() == []
