"""Test text counts against a reference implementation and the quality model on held-out data."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    read_sample_column,
    table,
)
from tests.support import get_query_plan
from tillwise.llm.corpus import read_table
from tillwise.llm.quality import drop_low_quality, score_quality, train_quality_model
from tillwise.llm.repetition import compute_text_counts
from tillwise.llm.reports import quality_report
from tillwise.llm.texts import TextBuffer
from tillwise.llm.training import SampleLimit, fit_on_sample

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def indifferent_model(spark, odd_documents):
    return train_quality_model(
        odd_documents, table(spark, [(1, None), (None, 0)], LABELS_SCHEMA)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aaé🙂#   \n\n\r\xa0", max_size=40), min_size=1, max_size=6
    )
)
def test_counts_match_reference_implementation(texts):
    counts = compute_text_counts(TextBuffer(pa.array(texts, pa.string())))
    assert list(zip(*map(counts.get, COUNT_COLUMNS), strict=True)) == list(
        map(plain_counts, texts)
    )


def test_report_has_counts_for_every_document(spark, small_folder):
    texts = read_sample_column(small_folder, "documents", "text")
    expected = Counter((doc_id, *plain_counts(text)) for doc_id, text in texts.items())
    assert (
        collect_multiset(quality_report(spark, small_folder), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_model_is_accurate_and_calibrated_on_held_out_data(spark, large_folder):
    documents_df, labels_df = (
        read_table(spark, large_folder, name) for name in ("documents", "labels")
    )
    model = train_quality_model(documents_df, labels_df.filter("doc_id % 4 = 0"))
    scored_df = score_quality(documents_df, model)
    assert "Exchange" not in get_query_plan(scored_df)
    held_out_df = scored_df.join(labels_df.filter("doc_id % 4 > 0"), "doc_id")
    y_prob, y_true = np.array(held_out_df.select("probability", "quality").collect()).T
    assert np.mean((y_prob >= 0.5) == y_true) > 0.99
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.02)
    assert np.mean((y_prob - y_true) ** 2) < 0.01


def test_quality_rules_at_threshold_boundaries(spark, indifferent_model):
    def make_text(n_repeated, n_unique):
        return " ".join(["again"] * n_repeated + [f"w{i}" for i in range(n_unique)])

    texts = [make_text(0, 49), make_text(0, 50), make_text(30, 30), make_text(31, 30)]
    documents_df = table(spark, list(enumerate(texts)))
    scored_rows = (
        score_quality(documents_df, indifferent_model).orderBy("doc_id").collect()
    )
    assert [row.base_failed for row in scored_rows] == [True, False, False, True]
    assert [row.kept for row in scored_rows] == [False, True, True, False]


def test_scores_and_filters_edge_case_rows(
    spark, odd_documents, no_documents, indifferent_model
):
    labels_df = table(
        spark, [(1, 1), (1, 0), (2, 0), (3, 1), (6, 1), (11, 0), (99, 1)], LABELS_SCHEMA
    )
    scored_df = score_quality(
        odd_documents, train_quality_model(odd_documents, labels_df)
    )
    expected = Counter(
        (doc_id, *plain_counts(text)) for doc_id, text in make_edge_case_rows()
    )
    assert collect_multiset(scored_df, "doc_id", *COUNT_COLUMNS) == expected

    filtered_df = drop_low_quality(odd_documents, indifferent_model)
    assert collect_multiset(filtered_df) <= collect_multiset(odd_documents)
    assert {row.doc_id for row in filtered_df.collect()} == {1, 5, 6, 7, None, 2**62}
    assert (
        drop_low_quality(
            no_documents, train_quality_model(no_documents, labels_df)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "bound", [SampleLimit(7, 10**6), SampleLimit(10**3, 7 * 100 + 99)]
)
def test_sample_respects_row_and_size_limits(spark, bound):
    rows = [
        (i, generate_text(i, 50).encode("ascii", "ignore")[:100].decode())
        for i in range(30)
    ]
    assert fit_on_sample(table(spark, rows), bound, len) == 7
