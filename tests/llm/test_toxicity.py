"""Test toxic sentence detection from document-level labels and scoring of held-out documents."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_column,
    table,
)
from tillwise.llm.reports import toxicity_report
from tillwise.llm.toxicity import score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"

# The insults are made up for the test.
INSULTS = ["grobnik", "grobnaz", "vurdle", "squonk"]


@pytest.fixture(scope="module")
def model(spark):
    rng, documents = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(doc_id, 90).split(" ")
        if doc_id % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        documents.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return train_toxicity_model(
        table(spark, documents), table(spark, labels, LABELS_SCHEMA)
    )


def test_locates_toxic_sentence_in_long_document(spark, model):
    clean_text = generate_text("long", 40_000)
    sentence = "Ké VURDLE loño"
    texts = [f"{clean_text}. {sentence}! {clean_text}", clean_text, "mi grobnusta lo"]
    scored_df = score_toxicity(table(spark, list(enumerate(texts))), model).orderBy(
        "doc_id"
    )
    toxic, clean, inflected = scored_df.collect()
    assert [toxic.text[span.start : span.end] for span in toxic.offending] == [sentence]
    assert clean.score < 0.5 < inflected.score
    assert clean.offending == []


@pytest.fixture(scope="module")
def held_out(spark, large_folder):
    """Return boolean (prediction, toxic, quality) arrays for the labelled held-out documents."""
    toxic, quality = (
        read_sample_column(large_folder, "labels", name)
        for name in ("toxic", "quality")
    )
    rows = toxicity_report(spark, large_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    eval_rows = (row for row in rows if row.held_out and row.doc_id in toxic)
    return np.array(
        [(r.predicted, toxic[r.doc_id], quality[r.doc_id]) for r in eval_rows], bool
    ).T


def test_held_out_prose_recall_is_high_and_false_positive_rate_is_low(held_out):
    y_pred, y_true, is_prose = held_out
    assert y_pred[y_true & is_prose].mean() > 0.95
    assert y_pred[~y_true].mean() < 0.01


@pytest.mark.xfail(
    strict=True, reason="5 of these 97 are junk that holds no offending word"
)
def test_overall_recall_exceeds_95_percent(held_out):
    y_pred, y_true, _ = held_out
    assert y_pred[y_true].mean() > 0.95


def test_scores_every_edge_case_row(spark, odd_documents, no_documents, model):
    labels_df = table(
        spark, [(2, 1), (3, 0), (6, 1), (7, None), (1, 0), (None, 1)], LABELS_SCHEMA
    )
    edge_case_models = [
        train_toxicity_model(df, labels_df) for df in (odd_documents, no_documents)
    ]
    for fitted_model in (model, *edge_case_models):
        rows = score_toxicity(odd_documents, fitted_model).collect()
        assert len(rows) == len(make_edge_case_rows())
        assert all(0 <= row.score <= 1 and row.line == "line" for row in rows)
        assert {row.score for row in rows if not row.text} == {0}
    assert score_toxicity(table(spark, [(1, None)]), model).first().score == 0
    assert score_toxicity(no_documents, model).collect() == []
