"""Tests that sampling follows the importance weights and the weights fit the target distribution."""

import numpy as np
import pytest

from tests.llm.corpora import collect_multiset, make_edge_case_rows, read_sample_column
from tillwise.llm.corpus import read_table
from tillwise.llm.reports import resampling_report
from tillwise.llm.resampling import (
    fit_log_ratios,
    gumbel_top_k,
    importance_sample,
    resample,
)


def test_rows_are_sampled_in_proportion_to_weights(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = [
        "id AS doc_id",
        "string(id) AS doc_key",
        "ln(1 + 3 * (id % 2)) AS log_weight",
    ]
    ranked = (
        gumbel_top_k(spark.range(60_000).selectExpr(columns), 1500)
        .toArrow()
        .sort_by("rank")
    )
    assert ranked["rank"].to_pylist() == list(range(1, 60_001))
    assert (np.diff(ranked["gumbel_key"]) <= 0).all()
    selected_ids = ranked.filter(ranked["selected"])["doc_id"].to_numpy()
    assert len(selected_ids) == 1500
    assert np.mean(selected_ids % 2) == pytest.approx(0.8, abs=0.035)


def test_selects_held_out_documents_by_quality(spark, large_folder):
    documents_df, labels_df = (
        read_table(spark, large_folder, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        documents_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    sample_df = importance_sample(documents_df, log_ratios, 0.85)
    held_out_df = sample_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    selected, is_high_quality = np.array(
        held_out_df.select("selected", "quality").collect(), bool
    ).T
    assert selected[is_high_quality].mean() > 0.97
    assert selected[~is_high_quality].mean() < 0.03


def test_report_sampling_fraction_matches_positive_label_rate(spark, small_folder):
    positive_rate = np.mean(
        list(read_sample_column(small_folder, "labels", "quality").values())
    )
    rows = resampling_report(spark, small_folder).collect()
    assert len(rows) == len(read_sample_column(small_folder, "documents", "text"))
    assert sum(row.selected for row in rows) == round(positive_rate * len(rows))


def test_edge_case_ranking_is_independent_of_partitioning(odd_documents):
    log_ratios = fit_log_ratios(
        odd_documents, odd_documents.filter("doc_id IN (1, 2, 6)")
    )
    sample_df = importance_sample(odd_documents, log_ratios, 0.5)
    assert sample_df.count() == len(set(make_edge_case_rows()))
    assert collect_multiset(sample_df.filter("doc_id IN (2, 3, 4)"), "log_weight") == {
        (0.0,): 3
    }
    assert collect_multiset(sample_df) == collect_multiset(
        importance_sample(odd_documents.repartition(5), log_ratios, 0.5)
    )
    assert collect_multiset(resample(odd_documents, log_ratios, 1)) == collect_multiset(
        odd_documents
    )


def test_empty_target_gives_uniform_weights(odd_documents, no_documents):
    assert np.allclose(fit_log_ratios(odd_documents, no_documents), 0)
    assert (
        resample(
            no_documents, fit_log_ratios(no_documents, no_documents), 0.5
        ).collect()
        == []
    )
