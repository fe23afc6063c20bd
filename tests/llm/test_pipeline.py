"""Integration tests that run each pipeline stage on the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    library_ids,
    make_edge_case_rows,
    generate_text,
)
from tillwise.llm.corpus import read_table, store
from tillwise.operators import skew

NOTICE = "This page may be copied for any purpose."


def write_corpus(spark, corpus_dir, documents, labels=(), benchmark=()):
    metadata_exprs = [
        "'xx' AS lang",
        "string(null) AS source",
        "bigint(length(text)) AS n_chars",
    ]
    conflicting_exprs = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    tables = {
        "documents": spark.createDataFrame(
            documents, "doc_id long, text string"
        ).selectExpr("*", *metadata_exprs, *conflicting_exprs),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(params=["broadcast", "salted"])
def join_plan(request, monkeypatch, settings):
    """Join filter results to documents with a broadcast join (small corpus) or salted join (any size)."""
    if request.param == "salted":
        monkeypatch.setattr(skew, "SMALL_BYTES", 0)
        monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_each_stage_drops_only_expected_documents(spark, tmp_path, join_plan):
    clean_docs = {doc_id: generate_text(doc_id, 100) for doc_id in range(100, 130)}
    # The low-quality documents are synthetic.
    low_quality_docs = {
        doc_id: generate_text(doc_id, 100).replace(" ", "### ")
        for doc_id in range(200, 210)
    }
    injected_docs = {
        300: f"{generate_text(300, 96)}\n{NOTICE}",
        301: f"{NOTICE.replace('copied', 'copyed')}\n{generate_text(301, 96)}",
        302: clean_docs[100],
        303: clean_docs[101].replace("\n", " "),
        304: generate_text(304, 100),
    }
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id in [*clean_docs, *low_quality_docs]
        if doc_id % 5
    ]
    duplicate_docs = dict.fromkeys(range(400, 460), clean_docs[102])
    documents = [
        *(clean_docs | low_quality_docs | injected_docs | duplicate_docs).items(),
        *make_edge_case_rows(),
        *[(103, clean_docs[103])] * 60,
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents, labels, [(0, generate_text(304, 20))]
    )

    documents_df, dropped_ids = read_table(spark, corpus_dir, "documents"), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = store(stage(spark, documents_df, corpus_dir))
        assert filtered_df.schema == documents_df.schema
        dropped_ids[name] = {
            row[0]
            for row in documents_df.select("doc_id")
            .exceptAll(filtered_df[["doc_id"]])
            .collect()
        }
        documents_df = filtered_df
    assert dropped_ids == {
        "quality_rules": {*low_quality_docs, 2, 3, 4, -9, 11, None},
        "line_dedup": {302, 5, None, *duplicate_docs},
        "near_dedup": {303, 6, 103},
        "decontamination": {304},
    }

    rows = documents_df.collect()
    assert all(
        row.n_chars == len(row.text) and row[5:] == tuple(CONFLICTING_COLUMNS)
        for row in rows
    )
    assert {row.text for row in rows if row.doc_id in (300, 301)} == {
        injected_docs[300],
        generate_text(301, 96),
    }
    pieces = packing_stage(spark, documents_df, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(library_ids(row.text)) for row in rows
    )


@pytest.mark.parametrize("documents", [[], [(1, generate_text(1, 60)), (2, None)]])
def test_full_pipeline_packs_retained_documents(spark, tmp_path, documents):
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents)
    ).collect()
    assert [piece.doc_id for piece in pieces] == [
        doc_id for doc_id, text in documents if text
    ]
