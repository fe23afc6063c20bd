"""Fixtures with edge-case documents that every operator must handle."""

import pytest

from tests.llm.corpora import CONFLICTING_COLUMNS, make_edge_case_rows
from tillwise.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    """Return edge-case rows from three Parquet files, with extra columns set to their own names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    df = spark.createDataFrame(
        make_edge_case_rows(), "doc_id long, text string"
    ).repartition(3)
    df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("false")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer()
