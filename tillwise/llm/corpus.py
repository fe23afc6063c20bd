"""Helpers to read a corpus, materialize intermediate tables and join results back to documents."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnull,
    struct,
    transform,
    xxhash64,
)

from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize, materialize_result, temporary_table
from tillwise.operators.rows import unique_column_name
from tillwise.session import changed_settings

Folder = str | os.PathLike

# Intermediate tables are about as large as the corpus, so use stronger compression and clean up
# shuffle files as soon as each table is written.
LOW_DISK_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, corpus_dir: Folder, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(f"{os.fspath(corpus_dir).rstrip('/')}/{name}.parquet")


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory so that it survives executor loss."""
    with changed_settings(rows.sparkSession, LOW_DISK_CONFIG):
        return materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    with changed_settings(spark, LOW_DISK_CONFIG):
        return materialize_result(build)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table like ``store``, but only for the duration of the ``with`` block."""
    with ExitStack() as stack:
        with changed_settings(rows.sparkSession, LOW_DISK_CONFIG):
            materialized = stack.enter_context(temporary_table(rows))
        yield materialized


def document_key() -> Column:
    """Build a document key from the id and a text hash, since ids may be null or duplicated.

    Rows with the same key count as one document, and every operator treats them identically.
    """
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text")))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_key``, ``doc_id`` and ``text`` to avoid collisions with other columns."""
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return documents.select(document_key().alias("doc_key"), doc_id, text)


def document_sort_key(*extra_cols: str) -> Column:
    """Build a struct that sorts by ``doc_id`` (nulls last), ``doc_key``, then ``extra_cols``."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "doc_key", *extra_cols)


def join_on_doc_key(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join a materialized table unique on ``doc_key``. Texts are shuffled only if it is large."""
    join_key = unique_column_name("doc_key", documents)
    keyed = documents.withColumn(join_key, document_key())
    return lookup_join(
        keyed, results.withColumnRenamed("doc_key", join_key), join_key, how
    ).drop(join_key)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. In a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]
