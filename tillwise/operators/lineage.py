"""Materialize intermediate results in the shared scratch directory.

A materialized table survives executor loss and is computed once, however often it is read.
Its actual size is also known, so a broadcast join can be chosen before the other side is
shuffled, which is not possible from the size estimate of a long query plan.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tillwise.session import new_scratch_path
from tillwise.sources.paths import StoragePath

# Paths of the intermediate tables materialized for the result this thread is building.
_scratch_paths: ContextVar[list[StoragePath]] = ContextVar("steps")


def _write_scratch(
    rows: DataFrame, *partition_by: str
) -> tuple[DataFrame, StoragePath]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(path), StoragePath(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch and keep them until ``materialize_result`` or the application ends."""
    materialized_df, scratch_dir = _write_scratch(rows)
    scratch_dir.remove_on_exit()
    _scratch_paths.get([]).append(scratch_dir)
    return materialized_df


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it materialized."""
    scratch_dirs = []
    token = _scratch_paths.set(scratch_dirs)
    try:
        df = build()
    finally:
        _scratch_paths.reset(token)
    result_df = materialize(df)
    for scratch_dir in scratch_dirs:
        scratch_dir.remove()
    return result_df


@contextmanager
def temporary_table(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize the rows for the duration of the ``with`` block."""
    materialized_df, scratch_dir = _write_scratch(rows, *partition_by)
    try:
        yield materialized_df
    finally:
        scratch_dir.remove()
