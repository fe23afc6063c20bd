"""Helpers for running vectorized Python over a task's Arrow batches in bounded-size chunks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillwise
from tillwise.llm.arrays import bounded_slices, lengths_to_offsets
from tillwise.session import new_scratch_path
from tillwise.sources.paths import StoragePath

# Bytes of text per chunk. Intermediate arrays use tens of bytes per byte of text.
CHUNK_BYTES = 2**19

# Spark's default 64 MB batch is held in several off-heap copies across the JVM and Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12_000_000

Columns = Mapping[str, np.ndarray | pa.Array | list]

_ISOLATION_SETTING = "spark.sql.artifact.isolation.enabled"

_archives = WeakKeyDictionary()
_configured_sessions = WeakSet()


def _write_archive(spark: SparkSession, package_dir: Path) -> str:
    """Zip a package's modules into the shared scratch directory and return the archive path."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = StoragePath(spark, f"{new_scratch_path(spark, 'package')}.zip")
    archive_path.create(buffer.getvalue())
    archive_path.remove_on_exit()
    return archive_path.absolute()


def _distribute_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application.

    Does nothing if the package was already shipped as an archive with ``--py-files``. A session
    with artifact isolation only sees files it added itself, so it must add the archive again.
    """
    context = spark.sparkContext
    package_dir = Path(tillwise.__file__).parent
    if spark in _configured_sessions or not package_dir.is_dir():
        return
    if context not in _archives:
        archive_path = _write_archive(spark, package_dir)
        context.addPyFile(archive_path)
        _archives[context] = archive_path
    if spark.conf.get(_ISOLATION_SETTING).lower() == "true":
        spark.sql(f'ADD FILE "{_archives[context]}"')
    _configured_sessions.add(spark)


def configure_workers(spark: SparkSession) -> None:
    """Distribute this package to workers and set a small Arrow batch size if none is configured."""
    _distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, ordered and cast to match the schema."""

    def to_array(values: np.ndarray | pa.Array | list, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def build_struct_lists(lengths: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build lists of structs from list lengths and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), structs)


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts up to ``max_bytes``. An oversized text gets its own slice."""
    return bounded_slices(byte_lengths(texts), max_bytes)


def compute_text_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> dict[str, Column]:
    """Compute several columns from ``text`` in one Arrow UDF. No other column leaves the JVM."""
    configure_workers(df.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = (
            to_record_batch(func(texts[chunk]), arrow_schema)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        )
        result = pa.concat_arrays([batch.to_struct_array() for batch in batches])
        _release_memory()
        return result

    struct_col = compute_columns(col("text").cast("string"))
    return {name: struct_col[name] for name in arrow_schema.names}


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to values."""
    configure_workers(df.sparkSession)
    arrow_schema = parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (to_record_batch(columns, arrow_schema) for columns in func(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def find_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the first row index of each group in a table sorted by integer keys."""
    key_changed = np.any([np.diff(table[key].to_numpy()) for key in keys], axis=0)
    return np.flatnonzero(np.append(True, key_changed))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch a sorted partition so that no group is split. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = find_group_starts(table, keys)[-1]
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
