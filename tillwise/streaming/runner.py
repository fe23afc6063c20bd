"""Helpers for reading source tables as file streams and writing streams to a warehouse."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.paths import StoragePath
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import file_name
from tillwise.sources.warehouse import Warehouse

_BATCH_LABEL_PREFIX = "batch-"

# Use RocksDB for state too large for the heap. Changelog checkpoints upload only each batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    Without an ``interval``, the query processes all available files and terminates. With one, such
    as ``"1 minute"``, it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    spark: SparkSession,
    source_dir: str | os.PathLike,
    table: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read a source table's Parquet files as a streaming DataFrame."""
    # The streaming file source expects a directory. A glob pattern lets it match a single file too.
    path = f"{os.fspath(source_dir).rstrip('/')}/{{{file_name(table)}}}"
    # The default maxFileAge would skip files more than a week older than the newest file.
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[table]).parquet(path)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def _get_checkpoint_location(warehouse: Warehouse, table: str) -> str:
    """Return the checkpoint path, raising if the table has committed batches but no checkpoint.

    Without its checkpoint, the stream would reprocess every file and double-count the rows.
    """
    path = warehouse.checkpoint_path(table)
    has_batches = any(
        label.startswith(_BATCH_LABEL_PREFIX) for label in warehouse.labels(table)
    )
    if has_batches and not StoragePath(warehouse.spark, path).names():
        raise RuntimeError(
            f"{table} was filled by a stream whose checkpoint {path} is gone"
        )
    return path


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    table: str,
    warehouse: Warehouse,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
    large_state: bool = False,
) -> DataFrame:
    """Run a streaming query, resuming from its checkpoint, and return the target table.

    ``process_batch`` receives each micro-batch with a unique label that is stable across replays,
    for use as an idempotency key in exactly-once writes. ``large_state`` stores state off-heap.
    """
    query_id: Future[str] = Future()

    def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"{_BATCH_LABEL_PREFIX}{batch_id}-{query_id.result()}")

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_with_label
    )
    # The query copies the session config at startup, so the config can be restored immediately.
    with _temporary_conf_defaults(
        warehouse.spark, _LARGE_STATE_SETTINGS if large_state else {}
    ):
        query = writer.trigger(**trigger).start(
            checkpointLocation=_get_checkpoint_location(warehouse, table)
        )
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.exists(table):
        # No input files have arrived yet, so process an empty batch to create the tables.
        process_batch(warehouse.spark.createDataFrame([], stream_df.schema), "empty")
    return warehouse.read(table)
