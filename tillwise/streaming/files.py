"""Streaming ingestion of CSV files."""

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_date

from tillwise.plans.loading.raw_layer import (
    LOAD_HISTORY,
    load_files,
    summarize_load_history,
)
from tillwise.sources.csv_files import split_staged_files
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse
from tillwise.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    read_table_stream,
)


def stream_file_ingest(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append new staged files to the raw tables and return load totals by table and day.

    File names already in the load history are skipped, regardless of which job loaded or rejected
    them. Within a batch, files are deduplicated by name, keeping the earliest arrival.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)

    def process_batch(files: DataFrame, label: str) -> None:
        earliest = F.min(struct("arrived_at", "target_table", "content")).alias("first")
        files = files.groupBy("file_name").agg(earliest).select("file_name", "first.*")
        if warehouse.exists(LOAD_HISTORY):
            files = files.join(warehouse.read(LOAD_HISTORY), "file_name", "anti")
        load_files(split_staged_files(files), partial(warehouse.append, label=label))

    file_stream = read_table_stream(spark, source, "stage_files", pace)
    history = run_stream(file_stream, process_batch, LOAD_HISTORY, warehouse, pace)
    history_with_date = history.withColumn("arrival_date", to_date("arrived_at"))
    return summarize_load_history(history_with_date, "target_table", "arrival_date")
