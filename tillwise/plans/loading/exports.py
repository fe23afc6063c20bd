"""Overwrite raw tables from a folder of CSV exports of any size."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when, xxhash64

from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import (
    COPIES,
    create_literal_df,
    count_copies,
    union_by_name,
)
from tillwise.plans.loading.raw_layer import (
    HISTORY_SCHEMA,
    LOAD_HISTORY,
    load_files,
    verify_load,
)
from tillwise.session import changed_settings, run_concurrently
from tillwise.sources.csv_splits import folder_pieces
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.warehouse import Warehouse

# Everything a load writes is about as large as its input, so use stronger compression than usual.
# One concurrent writer per table, plus one for unknown tables, avoids a sort before writing.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.maxConcurrentOutputFileWriters": str(len(RAW_COLUMNS) + 1),
}


def _update_history(
    warehouse: Warehouse, files: DataFrame, replaced_tables: Collection[str]
) -> DataFrame:
    """Upsert the files into the load history and drop earlier entries for replaced tables."""
    if warehouse.exists(LOAD_HISTORY):
        history = warehouse.read(LOAD_HISTORY)
    else:
        history = create_literal_df(warehouse.spark, [], HISTORY_SCHEMA)
    unaffected_history = history.filter(~col("target_table").isin(*replaced_tables))
    retained_history = unaffected_history.join(files, ["file_name", "loadable"], "anti")
    return warehouse.replace(
        LOAD_HISTORY, union_by_name([retained_history, files]).select(history.columns)
    )


def load_exports(
    folder: str, warehouse: Warehouse, keep_others: bool = True
) -> DataFrame:
    """Load valid files, reject invalid files entirely, and return the ``verify_load`` summary.

    A table with no records in the valid files is left unchanged unless ``keep_others`` is False.
    """
    replaced_tables = []

    def write_table(table: str, rows: DataFrame) -> DataFrame:
        if table == LOAD_HISTORY:
            return _update_history(warehouse, rows, replaced_tables)
        if keep_others and warehouse.exists(table) and rows.isEmpty():
            return warehouse.read(table)
        replaced_tables.append(table.removeprefix("raw."))
        return warehouse.replace(table, rows)

    with (
        changed_settings(warehouse.spark, _LOW_DISK_USAGE_CONF),
        folder_pieces(warehouse.spark, folder) as splits,
    ):
        return verify_load(warehouse, load_files(splits, write_table))


def _count_distinct_rows(table: str, rows: DataFrame) -> DataFrame:
    """Count distinct rows exactly, comparing full rows only where their hash is not unique."""
    hashed_df = rows.select(
        xxhash64(*rows.columns).alias("hash"), struct("*").alias("cells")
    )
    duplicate_hashes = materialize(
        count_copies(hashed_df, "hash").filter(col(COPIES) > 1)
    )
    cells = when(isnotnull(COPIES), col("cells")).alias("cells")
    return count_copies(
        lookup_join(hashed_df, duplicate_hashes, "hash", "left"), cells
    ).selectExpr(
        f"'{table}' AS table_name",
        f"ifnull(sum(nvl2(cells, 1, {COPIES})), 0) AS distinct_rows",
    )


def load_whole_tables(folder: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite all raw tables from a folder with one valid file each and return per-file metrics.

    For a loaded file, the row, distinct row, null cell and character counts are read back from its
    table. A rejected file has zero counts, and the load history records the reason.
    """
    summary = load_exports(folder, warehouse, keep_others=False)
    raw_tables = warehouse.layer("raw")
    count_tasks = {
        table: partial(_count_distinct_rows, table, df)
        for table, df in raw_tables.items()
    }
    distinct_counts = union_by_name(
        run_concurrently(warehouse.spark, count_tasks).values()
    )
    table_stats = summary.join(distinct_counts, "table_name").withColumn(
        "loaded", lit(True)
    )
    files = warehouse.read(LOAD_HISTORY).selectExpr(
        "file_name", "target_table AS table_name", "loadable AS loaded"
    )
    file_stats = files.join(table_stats, ["table_name", "loaded"], "left").fillna(0)
    metrics = ("row_count", "distinct_rows", "null_cells", "total_chars")
    return file_stats.select(*files.columns, *metrics)
