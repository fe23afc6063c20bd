"""Load staged CSV files into the string-typed raw tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillwise.session import run_concurrently
from tillwise.sources import catalog
from tillwise.sources.csv_files import (
    VALIDATION_COLUMNS,
    validate_files,
    parsed_files,
    split_staged_files,
    fields_to_columns,
)
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

log = logging.getLogger(__name__)

# One row per staged file, whether loaded or rejected, with its validation result.
LOAD_HISTORY = "audit.load_history"
HISTORY_SCHEMA = """
    file_name string, target_table string, arrived_at timestamp_ntz, quoting_ok boolean,
    header_matches boolean, records bigint, bad_records bigint, first_bad_record bigint,
    loadable boolean, refusal string, rows_loaded bigint, null_cells bigint
"""


def load_files(
    chunks: DataFrame, write: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Write the records of all loadable files to their raw tables and return the load history.

    ``write`` is a warehouse's ``replace`` or ``append``. The history is written last, so a file
    is only recorded as loaded once its rows are in the target table.
    """
    with parsed_files(chunks) as (records, validation_results):

        def load_table(table: str) -> DataFrame:
            table_df = records.filter(col("target_table") == table).select(
                fields_to_columns(table)
            )
            return write(f"raw.{table}", table_df)

        run_concurrently(
            chunks.sparkSession,
            {table: partial(load_table, table) for table in RAW_COLUMNS},
        )
        history = write(LOAD_HISTORY, validation_results)
    if rejection_counts := dict(
        history.filter("NOT loadable").groupBy("refusal").count().collect()
    ):
        log.warning("refused files, which %s lists: %s", LOAD_HISTORY, rejection_counts)
    return history


def summarize_load_history(history: DataFrame, *keys: str) -> DataFrame:
    """Count loaded files, rejected files, loaded rows and null cells, grouped by ``keys``."""
    return history.groupBy(*keys).agg(
        count_if("loadable").alias("files_loaded"),
        count_if(~col("loadable")).alias("files_refused"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("null_cells").alias("null_cells"),
    )


def profile_published_tables(warehouse: Warehouse) -> DataFrame:
    """Count the rows, null cells and characters of each raw table by querying the catalog."""

    def build_profile_query(table: str) -> str:
        null_count_sql = " + ".join(
            f"count_if({name} IS NULL)" for name in RAW_COLUMNS[table]
        )
        char_count_sql = " + ".join(
            f"ifnull(sum(length({name})), 0)" for name in RAW_COLUMNS[table]
        )
        return f"""
            SELECT '{table}' AS TABLE_NAME, count(*) AS ROW_COUNT, {null_count_sql} AS NULL_CELLS,
                {char_count_sql} AS TOTAL_CHARS
            FROM {table}
        """

    return catalog.run_query(
        warehouse, "UNION ALL".join(map(build_profile_query, RAW_COLUMNS))
    )


def verify_load(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Publish the tables and write the load summary. Raise if row counts do not match the history."""
    catalog.publish_tables(warehouse)
    log.info("tables by namespace: %s", catalog.list_tables(warehouse))
    load_totals = summarize_load_history(history, "target_table").withColumnRenamed(
        "target_table", "table_name"
    )
    reconciliation = profile_published_tables(warehouse).join(
        load_totals.drop("null_cells"), "table_name", "left"
    )
    summary = warehouse.replace("audit.load_summary", reconciliation.fillna(0))
    if mismatches := summary.filter("rows_loaded NOT IN (0, row_count)").collect():
        raise RuntimeError(
            f"raw tables do not hold the records of their files: {mismatches}"
        )
    return summary


def csv_file_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each staged file against its table's schema and report the first bad record.

    Returns one row per file, so the sender can be told what to fix before anything is loaded.
    Positions are 1-based and count data records only. If the quoting is malformed, record
    boundaries cannot be determined and the record metrics are null.
    """
    files = open_tables(spark, source)["stage_files"]
    return validate_files(split_staged_files(files)).select(
        "file_name", "target_table", *VALIDATION_COLUMNS
    )


def raw_layer_load(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Set up the layers and overwrite the nine raw tables with the contents of the staged files.

    Returns one row per raw table with counts of loaded and rejected files, rows, null cells and
    characters.

    An invalid file is rejected entirely and recorded in the load history. The job fails if a
    table's row count after the write does not match the record count of its files.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    files = open_tables(spark, source)["stage_files"]
    history = load_files(split_staged_files(files), warehouse.replace)
    return verify_load(warehouse, history).select(
        "table_name",
        "files_loaded",
        "files_refused",
        "row_count",
        "null_cells",
        "total_chars",
    )


def csv_review_load(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load only the review files, tagging each review with its source file name.

    Review comments are preserved exactly, including commas, quotes and line breaks. Rows are
    written to ``raw.reviews_by_file`` and rejected files to ``audit.refused_review_files``.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    files = open_tables(spark, source)["stage_files"].filter(
        "target_table = 'order_reviews'"
    )
    with parsed_files(split_staged_files(files)) as (records, validation_results):
        warehouse.replace(
            "audit.refused_review_files", validation_results.filter("NOT loadable")
        )
        reviews = records.select("file_name", *fields_to_columns("order_reviews"))
        return warehouse.replace("raw.reviews_by_file", reviews)
