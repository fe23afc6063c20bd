"""Publish the raw tables to the catalog so analysts can query them with SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently
from tillwise.sources import catalog
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

PUBLISHED_COUNTS = "audit.published_counts"


def _build_inventory_query(warehouse: Warehouse) -> str:
    """Build a query that lists the published raw tables with their columns and row counts."""
    published_tables = catalog.list_tables(warehouse)[
        catalog.get_namespace(warehouse, "raw")
    ]

    def build_table_query(table: str) -> str:
        columns = ",".join(
            catalog.run_query(warehouse, f"SELECT * FROM {table}").columns
        )
        return f"SELECT '{table}', '{columns}', COUNT(*) FROM {table}"

    union_query = " UNION ALL ".join(
        build_table_query(table) for table in published_tables if table in RAW_COLUMNS
    )
    return f"""
        SELECT *, ROW_NUMBER() OVER (ORDER BY TOTAL DESC, TABELA) AS SIZE_RANK
        FROM ({union_query}) AS PUBLISHED (TABELA, COLUMN_NAMES, TOTAL)
    """


def published_catalog_report(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the raw tables, set their namespace as the default, and list them using SQL.

    Returns one row per table, largest first, with its columns and row count. The job fails if the
    published row counts differ from the source. Tables already in the raw layer are not copied.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw_tables = open_tables(spark, source)
    stored_tables = warehouse.layer("raw")

    def write_and_count(table: str) -> int:
        if not (
            table in stored_tables
            and stored_tables[table].sameSemantics(raw_tables[table])
        ):
            warehouse.replace(f"raw.{table}", raw_tables[table])
        return raw_tables[table].count()

    expected_counts = run_concurrently(
        spark, {table: partial(write_and_count, table) for table in RAW_COLUMNS}
    )
    catalog.publish_tables(warehouse)
    catalog.use_layer(warehouse, "raw")
    report = warehouse.replace(
        PUBLISHED_COUNTS,
        catalog.run_query(warehouse, _build_inventory_query(warehouse)),
    )
    if (
        published_counts := dict(report.select("tabela", "total").collect())
    ) != expected_counts:
        raise RuntimeError(
            f"the catalog shows {published_counts}, but the source has {expected_counts}"
        )
    return report.orderBy("size_rank")
