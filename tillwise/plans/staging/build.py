"""Jobs that write ``staging.<table>`` and its quarantine table, ``audit.rejected_<table>``."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwise.operators.rows import COPIES, create_literal_df, union_by_name
from tillwise.plans.staging.cleaning import clean_rows, rejected_rows
from tillwise.plans.staging.rules import is_in_scope, reject_reason
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.tables import Source, Tables, open_tables, cast_raw_columns
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

_ROW_COUNT_COLUMNS = ("rows_in", "rejected", "filtered", "repeated", "rows_out")


def get_staging_builders(
    raw: Tables, tables: Iterable[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return the staging and quarantine builders for ``tables``, keyed by output table name."""
    builders = {}
    # Start products first because they have the most transformation steps.
    for table in sorted(tables, key=lambda name: name != "products"):
        builders[f"staging.{table}"] = partial(clean_rows, raw, table)
        builders[f"audit.rejected_{table}"] = partial(rejected_rows, raw, table)
    return builders


def build_staging_layer(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build all nine staging tables and return a row count reconciliation summary.

    ``rows_in`` and ``filtered`` come from the raw table and the other counts from the output
    tables, so the counts reconcile only if no row was lost or duplicated.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    outputs = warehouse.replace_all(get_staging_builders(raw, RAW_COLUMNS))

    def build_reconciliation_rows(table: str) -> DataFrame:
        filtered_flag = (~is_in_scope(table) & reject_reason(table).isNull()).cast(
            "int"
        )
        count_dfs = (
            raw[table].select(lit(1).alias("rows_in"), filtered_flag.alias("filtered")),
            outputs[f"audit.rejected_{table}"].selectExpr(f"{COPIES} AS rejected"),
            outputs[f"staging.{table}"].selectExpr(
                f"{COPIES} - 1 AS repeated", "1 AS rows_out"
            ),
        )
        return union_by_name(count_dfs).withColumn("table_name", lit(table))

    table_name_rows = ({"table_name": table} for table in RAW_COLUMNS)
    summary = (
        union_by_name(
            [
                *map(build_reconciliation_rows, RAW_COLUMNS),
                create_literal_df(spark, table_name_rows, "table_name string"),
            ]
        )
        .groupBy("table_name")
        .agg(*(F.sum(column).alias(column) for column in _ROW_COUNT_COLUMNS))
        .fillna(0)
    )
    return warehouse.replace("audit.staging_summary", summary)


def _stage_table(
    spark: SparkSession, source: Source, warehouse: Warehouse | None, table: str
) -> DataFrame:
    builders = get_staging_builders(open_tables(spark, source), [table])
    outputs = get_or_create_warehouse(spark, warehouse).replace_all(builders)
    return outputs[f"staging.{table}"].drop(COPIES)


def stage_delivered_orders(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage one typed row per delivered order, keeping the latest by purchase timestamp.

    Only delivered orders generate revenue, so the pricing analysis excludes all others.
    """
    return _stage_table(spark, source, warehouse, "orders")


def stage_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage one row per product, filling in missing categories and measures.

    A missing weight or dimension is imputed with the category median, and ``imputed`` flags the
    affected products.
    """
    return _stage_table(spark, source, warehouse, "products")


def stage_geolocation(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the distinct points that have a zip prefix and lie within the country.

    Swapped coordinates or sign errors would distort a prefix's centroid.
    """
    return _stage_table(spark, source, warehouse, "geolocation")


def stage_reviews(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the distinct reviews scored 1 to 5, with a placeholder for missing comments."""
    return _stage_table(spark, source, warehouse, "order_reviews")


def staged_payments(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the distinct payments that have an order id, a parseable value and a defined type."""
    return _stage_table(spark, source, warehouse, "order_payments")


def staged_order_items(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the valid items and return the union of staged and rejected rows.

    ``reject_reason`` is null for a staged row, and otherwise the first of ``no_order_id``,
    ``bad_price`` and ``bad_freight`` that applies.
    """
    builders = get_staging_builders(open_tables(spark, source), ["order_items"])
    outputs = get_or_create_warehouse(spark, warehouse).replace_all(builders)
    all_items = union_by_name(
        [
            outputs["staging.order_items"],
            cast_raw_columns(outputs["audit.rejected_order_items"]),
        ]
    )
    return all_items.drop(COPIES)
