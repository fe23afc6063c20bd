"""Resumable end-to-end refresh from staged CSV files to the category mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, count_distinct, xxhash64

from tillwise.functions.exact import exact_sum, percent
from tillwise.operators.joins import salted_join
from tillwise.operators.skew import find_hot_keys
from tillwise.plans.loading.raw_layer import LOAD_HISTORY, load_files
from tillwise.plans.profiling.run import LOAD_CHECKS
from tillwise.plans.sold_items import with_category
from tillwise.plans.staging.build import get_staging_builders
from tillwise.sources import catalog
from tillwise.sources.csv_files import split_staged_files
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

CATEGORY_MART = "marts.category_sales"


def _fingerprint_files(files: DataFrame) -> str:
    """Return a fingerprint that changes when a file is added, removed or modified."""
    file_hash = xxhash64("file_name", "target_table", "arrived_at", "content")
    file_count, digest = files.agg(count("*"), F.hex(bit_xor(file_hash))).first()
    return f"stage-{file_count}-{digest or 0}"


def _aggregate_category_sales(staging: Tables) -> DataFrame:
    items = staging["order_items"]
    delivered_orders = staging["orders"].select("order_id")
    categories = staging["products"].select("product_id", "category")
    sales = salted_join(
        items, delivered_orders, "order_id", find_hot_keys(items, "order_id")
    )
    return (
        with_category(sales, categories, find_hot_keys(items, "product_id"))
        .groupBy("category")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count("*").alias("total_items"),
            exact_sum("price").alias("total_revenue"),
            percent(exact_sum("freight_value"), exact_sum("price")).alias(
                "freight_ratio_pct"
            ),
        )
    )


def warehouse_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run setup, the raw load, quality checks and staging, then build the category mart.

    Returns one row per category with sales: its orders, items, revenue and freight ratio.

    Each table is labelled with the fingerprint of its input files. After an interruption, a rerun
    skips completed tables; if the files have changed, it rebuilds them all. The new tables are
    published to the catalog only after all of them have been written.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    files = open_tables(spark, source)["stage_files"]
    label = _fingerprint_files(files)

    catalog.create_namespaces(warehouse)
    load_targets = [LOAD_HISTORY, *(f"raw.{table}" for table in RAW_COLUMNS)]
    if not all(label in warehouse.labels(table) for table in load_targets):
        load_files(split_staged_files(files), partial(warehouse.replace, label=label))
    raw = warehouse.layer("raw")
    checks = {
        f"audit.{check.__name__}": partial(check, spark, raw) for check in LOAD_CHECKS
    }
    warehouse.replace_all(checks, label)
    warehouse.replace_all(get_staging_builders(raw, RAW_COLUMNS), label)
    mart = warehouse.replace(
        CATEGORY_MART, _aggregate_category_sales(warehouse.layer("staging")), label
    )
    catalog.publish_tables(warehouse)
    return mart
