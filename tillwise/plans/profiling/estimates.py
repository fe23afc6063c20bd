"""Approximate profiles from fixed-size sketches, for exploring tables too large to shuffle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    when,
)

from tillwise.operators.rows import count_copies, union_by_name
from tillwise.plans.profiling.completeness import list_raw_columns, aggregate_per_column
from tillwise.session import run_concurrently
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.tables import Source, open_tables

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Merge sketches in two stages, since one task cannot handle the sketches of a million partitions.
_NUM_MERGE_TASKS = 256

SKEW_PRONE_COLUMNS = {
    "seller_id": "order_items",
    "product_id": "order_items",
    "geolocation_zip_code_prefix": "geolocation",
    "customer_zip_code_prefix": "customers",
}


def approx_distinct_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each raw column's cardinality in one scan, shuffling only HyperLogLog sketches.

    Returns one row per table and column. ``filled`` is exact, and the estimate is usually within 2%.
    """
    raw = open_tables(spark, source)
    # Hash values first because the sketch would otherwise skip empty strings.
    sketch_sql = f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {SKETCH_BITS})"
    merge_bucket = spark_partition_id() % _NUM_MERGE_TASKS
    sketches = union_by_name(
        aggregate_per_column(
            raw[table], table, merge_bucket, filled="count({0})", sketch=sketch_sql
        )
        for table in RAW_COLUMNS
    )
    key_cols = ["table_name", "column_name"]
    merged_sketch = hll_union_agg("sketch")
    # Union even a single sketch so that the estimate does not depend on row order.
    estimate = least(
        hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)), F.sum("filled")
    )
    column_metrics = sketches.groupBy(key_cols).agg(
        F.sum("filled").alias("filled"), estimate.alias("approx_distinct")
    )
    return (
        list_raw_columns(spark)
        .drop("column_no")
        .join(column_metrics, key_cols, "left")
        .fillna(0)
    )


def _mask_infrequent_values(
    rows: DataFrame, column: str, min_share: float
) -> DataFrame:
    """Select a column's non-null values, then null out those that are not frequent-item candidates."""
    non_null_values = rows.select(column).dropna()
    candidates = non_null_values.freqItems([column], support=min_share / 2).first()[0]
    masked_value = when(col(column).isin(candidates), col(column))
    return non_null_values.select(
        lit(column).alias("column_name"), masked_value.alias("value")
    )


def approx_frequent_keys(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find sellers, products and zip prefixes that make up at least ``min_share`` of non-null values.

    The first scan keeps at most ``2 / min_share`` candidates per column, guaranteed to include every
    frequent value. The second scan counts only those candidates.
    """
    raw = open_tables(spark, source)
    tasks = {
        column: partial(_mask_infrequent_values, raw[table], column, min_share)
        for column, table in SKEW_PRONE_COLUMNS.items()
    }
    masked_values = union_by_name(run_concurrently(spark, tasks).values())
    return (
        count_copies(masked_values, "column_name", "value", name="approx_count")
        .withColumn(
            "filled", F.sum("approx_count").over(Window.partitionBy("column_name"))
        )
        .filter(isnotnull("value") & (col("approx_count") / col("filled") >= min_share))
        .select("column_name", "value", "filled", "approx_count")
    )
