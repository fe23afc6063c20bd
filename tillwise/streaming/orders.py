"""Streaming data quality checks and status counts for orders."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tillwise.operators.rows import create_literal_df
from tillwise.plans.loading.order_merge import OrderVersions
from tillwise.plans.profiling.shares import with_pct_of_total
from tillwise.plans.profiling.validity import invalid_timestamp_aggs
from tillwise.plans.thresholds import AS_OF
from tillwise.sources.schemas import DELIVERED, SCHEMAS
from tillwise.sources.tables import cast_raw_columns
from tillwise.sources.warehouse import (
    Warehouse,
    merge_running_totals,
    get_or_create_warehouse,
)
from tillwise.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    read_table_stream,
)

DAILY_QUALITY_TABLE = "audit.daily_order_quality"
STATUS_COUNTS_TABLE = "marts.order_status_counts"
STATUS_VERSIONS_TABLE = "staging.order_status_versions"


def stream_order_quality(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count missing values and invalid timestamps in incoming orders, per purchase date.

    The state holds one row per date, so no watermark is needed and late data is never dropped.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    missing_delivery_date = (col("order_status") == DELIVERED) & isnull(
        "order_delivered_customer_date"
    )
    daily_quality_df = (
        cast_raw_columns(read_table_stream(spark, source, "orders", pace))
        .groupBy(col("order_purchase_timestamp").cast("date").alias("purchase_date"))
        .agg(
            count("*").alias("total"),
            count_if(isnull("order_id") | isnull("customer_id")).alias("missing_ids"),
            count_if(missing_delivery_date).alias("missing_delivery_date"),
            *invalid_timestamp_aggs(as_of),
        )
    )

    def overwrite_daily_quality(batch_df: DataFrame, _batch_label: str) -> None:
        warehouse.expire(DAILY_QUALITY_TABLE)
        warehouse.replace(DAILY_QUALITY_TABLE, batch_df)

    return run_stream(
        daily_quality_df,
        overwrite_daily_quality,
        DAILY_QUALITY_TABLE,
        warehouse,
        pace,
        "complete",
    )


def stream_order_status(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain order counts per status from a stream of order updates.

    Each micro-batch looks up and upserts only the orders it contains, decrementing the old status's
    count and incrementing the new one's. Stale or duplicate versions are ignored.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    versions = OrderVersions(warehouse, STATUS_VERSIONS_TABLE)
    if not versions.exists():
        versions.start_from(create_literal_df(spark, [], SCHEMAS["orders"]))

    def update_status_counts(batch_df: DataFrame, batch_label: str) -> None:
        changed_df = versions.merge(batch_df, batch_label)
        increments_df = changed_df.selectExpr("order_status", "1 AS total")
        decrements_df = changed_df.filter("replaced IS NOT NULL").selectExpr(
            "replaced.order_status", "-1"
        )
        counts_df = merge_running_totals(
            warehouse,
            STATUS_COUNTS_TABLE,
            increments_df.union(decrements_df),
            ["order_status"],
        )
        warehouse.replace(
            STATUS_COUNTS_TABLE, counts_df.filter("total > 0"), batch_label
        )

    updates_df = read_table_stream(spark, source, "order_updates", pace)
    return with_pct_of_total(
        run_stream(
            updates_df, update_status_counts, STATUS_COUNTS_TABLE, warehouse, pace
        )
    )
