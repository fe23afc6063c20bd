"""A sales mart maintained incrementally from later order exports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_date

from tillwise.functions.parsing import truncate_to_month, timestamp
from tillwise.operators.lookup import cluster_by_bucket, rows_for
from tillwise.operators.rows import sum_of
from tillwise.operators.skew import find_hot_keys
from tillwise.plans.loading.order_merge import OrderVersions
from tillwise.plans.sold_items import (
    get_product_categories,
    sales_total_aggs,
    get_valid_items,
    with_category,
)
from tillwise.sources.schemas import DELIVERED
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import (
    DEFAULT_LABEL,
    Warehouse,
    merge_running_totals,
    get_or_create_warehouse,
)

SALES_MART = "marts.category_month_sales"
MART_CHANGES = "audit.category_month_sales_changes"
MART_ORDERS = "staging.sales_mart_orders"
ORDER_CATEGORIES = "staging.order_category_totals"

UPDATE_BATCHES = 3

_GROUP_KEYS = ["month", "category"]
_MEASURES = ("orders", "items", "revenue", "freight")


def _compute_order_category_totals(raw: Tables) -> DataFrame:
    """Compute the totals each order contributes per category while its status is delivered."""
    hot_products = find_hot_keys(raw["order_items"], "product_id")
    items = with_category(
        get_valid_items(raw), get_product_categories(raw), hot_products
    )
    totals = items.groupBy("order_id", "category").agg(*sales_total_aggs())
    return totals.withColumn("orders", lit(1).cast("long"))


def _to_signed_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return delivered order versions with their purchase month and ``sign`` (1 adds, -1 retracts)."""
    month = truncate_to_month(timestamp("order_purchase_timestamp")).alias("month")
    delivered_versions = versions.filter(col("order_status") == DELIVERED)
    return delivered_versions.select("order_id", month, lit(sign).alias("sign"))


def _aggregate_deltas(deltas: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum the signed order totals by month and category.

    An order belongs to one month at a time, so even the distinct order count is additive.
    """
    signed_totals = totals.join(deltas, "order_id").withColumns(
        {name: col(name) * col("sign") for name in _MEASURES}
    )
    return signed_totals.groupBy(_GROUP_KEYS).agg(
        *(sum_of(signed_totals, name).alias(name) for name in _MEASURES)
    )


def _apply_latest_versions(warehouse: Warehouse) -> None:
    """Apply the latest order merge to the mart, unless the mart already has that merge's label."""
    label = warehouse.labels(MART_ORDERS)[-1]
    if label == DEFAULT_LABEL or label in warehouse.labels(SALES_MART):
        return
    changed_orders = warehouse.read_part(MART_ORDERS, label)
    deltas = _to_signed_deltas(changed_orders, 1).union(
        _to_signed_deltas(changed_orders.select("order_id", "replaced.*"), -1)
    )
    with rows_for(
        warehouse.read(ORDER_CATEGORIES), changed_orders, "order_id"
    ) as totals:
        net_deltas = _aggregate_deltas(deltas, totals).filter(
            " OR ".join(f"{m} != 0" for m in _MEASURES)
        )
        changes = warehouse.append(
            MART_CHANGES, net_deltas.withColumn("batch", lit(label)), label
        )
    updated_totals = merge_running_totals(
        warehouse, SALES_MART, changes.drop("batch"), _GROUP_KEYS
    )
    warehouse.replace(SALES_MART, updated_totals.filter("items > 0"), label)


def _split_by_export_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the updates by export date into chronological batches of roughly equal size."""
    export_day = unix_date(col("exported_at").cast("date"))
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    (cutoffs,) = updates.agg(percentile_approx(export_day, quantiles)).first()
    batch_index = sum(
        ((export_day > cutoff).cast("int") for cutoff in (cutoffs or [])[:-1]), lit(0)
    )
    return [updates.filter(batch_index == batch) for batch in range(num_batches)]


def incremental_sales_mart(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    batches: int = UPDATE_BATCHES,
) -> DataFrame:
    """Update sales by month and category incrementally as orders are delivered, cancelled or redated.

    The first run builds the mart from the raw orders and snapshots each order's items. Each update
    batch then retracts the totals of the superseded versions and adds those of the new ones. The
    deltas are logged to ``audit.category_month_sales_changes``. An interrupted run is completed by
    the next one, and replaying an update is idempotent.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    versions = OrderVersions(warehouse, MART_ORDERS)
    if not warehouse.exists(SALES_MART):
        totals = warehouse.replace(
            ORDER_CATEGORIES,
            cluster_by_bucket(_compute_order_category_totals(raw), "order_id"),
        )
        versions.start_from(raw["orders"])
        warehouse.replace(
            SALES_MART,
            _aggregate_deltas(_to_signed_deltas(versions.current(), 1), totals),
        )
    _apply_latest_versions(warehouse)
    for updates in _split_by_export_time(raw["order_updates"], batches):
        versions.merge(updates, uuid.uuid4().hex)
        _apply_latest_versions(warehouse)
    return warehouse.read(SALES_MART)
