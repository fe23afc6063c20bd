"""Streaming sales metrics and price alerts for order items."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tillwise.functions.exact import exact_sum, ratio
from tillwise.functions.parsing import truncate_to_month, number
from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import temporary_table
from tillwise.operators.lookup import cluster_by_bucket, rows_for
from tillwise.operators.quantiles import count_amounts, fence_side, compute_iqr_fences
from tillwise.operators.rows import row_digest
from tillwise.plans.sold_items import (
    get_latest_delivered_orders,
    get_product_categories,
    with_category,
)
from tillwise.plans.staging.rules import is_accepted
from tillwise.sources.tables import open_tables, cast_item_amounts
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

MONTHLY_SALES_TABLE = "marts.monthly_sales"
ORDER_MONTHS_TABLE = "staging.order_months"
ALERT_CATEGORIES_TABLE = "staging.alert_categories"
ALERT_BOUNDS_TABLE = "marts.alert_fences"
PRICE_ALERTS_TABLE = "marts.price_alerts"
ITEMS_WITHOUT_BOUNDS_TABLE = "audit.unfenced_items"

_ALERT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "category",
    "price",
)


def _deduplicate_items_and_orders(items: DataFrame) -> DataFrame:
    """Return a stream with one row per new item (with its price) and per new order (null price).

    Duplicates can arrive arbitrarily late, so the state keeps a row hash for every item. This uses
    an aggregation rather than ``dropDuplicates`` because partial aggregation combines duplicates of
    hot rows or orders before the shuffle. A row is new if first and last seen in the same batch.
    """
    item_key = struct(
        row_digest(*items.columns).alias("digest"), number("price").alias("price")
    )
    return (
        items.filter(is_accepted("order_items"))
        .select("order_id", inline(array(item_key, lit(None))))
        .withColumn("batch_time", current_timestamp())
        .groupBy("order_id", "digest", "price")
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first_seen = last_seen")
        .select("order_id", "price")
    )


def stream_monthly_sales(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update sales per purchase month, handling late and duplicate items.

    Writes one row per month to ``marts.monthly_sales``. Exact duplicates are counted once.

    The order-to-month lookup is rebuilt at startup, and each batch looks up only its own orders. An
    order marked delivered after its first item arrived is not counted, nor are those earlier items.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    orders = get_latest_delivered_orders(open_tables(spark, source)).dropna()
    purchase_months = orders.select(
        "order_id", truncate_to_month(col("purchased_at")).alias("month")
    )
    order_months = warehouse.replace(
        ORDER_MONTHS_TABLE, cluster_by_bucket(purchase_months, "order_id")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        order_totals = batch_df.groupBy("order_id").agg(
            count_if(isnull("price")).alias("total_orders"),
            count("price").alias("total_items"),
            exact_sum("price").alias("total_revenue"),
        )
        # Materializing the batch commits the streaming state, even when the batch is a replay.
        with (
            temporary_table(order_totals) as increments,
            rows_for(order_months, increments, "order_id") as batch_months,
        ):
            changes = batch_months.join(increments, "order_id").drop("order_id")
            totals = merge_running_totals(
                warehouse, MONTHLY_SALES_TABLE, changes, ["month"]
            )
            monthly_sales = totals.withColumn(
                "avg_price", ratio("total_revenue", "total_items")
            )
            warehouse.replace(MONTHLY_SALES_TABLE, monthly_sales, label)

    deduplicated = _deduplicate_items_and_orders(
        read_table_stream(spark, source, "order_items", pace)
    )
    return run_stream(
        deduplicated,
        process_batch,
        MONTHLY_SALES_TABLE,
        warehouse,
        pace,
        "update",
        large_state=True,
    )


def stream_price_alerts(
    spark: SparkSession,
    source: str | os.PathLike,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert for each incoming item priced outside its category's IQR bounds.

    Appends one row per alert to ``marts.price_alerts``. Items whose category has no bounds cannot
    be checked and are written to ``audit.unfenced_items``.

    Bounds are computed by the first run that finds any prices and reused by later runs. The product
    category lookup is rebuilt at startup, and each batch looks up only its own products.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    clustered_categories = cluster_by_bucket(get_product_categories(raw), "product_id")
    categories = warehouse.replace(ALERT_CATEGORIES_TABLE, clustered_categories)
    if (
        not warehouse.exists(ALERT_BOUNDS_TABLE)
        or warehouse.read(ALERT_BOUNDS_TABLE).isEmpty()
    ):
        prices = count_amounts(
            with_category(raw["order_items"], categories), ["category"], "price"
        )
        warehouse.replace(
            ALERT_BOUNDS_TABLE, compute_iqr_fences(prices, ["category"], "price")
        )
    bounds = warehouse.read(ALERT_BOUNDS_TABLE)

    def process_batch(items: DataFrame, label: str) -> None:
        with (
            temporary_table(items.select("product_id").distinct()) as product_ids,
            rows_for(categories, product_ids, "product_id") as batch_categories,
        ):
            priced_items = with_category(
                cast_item_amounts(items).dropna(subset="price"), batch_categories
            )
            direction = fence_side("price").alias("direction")
            checked_items = lookup_join(
                priced_items, bounds, "category", "left"
            ).select(*_ALERT_COLUMNS, "lower_fence", "upper_fence", direction)
            without_bounds = checked_items.filter(isnull("lower_fence")).select(
                *_ALERT_COLUMNS
            )
            warehouse.append(ITEMS_WITHOUT_BOUNDS_TABLE, without_bounds, label)
            warehouse.append(
                PRICE_ALERTS_TABLE, checked_items.filter(isnotnull("direction")), label
            )

    item_stream = read_table_stream(spark, source, "order_items", pace)
    return run_stream(item_stream, process_batch, PRICE_ALERTS_TABLE, warehouse, pace)
