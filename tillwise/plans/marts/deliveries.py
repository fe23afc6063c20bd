"""Delivery times, on-time performance and the effect of late deliveries on review scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    percentile,
    when,
)

from tillwise.functions.exact import ratio
from tillwise.functions.parsing import truncate_to_month
from tillwise.operators.joins import salted_join
from tillwise.operators.lineage import temporary_table
from tillwise.operators.rows import max_value_per_key
from tillwise.operators.skew import find_hot_keys
from tillwise.plans.sold_items import compute_avg_order_scores
from tillwise.plans.staging.cleaning import clean_rows
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

DELIVERY_PERFORMANCE = "marts.delivery_performance"
UNTIMED_DELIVERIES = "audit.untimed_deliveries"

_PURCHASED = "order_purchase_timestamp"
_DELIVERED = "order_delivered_customer_date"
_PROMISED = "order_estimated_delivery_date"


def _exclusion_reason() -> Column:
    """Return the reason an order is excluded from the delivery metrics, or null if it is valid."""
    return (
        when(isnull(_PURCHASED), "no_purchase_time")
        .when(isnull(_DELIVERED), "no_delivery_time")
        .when(isnull(_PROMISED), "no_estimate")
        .when(col(_DELIVERED) < col(_PURCHASED), "delivered_before_purchase")
    )


def _compute_delivery_performance(orders: DataFrame) -> DataFrame:
    """Aggregate delivery metrics by purchase month and customer state.

    Orders are pre-aggregated by delivery time in days, so the input to the exact percentiles is
    bounded by the date range rather than the order count.
    """
    is_late = col("late")
    median, p95 = (percentile("days", [0.5, 0.95], col("orders"))[i] for i in (0, 1))

    def mean_score(condition: Column) -> Column:
        return ratio(
            *(F.sum(when(condition, col(name))) for name in ("points", "scored"))
        )

    return (
        orders.groupBy(
            truncate_to_month(col(_PURCHASED)).alias("month"),
            "customer_state",
            datediff(_DELIVERED, _PURCHASED).alias("days"),
            (datediff(_DELIVERED, _PROMISED) > 0).alias("late"),
        )
        .agg(
            count("*").alias("orders"),
            F.sum("score").alias("points"),
            count("score").alias("scored"),
        )
        .groupBy("month", "customer_state")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(when(is_late, col("orders")).otherwise(0)).alias("late_orders"),
            median.alias("median_days"),
            p95.alias("p95_days"),
            mean_score(~is_late).alias("on_time_score"),
            mean_score(is_late).alias("late_score"),
        )
    )


def delivery_performance_mart(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute delivery times, late orders and review scores by purchase month and customer state.

    Times are in calendar days, and an order is late if it arrived after the estimated date.
    Delivered orders with missing or inconsistent timestamps are written to
    ``audit.untimed_deliveries`` instead.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    delivered_orders = clean_rows(raw, "orders").select(
        "order_id",
        "customer_id",
        _PURCHASED,
        _DELIVERED,
        _PROMISED,
        _exclusion_reason().alias("reason"),
    )
    customer_states = max_value_per_key(
        raw["customers"], "customer_id", "customer_state"
    )
    with temporary_table(
        delivered_orders.join(compute_avg_order_scores(raw), "order_id", "left")
    ) as orders:
        warehouse.replace(
            UNTIMED_DELIVERIES, orders.filter(isnotnull("reason")).drop("score")
        )
        valid_orders = orders.filter(isnull("reason"))
        orders_with_state = salted_join(
            valid_orders,
            customer_states,
            "customer_id",
            find_hot_keys(valid_orders, "customer_id"),
            "left",
        )
        return warehouse.replace(
            DELIVERY_PERFORMANCE, _compute_delivery_performance(orders_with_state)
        )
