"""Price and revenue analysis by payment type."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from tillwise.functions.exact import exact_sum, percent, ratio
from tillwise.operators.lineage import materialize_result, temporary_table
from tillwise.operators.quantiles import compute_medians
from tillwise.operators.rows import top_by_measure
from tillwise.plans.sold_items import get_categorized_sales
from tillwise.plans.staging.cleaning import get_clean_rows_by_order
from tillwise.sources.schemas import VOUCHER
from tillwise.sources.tables import Source, Tables, open_tables

UNKNOWN_SEGMENT = "unknown"


def compute_payment_mix(raw: Tables) -> DataFrame:
    """Compute the payment mix, returning one row per order with a defined payment.

    ``segment`` is the payment type with the highest total, and ``voucher_share`` is the fraction
    paid by voucher. For that fraction, a payment type with a net refund counts as zero.
    """
    amount_received = greatest("paid", lit(0))
    voucher_amount = when(col("payment_type") == VOUCHER, amount_received)
    return (
        get_clean_rows_by_order(raw, "order_payments")
        .groupBy("order_id", "payment_type")
        .agg(exact_sum("payment_value").alias("paid"))
        .groupBy("order_id")
        .agg(
            top_by_measure("payment_type", "paid")["payment_type"].alias("segment"),
            ratio(exact_sum(voucher_amount), exact_sum(amount_received)).alias(
                "voucher_share"
            ),
        )
    )


def segment_prices(sales: DataFrame) -> DataFrame:
    """Compute price statistics per category and ``segment`` from materialized sales."""
    keys = ["category", "segment"]
    sales = sales.fillna({"segment": UNKNOWN_SEGMENT})
    totals = sales.groupBy(*keys).agg(
        count_distinct("order_id").alias("orders"),
        count("*").alias("items"),
        exact_sum("price").alias("revenue"),
    )
    category_revenue = exact_sum("revenue", over=Window.partitionBy("category"))
    return totals.join(compute_medians(sales, keys, "price"), keys).select(
        *keys,
        "orders",
        "items",
        "revenue",
        ratio("revenue", "items").alias("avg_price"),
        col("median").alias("median_price"),
        percent("revenue", category_revenue).alias("revenue_share_pct"),
    )


def payment_segment_pricing(spark: SparkSession, source: Source) -> DataFrame:
    """Compare prices within each category by the order's primary payment type.

    Returns one row per category and segment, where the segment is the order's highest-value payment
    type, or unknown. Lower prices in a segment suggest price-sensitive customers.
    """
    raw = open_tables(spark, source)
    items = get_categorized_sales(raw, compute_payment_mix(raw))
    with temporary_table(
        items.select("category", "segment", "order_id", "price")
    ) as sales:
        return materialize_result(partial(segment_prices, sales))


def voucher_impact(sales: DataFrame) -> DataFrame:
    """Compute voucher-funded revenue per category from each sale's ``voucher_share``."""
    price = col("price")
    voucher_share = coalesce("voucher_share", lit(0.0))
    revenue = exact_sum(price)
    voucher_revenue = F.sum(price * voucher_share)
    return sales.groupBy("category").agg(
        count("*").alias("items"),
        count_if(voucher_share > 0).alias("voucher_items"),
        revenue.alias("revenue"),
        voucher_revenue.alias("voucher_revenue"),
        percent(voucher_revenue, revenue).alias("voucher_revenue_pct"),
        avg(when(voucher_share > 0, price)).alias("avg_price_with_voucher"),
        avg(when(voucher_share == 0, price)).alias("avg_price_without_voucher"),
    )


def category_voucher_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report the share of each category's revenue that was paid with vouchers.

    Vouchers are mostly promotional, so this revenue overstates the margin. An order's voucher
    amount is allocated to its items in proportion to their prices.
    """
    raw = open_tables(spark, source)
    return voucher_impact(get_categorized_sales(raw, compute_payment_mix(raw)))
