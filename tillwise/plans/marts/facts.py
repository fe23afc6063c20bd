"""Order-level totals and a sales cube over the main BI dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillwise.functions.exact import difference, exact_sum, evaluate_exact
from tillwise.functions.parsing import truncate_to_month, number
from tillwise.operators.rows import max_value_per_key
from tillwise.operators.skew import skew_aware_distinct
from tillwise.plans.sold_items import (
    get_categorized_sales,
    get_latest_delivered_orders,
    compute_order_totals,
    sales_total_aggs,
    sales_rollup_aggs,
    with_seller,
)
from tillwise.plans.staging.cleaning import get_clean_rows_by_order
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

# Allowed difference between the amounts paid and due, to account for installment rounding.
PAYMENT_TOLERANCE = 0.01


def order_fact(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate the items, payments and reviews of each delivered order.

    Each input is pre-aggregated by order. This avoids join fan-out and hot keys, and lets the
    joins reuse the partitioning of the aggregations.
    """
    raw = open_tables(spark, source)
    items = compute_order_totals(raw).select(
        "order_id",
        "items",
        col("revenue").alias("item_total"),
        col("freight").alias("freight_total"),
    )
    payments = (
        get_clean_rows_by_order(raw, "order_payments")
        .groupBy("order_id")
        .agg(
            count("*").alias("payments"), exact_sum("payment_value").alias("paid_total")
        )
    )
    reviews = (
        get_clean_rows_by_order(raw, "order_reviews")
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), avg("review_score").alias("avg_score"))
    )
    orders = (
        get_latest_delivered_orders(raw)
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
        .fillna(
            0,
            [
                "items",
                "item_total",
                "freight_total",
                "payments",
                "paid_total",
                "reviews",
            ],
        )
    )
    return get_or_create_warehouse(spark, warehouse).replace("marts.fact_order", orders)


def _sum_per_order(df: DataFrame, output_column: str, *columns: str) -> DataFrame:
    """Deduplicate rows and sum ``columns`` into one total per order, ignoring unparseable values."""

    def sum_or_zero(column: str) -> Column:
        return coalesce(exact_sum(number(column)), lit(0))

    deduplicated_df = skew_aware_distinct(df, "order_id").filter(isnotnull("order_id"))
    order_total = evaluate_exact(
        lambda *totals: sum(totals), *map(sum_or_zero, columns)
    )
    return deduplicated_df.groupBy("order_id").agg(order_total.alias(output_column))


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find the orders whose payments do not match their item prices plus freight.

    Returns one row per mismatched order. ``issue`` is overpaid or underpaid for a difference of
    more than a cent, and no_items or no_payment if one side is missing.
    """
    raw = open_tables(spark, source)
    amounts_due = _sum_per_order(raw["order_items"], "due", "price", "freight_value")
    amounts_paid = _sum_per_order(raw["order_payments"], "paid", "payment_value")
    discrepancy = difference("paid", "due")
    issue = (
        when(isnull("due"), "no_items")
        .when(isnull("paid"), "no_payment")
        .when(discrepancy > PAYMENT_TOLERANCE, "overpaid")
        .when(discrepancy < -PAYMENT_TOLERANCE, "underpaid")
    )
    return (
        amounts_due.join(amounts_paid, "order_id", "full")
        .withColumns({"difference": discrepancy, "issue": issue})
        .filter(isnotnull("issue"))
    )


def sales_cube(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate sales by every grouping set of month, category and seller state.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4 for month, 2 for category, 1 for
    state), which distinguishes subtotal nulls from unknown values. Each order belongs to one month,
    so even the distinct order count is additive across months: only four of the eight grouping
    sets have to be computed from the items.
    """
    raw = open_tables(spark, source)
    seller_states = max_value_per_key(raw["sellers"], "seller_id", "seller_state")
    sales = with_seller(get_categorized_sales(raw), raw, seller_states)
    dims = ["category", "seller_state"]
    monthly_totals = (
        sales.withColumn("month", truncate_to_month(col("purchased_at")))
        .groupingSets(
            [["month", *subset] for subset in (dims, dims[:1], dims[1:], [])],
            "month",
            *dims,
        )
        .agg(
            grouping_id().alias("subset"),
            count_distinct("order_id").alias("orders"),
            *sales_total_aggs(),
        )
    )
    measures = ["orders", "items", "revenue", "freight"]
    cube = (
        monthly_totals.groupingSets(
            [["month", "subset", *dims], ["subset", *dims]], "month", "subset", *dims
        )
        .agg(
            (grouping("month") * 4 + col("subset")).cast("int").alias("rolled_up"),
            F.sum("orders").alias("orders"),
            *sales_rollup_aggs(),
        )
        .select("rolled_up", "month", *dims, *measures)
    )
    return get_or_create_warehouse(spark, warehouse).replace("marts.sales_cube", cube)
