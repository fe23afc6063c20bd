"""Products flagged for pricing review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    when,
)

from tillwise.functions.exact import exact_sum, ratio
from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import temporary_table
from tillwise.plans.pricing.freight import freight_margins
from tillwise.plans.pricing.outliers import compute_category_fences
from tillwise.plans.sold_items import get_categorized_sales, get_one_star_flags
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

CATEGORY_LIMITS = "marts.pricing_review_category"
PRODUCT_REVIEW = "marts.pricing_review_product"


def category_limits(sales: DataFrame) -> DataFrame:
    """Compute the IQR fences and freight ratio used to review each category's products."""
    freight = freight_margins(sales).select(
        "category", "freight_ratio_pct", col("flagged").alias("high_freight")
    )
    return compute_category_fences(sales).join(freight, "category")


def review_products(sales: DataFrame, limits: DataFrame) -> DataFrame:
    """Compare each product's sales with the stored category limits. Requires a ``one_star`` column."""
    is_overpriced = col("price") > col("upper_fence")
    return (
        lookup_join(sales, limits, "category")
        .filter(isnotnull("product_id"))
        .groupBy("product_id", "category")
        .agg(
            count("*").alias("items"),
            exact_sum("price").alias("revenue"),
            ratio(exact_sum("price"), count("*")).alias("avg_price"),
            first("upper_fence").alias("upper_fence"),
            count_if(is_overpriced).alias("overpriced_items"),
            count_if(is_overpriced & col("one_star")).alias("overpriced_score1_items"),
            first("freight_ratio_pct").alias("freight_ratio_pct"),
            first("high_freight").alias("high_freight"),
        )
        .withColumn("needs_review", col("high_freight") | (col("overpriced_items") > 0))
    )


def resented_products(sales: DataFrame, fences: DataFrame) -> DataFrame:
    """Return products with at least one ``one_star`` sale priced above the stored upper fence."""
    is_flagged = col("one_star") & (col("price") > col("upper_fence"))
    return (
        lookup_join(sales, fences, "category")
        .filter(isnotnull("product_id"))
        .groupBy("product_id", "category", "upper_fence")
        .agg(
            count("*").alias("sold_items"),
            count_if(is_flagged).alias("flagged_items"),
            count_distinct(when(is_flagged, col("order_id"))).alias("flagged_orders"),
            F.max(when(is_flagged, col("price"))).alias("max_flagged_price"),
        )
        .filter("flagged_items > 0")
    )


def high_price_low_score_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """List products sold above the upper fence in an order with a one-star review.

    In these cases a high price may have hurt customer satisfaction. ``flagged_items`` counts those
    sales, and ``sold_items`` counts all of the product's sales.
    """
    raw = open_tables(spark, source)
    # Only one-star orders are counted, so the other order IDs do not need to be written.
    one_star_order_id = when(col("one_star"), col("order_id")).alias("order_id")
    items = get_categorized_sales(raw, get_one_star_flags(raw)).select(
        "product_id", "category", "price", "one_star", one_star_order_id
    )
    with temporary_table(items) as sales, temporary_table(
        compute_category_fences(sales)
    ) as fences:
        products = resented_products(sales, fences)
        return get_or_create_warehouse(spark, warehouse).replace(
            "marts.high_price_low_score_products", products
        )


def pricing_review_mart(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag each product that has overpriced sales or belongs to a high-freight category.

    The fences and freight ratios used are written to ``marts.pricing_review_category``.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    items = get_categorized_sales(raw, get_one_star_flags(raw)).select(
        "product_id", "category", "price", "freight_value", "one_star"
    )
    with temporary_table(items) as sales:
        limits = warehouse.replace(CATEGORY_LIMITS, category_limits(sales))
        return warehouse.replace(PRODUCT_REVIEW, review_products(sales, limits))
