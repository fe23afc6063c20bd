"""Seller concentration and price comparisons between competing sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit

from tillwise.functions.exact import difference, exact_ratio, exact_sum, percent, ratio
from tillwise.operators.lineage import materialize
from tillwise.operators.ranking import (
    with_range_blocks,
    rank_within_groups,
    with_running_totals,
)
from tillwise.operators.rows import grand_total, max_value_per_key, top_by_measure
from tillwise.operators.skew import find_hot_keys
from tillwise.plans.sold_items import (
    get_categorized_sales,
    sales_total_aggs,
    sold_items,
    sales_rollup_aggs,
)
from tillwise.sources.tables import Source, Tables, open_tables


def _aggregate_by_seller(sales: DataFrame, *keys: str) -> DataFrame:
    valid_sales = sales.dropna(subset=[*keys, "seller_id"])
    return valid_sales.groupBy(*keys, "seller_id").agg(*sales_total_aggs())


def rank_sellers(sales: DataFrame) -> DataFrame:
    """Rank all sellers by revenue with their cumulative share, avoiding a single-partition sort."""
    sort_order = [desc("revenue"), asc("seller_id")]
    sellers = with_range_blocks(_aggregate_by_seller(sales).drop("freight"), sort_order)
    sellers_with_counter = sellers.withColumn("seller", lit(1))
    return with_running_totals(
        sellers_with_counter, [], sort_order, ["seller", "revenue"]
    ).select(
        "seller_id",
        "items",
        "revenue",
        ratio("revenue", "items").alias("avg_price"),
        col("seller_running").alias("revenue_rank"),
        percent("revenue", "revenue_total").alias("share_pct"),
        percent("revenue_running", "revenue_total").alias("cumulative_share_pct"),
    )


def seller_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sellers by revenue with their cumulative share.

    Shows how much revenue comes from the top sellers. Ties are broken by ID, so ranks are unique.
    """
    return rank_sellers(sold_items(open_tables(spark, source)))


def concentration_by_category(sales: DataFrame) -> DataFrame:
    """Compute each category's Herfindahl-Hirschman index and compare its top seller with the rest."""
    revenue = col("revenue")
    top_seller = col("top")
    others_avg_price = ratio(
        difference(revenue, top_seller["revenue"]), col("items") - top_seller["items"]
    )
    return (
        _aggregate_by_seller(sales, "category")
        .groupBy("category")
        .agg(
            count("*").alias("sellers"),
            F.sum("items").alias("items"),
            exact_sum(revenue).alias("revenue"),
            F.sum(F.pow(revenue, 2)).alias("squares"),
            top_by_measure("seller_id", "revenue", "items").alias("top"),
        )
        .select(
            "category",
            "sellers",
            "revenue",
            (col("squares") / F.pow(revenue, 2) * 100**2).alias("hhi"),
            top_seller["seller_id"].alias("top_seller_id"),
            percent(top_seller["revenue"], revenue).alias("top_share_pct"),
            ratio(top_seller["revenue"], top_seller["items"]).alias("top_avg_price"),
            others_avg_price.alias("others_avg_price"),
        )
    )


def category_seller_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure seller concentration in each category and compare its top seller with the rest.

    ``hhi`` is the sum of the sellers' squared percentage shares: 10,000 for a single seller. A
    top seller that charges more than the others has pricing power.
    """
    return concentration_by_category(get_categorized_sales(open_tables(spark, source)))


def concentration_by_state(sales: DataFrame, raw: Tables) -> DataFrame:
    """Aggregate seller counts and sales by state, grouping unknown states under null."""
    state_totals = materialize(
        _aggregate_by_seller(sales)
        .join(
            max_value_per_key(raw["sellers"], "seller_id", "seller_state"),
            "seller_id",
            "left",
        )
        .groupBy("seller_state")
        .agg(
            count("*").alias("sellers"),
            *sales_rollup_aggs(),
        )
    )
    return state_totals.select(
        "seller_state",
        "sellers",
        "items",
        "revenue",
        percent("revenue", grand_total(state_totals, "revenue")).alias(
            "revenue_share_pct"
        ),
        ratio("revenue", "items").alias("avg_price"),
        percent("freight", "revenue").alias("freight_ratio_pct"),
    )


def seller_state_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Report marketplace revenue share and pricing metrics by seller state."""
    raw = open_tables(spark, source)
    return concentration_by_state(sold_items(raw), raw)


def rank_offers(sales: DataFrame) -> DataFrame:
    """Rank sellers by mean price within each product that has multiple sellers."""
    offers = materialize(
        _aggregate_by_seller(sales, "product_id").select(
            "product_id",
            "seller_id",
            "items",
            exact_ratio("revenue", "items").alias("mean"),
        )
    )
    return (
        rank_within_groups(
            offers, "product_id", "mean", find_hot_keys(offers, "product_id")
        )
        .filter("group_size > 1")
        .select(
            "product_id",
            "seller_id",
            "items",
            col("mean").alias("avg_price"),
            col("group_size").alias("sellers"),
            col("group_min").alias("lowest_avg_price"),
            ratio("mean", "group_min").alias("price_index"),
            col("rank").alias("price_rank"),
        )
    )


def seller_price_position(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the prices that competing sellers charged for the same product.

    Returns one row per product and seller, for products with multiple sellers. ``price_index`` is
    the seller's mean price divided by the product's lowest mean price. Ties share a rank.
    """
    return rank_offers(sold_items(open_tables(spark, source)))
