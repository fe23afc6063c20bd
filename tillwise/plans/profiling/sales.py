"""Profile revenue, freight and price outliers in the raw order items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc_nulls_last,
    isnull,
    lit,
    when,
)

from tillwise.functions.exact import (
    exact_sum,
    round_amount,
    rounded_percent,
    rounded_ratio,
    exact_multiply,
)
from tillwise.functions.statistics import deviation_bounds, weighted_count
from tillwise.operators.joins import null_safe_lookup_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import COPIES, count_copies, grand_total
from tillwise.plans.profiling.item_totals import (
    CATEGORY,
    SELLER,
    count_category_prices,
    category_totals,
    aggregate_items,
    compute_seller_totals,
)
from tillwise.sources.tables import Source, Tables, open_tables


def top_categories(report: DataFrame, measure: str, top: int) -> DataFrame:
    """Return the top categories by ``measure``, breaking ties by name for deterministic results."""
    return report.orderBy(desc_nulls_last(measure), asc_nulls_last(CATEGORY)).limit(top)


def revenue_ranking(totals: DataFrame, top: int = 20) -> DataFrame:
    """Build a report of the top categories by revenue from the category totals."""
    report = totals.select(
        CATEGORY,
        "total_orders",
        "total_items",
        rounded_ratio("revenue", "prices").alias("avg_price"),
        round_amount("min_price").alias("min_price"),
        round_amount("max_price").alias("max_price"),
        round_amount("revenue").alias("total_revenue"),
        rounded_ratio("freight", "freights").alias("avg_freight"),
    )
    return top_categories(report, "total_revenue", top)


def freight_ranking(totals: DataFrame, top: int = 20) -> DataFrame:
    """Build a report of the top categories by mean freight as a percentage of mean price."""
    ratio_of_means = rounded_percent(
        exact_multiply("freight", "prices"), exact_multiply("revenue", "freights")
    )
    report = totals.select(
        CATEGORY,
        "total_items",
        rounded_ratio("revenue", "prices").alias("avg_price"),
        rounded_ratio("freight", "freights").alias("avg_freight"),
        ratio_of_means.alias("freight_price_ratio_pct"),
    )
    return top_categories(report, "freight_price_ratio_pct", top)


def summarize_price_outliers(price_counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute price statistics and outlier counts per category from price frequencies.

    ``bounds`` holds ``lower_bound``, ``upper_bound`` and any other per-category statistics. Prices
    are compared with the unrounded bounds, which are rounded only in the output.
    """
    stat_columns = [name for name in bounds.columns if name != CATEGORY]

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, col(COPIES)).otherwise(0))

    price = col("price")
    avg_price = rounded_ratio(exact_sum(price, COPIES), weighted_count(price, COPIES))
    return (
        null_safe_lookup_join(price_counts, materialize(bounds), [CATEGORY], "left")
        .groupBy(CATEGORY)
        .agg(
            F.sum(COPIES).alias("item_rows"),
            F.sum("numbered").alias("numbered"),
            avg_price.alias("avg_price"),
            round_amount(F.min(price)).alias("min_price"),
            round_amount(F.max(price)).alias("max_price"),
            *(round_amount(F.max(name)).alias(name) for name in stat_columns),
            weighted_count_if(price > col("upper_bound")).alias("outliers_above"),
            weighted_count_if(price < col("lower_bound")).alias("outliers_below"),
        )
    )


def category_revenue_top20(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top 20 categories by revenue, treating uncategorized items as one category.

    Includes orders of every status. The minimum and maximum price are reported alongside the mean
    to show the spread within each category.
    """
    return revenue_ranking(
        category_totals(open_tables(spark, source), named_only=False)
    )


def freight_ratio_top20(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top 20 categories by freight-to-price ratio.

    The ratio is mean freight as a percentage of mean price, so cheap items cannot inflate it as
    they would a mean of ratios.
    """
    return freight_ranking(
        category_totals(open_tables(spark, source), named_only=False)
    )


def _revenue_sort_order() -> list[Column]:
    return [desc_nulls_last("total_revenue"), *map(asc_nulls_last, SELLER)]


def rank_sellers_by_revenue(raw: Tables, top: int) -> DataFrame:
    """Return the top sellers by revenue, with their revenue share.

    Both the ranking and the share cover only sellers present in the sellers table.
    """
    seller_totals = materialize(compute_seller_totals(raw))
    report = seller_totals.select(
        *SELLER,
        "total_items",
        round_amount("revenue").alias("total_revenue"),
        rounded_ratio("revenue", "prices").alias("avg_price"),
        rounded_percent("revenue", grand_total(seller_totals, "revenue")).alias(
            "revenue_share_pct"
        ),
    )
    return report.orderBy(_revenue_sort_order()).limit(top)


def top_sellers(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Rank the top sellers by revenue, with their order count and share of total revenue.

    Distinct orders are counted only for the top sellers to avoid shuffling the other sellers' rows.
    """
    raw = open_tables(spark, source)
    ranked_sellers = rank_sellers_by_revenue(raw, top)
    order_counts = (
        raw["order_items"]
        .join(broadcast(ranked_sellers), "seller_id", "semi")
        .groupBy("seller_id")
        .agg(count_distinct("order_id").alias("total_orders"))
    )
    return (
        ranked_sellers.join(broadcast(order_counts), "seller_id", "left")
        .select(*SELLER, "total_orders", *ranked_sellers.columns[len(SELLER) :])
        .fillna({"total_orders": 0})
        .orderBy(_revenue_sort_order())
    )


def uncategorized_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the item count and revenue of uncategorized products.

    All count columns count items, regardless of their names. A product with no sales counts as one
    item.
    """
    raw = open_tables(spark, source)
    copies = col(COPIES)
    is_uncategorized = col("unnamed")
    product_totals = (
        count_copies(raw["products"], "product_id", isnull(CATEGORY).alias("unnamed"))
        .join(aggregate_items(raw["order_items"], "product_id"), "product_id", "left")
        .select(
            is_uncategorized,
            (copies * coalesce("item_rows", lit(1))).alias("item_rows"),
            (copies * col("prices")).alias("prices"),
            exact_multiply("revenue", copies).alias("revenue"),
        )
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)))

    def avg_price_if(condition: Column) -> Column:
        revenue = exact_sum(when(condition, col("revenue")))
        return rounded_ratio(revenue, sum_if("prices", condition))

    total_count = coalesce(F.sum("item_rows"), lit(0))
    uncategorized_count = coalesce(sum_if("item_rows", is_uncategorized), lit(0))
    uncategorized_revenue = exact_sum(
        when(is_uncategorized, col("revenue")).otherwise(0)
    )
    return product_totals.agg(
        total_count.alias("total_products"),
        uncategorized_count.alias("no_category"),
        rounded_percent(uncategorized_count, total_count).alias("no_category_pct"),
        avg_price_if(is_uncategorized).alias("avg_price_no_category"),
        avg_price_if(~is_uncategorized).alias("avg_price_with_category"),
        uncategorized_count.alias("total_items_no_category"),
        round_amount(uncategorized_revenue).alias("revenue_no_category"),
    )


def price_outliers_stddev(
    spark: SparkSession, source: Source, top: int = 20
) -> DataFrame:
    """Rank categories by the number of prices more than two standard deviations above their mean.

    Prices are skewed, so the lower bound is usually negative. ``price_outliers_iqr`` is more
    robust.
    """
    price_counts = materialize(
        count_category_prices(open_tables(spark, source), named_only=False)
    )
    bounds = price_counts.groupBy(CATEGORY).agg(*deviation_bounds("price", COPIES))
    report = summarize_price_outliers(price_counts, bounds).select(
        CATEGORY,
        col("numbered").alias("total_items"),
        "avg_price",
        col("stddev").alias("stddev_price"),
        "min_price",
        "max_price",
        "lower_bound",
        "upper_bound",
        "outliers_above",
        "outliers_below",
    )
    return top_categories(report, "outliers_above", top)
