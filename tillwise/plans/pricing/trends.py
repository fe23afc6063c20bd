"""Prices and demand over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    explode,
    isnotnull,
    lag,
    lit,
    log,
    map_from_entries,
    max_by,
    month,
    sequence,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from tillwise.functions.exact import exact_ratio, exact_sum, ratio
from tillwise.functions.statistics import has_variation
from tillwise.plans.sold_items import (
    get_categorized_sales,
    product_months,
    sales_total_aggs,
)
from tillwise.sources.tables import Source, open_tables

MONTHS_PER_YEAR = 12


def _month_over_month_change(*keys: str) -> Column:
    """Divide the mean price by the previous calendar month's; null if that month had no sales."""
    month_window = Window.partitionBy(*keys).orderBy("month")
    avg_price = ratio("revenue", "items")
    is_consecutive = add_months(lag("month").over(month_window), 1) == col("month")
    return when(is_consecutive, avg_price / lag(avg_price).over(month_window))


def price_changes(cells: DataFrame) -> DataFrame:
    """Compute month-over-month price changes per category from monthly product totals."""
    product_price_ratio = when(
        isnotnull("product_id"), _month_over_month_change("product_id")
    )
    return (
        cells.withColumn("change", product_price_ratio)
        .groupBy("category", "month")
        .agg(
            F.sum("items").alias("items"),
            exact_sum("revenue").alias("revenue"),
            count("change").alias("matched_products"),
            exp(avg(log("change"))).alias("like_for_like_ratio"),
        )
        .select(
            "category",
            "month",
            "items",
            ratio("revenue", "items").alias("avg_price"),
            _month_over_month_change("category").alias("price_ratio"),
            "matched_products",
            "like_for_like_ratio",
        )
    )


def category_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Track each category's prices month over month.

    ``price_ratio`` is also affected by product mix. ``like_for_like_ratio`` is the Jevons
    index of the products sold in both months, so it reflects only their price changes.
    """
    return price_changes(
        product_months(get_categorized_sales(open_tables(spark, source)))
    )


def season_indexes(sales: DataFrame) -> DataFrame:
    """Compute twelve seasonal indexes per category: monthly revenue relative to an average month."""
    month_entry = struct("month_of_year", struct("items", "revenue"))
    categories = (
        sales.filter(isnotnull("purchased_at"))
        .groupBy("category", month("purchased_at").alias("month_of_year"))
        .agg(*sales_total_aggs())
        .groupBy("category")
        .agg(
            map_from_entries(collect_list(month_entry)).alias("months"),
            exact_sum("revenue").alias("yearly"),
            max_by("month_of_year", struct("revenue", -col("month_of_year"))).alias(
                "peak"
            ),
        )
    )
    month_totals = try_element_at("months", "month_of_year")
    revenue = coalesce(month_totals["revenue"], lit(0))
    all_months = explode(sequence(lit(1), lit(MONTHS_PER_YEAR)))
    return categories.withColumn("month_of_year", all_months).select(
        "category",
        "month_of_year",
        coalesce(month_totals["items"], lit(0)).alias("items"),
        revenue.alias("revenue"),
        ratio(revenue, month_totals["items"]).alias("avg_price"),
        ratio(revenue * MONTHS_PER_YEAR, "yearly").alias("season_index"),
        (col("month_of_year") == col("peak")).alias("is_peak"),
    )


def category_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Index each category's revenue by calendar month across all years and flag the peak month.

    Returns twelve rows per category. A ``season_index`` of 1 is an average month; higher values
    indicate months in which demand may support a higher price.
    """
    return season_indexes(get_categorized_sales(open_tables(spark, source)))


def category_elasticities(cells: DataFrame) -> DataFrame:
    """Estimate the slope of log units on log price per category from monthly product totals.

    Each product is centered on its own means (product fixed effects), so the slope reflects changes
    in a product's price rather than cheap products outselling expensive ones.
    """
    log_price = log("mean")
    log_units = log("items")
    weight = col("cells")
    slope = try_divide(
        F.sum(weight * col("covariance")), F.sum(weight * col("variance"))
    )
    return (
        cells.filter(isnotnull("product_id"))
        .withColumn("mean", exact_ratio("revenue", "items"))
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("cells"),
            covar_pop(log_price, log_units).alias("covariance"),
            var_pop(log_price).alias("variance"),
            has_variation("mean").alias("repriced"),
        )
        .filter("repriced")
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            F.sum(weight).alias("cells"),
            F.round(slope, 6).alias("elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the own-price elasticity of monthly product demand for each category.

    An elasticity of -2 means 2% fewer units for a 1% higher price. Months without a sale have no
    observed price and are excluded, which biases the estimate towards zero.
    """
    return category_elasticities(
        product_months(get_categorized_sales(open_tables(spark, source)))
    )
