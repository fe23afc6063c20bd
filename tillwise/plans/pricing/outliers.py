"""Price outlier detection at the category and product level."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from tillwise.functions.exact import ratio, exact_multiply
from tillwise.functions.parsing import number
from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize, materialize_result, temporary_table
from tillwise.operators.quantiles import (
    QUARTILES,
    count_values,
    fence_side,
    compute_medians,
    compute_iqr_fences,
    with_fences,
)
from tillwise.plans.sold_items import (
    get_categorized_sales,
    get_product_categories,
    sold_items,
    with_category,
)
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000

# A price this many times above or below the product's median is beyond any markup or promotion.
MISTYPED_FACTOR = 5

_FLAGGED_COLUMNS = ["order_id", "order_item_id", "product_id", "category", "price"]
_MISTYPED_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price"]


def compute_category_fences(sales: DataFrame) -> DataFrame:
    """Compute exact price quartiles and IQR fences per category."""
    return compute_iqr_fences(
        count_values(sales, ["category"], "price"), ["category"], "price"
    )


def price_flags(sales: DataFrame, fences: DataFrame) -> DataFrame:
    """Join sales to materialized category fences and flag each price as above, below or within."""
    flag = coalesce(fence_side("price"), lit("within")).alias("flag")
    sales_with_fences = lookup_join(sales, fences, "category")
    return sales_with_fences.select(
        *_FLAGGED_COLUMNS, "lower_fence", "upper_fence", flag
    )


def item_price_outlier_flags(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag every sold item as above, below or within its category's IQR fences.

    Returns one row per sold item. A price equal to a fence counts as within.
    """
    items = get_categorized_sales(open_tables(spark, source)).select(_FLAGGED_COLUMNS)
    with temporary_table(items) as sales, temporary_table(
        compute_category_fences(sales)
    ) as fences:
        flags = price_flags(sales, fences)
        return get_or_create_warehouse(spark, warehouse).replace(
            "marts.item_price_outlier_flags", flags
        )


def _estimate_fences(prices: DataFrame) -> DataFrame:
    estimates = percentile_approx("price", list(QUARTILES.values()), SKETCH_ACCURACY)
    quartiles = (estimates[i].alias(name) for i, name in enumerate(QUARTILES))
    fences = materialize(
        with_fences(
            prices.groupBy("category").agg(count("*").alias("items"), *quartiles)
        )
    )
    return (
        lookup_join(prices, fences, "category")
        .groupBy(*fences.columns)
        .agg(
            count_if(col("price") < col("lower_fence")).alias("outliers_below"),
            count_if(col("price") > col("upper_fence")).alias("outliers_above"),
        )
    )


def approx_category_fences(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each category's IQR fences over all raw prices and count the outliers.

    The quartiles are approximated with a sketch. The counts are exact for the reported fences.
    """
    raw = open_tables(spark, source)
    items = raw["order_items"].select("product_id", number("price").alias("price"))
    categorized = with_category(items, get_product_categories(raw))
    with temporary_table(categorized.drop("product_id").dropna()) as prices:
        return materialize_result(partial(_estimate_fences, prices))


def far_from_usual(sales: DataFrame, factor: int = MISTYPED_FACTOR) -> DataFrame:
    """Return sales priced at least ``factor`` times above or below their product's median.

    Expects materialized ``sales``. Only products with a max-to-min price ratio of at least
    ``factor`` can have outliers, so exact medians are computed for those few candidates only.
    """
    price, median = col("price"), col("median")

    def exceeds_by_factor(high: Column, low: Column) -> Column:
        return high >= exact_multiply(low, lit(factor))

    candidate_products = materialize(
        sales.groupBy("product_id")
        .agg(
            count("*").alias("product_items"),
            exceeds_by_factor(F.max(price), F.min(price)).alias("spans"),
        )
        .filter("spans")
        .drop("spans")
    )
    candidate_sales = materialize(
        lookup_join(sales.select(_MISTYPED_COLUMNS), candidate_products, "product_id")
    )
    product_medians = materialize(
        compute_medians(candidate_sales, ["product_id"], "price")
    )
    too_high = exceeds_by_factor(price, median)
    too_low = exceeds_by_factor(median, price)
    return (
        lookup_join(candidate_sales, product_medians, "product_id")
        .select(
            *_MISTYPED_COLUMNS,
            median.alias("median_price"),
            ratio(price, median).alias("price_factor"),
            when(too_high, "above").when(too_low, "below").alias("direction"),
            "product_items",
        )
        .filter(isnotnull("direction"))
    )


def mistyped_prices(
    spark: SparkSession, source: Source, factor: int = MISTYPED_FACTOR
) -> DataFrame:
    """List the sold items priced far above or below their product's median price.

    Category lower fences are usually negative, so only this view detects underpriced items.
    ``product_items`` is the sample size for the median.
    """
    items = sold_items(open_tables(spark, source)).select(_MISTYPED_COLUMNS)
    with temporary_table(items) as sales:
        return materialize_result(partial(far_from_usual, sales, factor))
