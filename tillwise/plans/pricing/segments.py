"""Price level and dispersion by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, stddev_samp, when

from tillwise.functions.exact import exact_sum, ratio
from tillwise.functions.statistics import has_variation
from tillwise.operators.lineage import materialize_result, temporary_table
from tillwise.operators.quantiles import QUARTILES
from tillwise.plans.pricing.outliers import compute_category_fences
from tillwise.plans.sold_items import get_categorized_sales, with_english_category
from tillwise.sources.tables import Source, Tables, open_tables


def price_levels(sales: DataFrame, quartiles: DataFrame, raw: Tables) -> DataFrame:
    """Return each category's English name, sale price statistics and quartiles."""
    item_count = count("*")
    price_stats = sales.groupBy("category").agg(
        item_count.alias("items"),
        count_distinct("product_id").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        ratio(exact_sum("price"), item_count).alias("avg_price"),
        when(has_variation("price"), stddev_samp("price"))
        .when(item_count > 1, 0.0)
        .alias("stddev_price"),
    )
    enriched = with_english_category(price_stats.join(quartiles, "category"), raw)
    return enriched.select(
        "category", "category_english", *price_stats.columns[1:], *QUARTILES
    )


def category_price_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize price level and dispersion for each category.

    Prices vary too much across categories to compare directly, so each gets its own baseline.
    """
    raw = open_tables(spark, source)
    with temporary_table(
        get_categorized_sales(raw).select("category", "product_id", "price")
    ) as sales:
        return materialize_result(
            lambda: price_levels(sales, compute_category_fences(sales), raw)
        )
