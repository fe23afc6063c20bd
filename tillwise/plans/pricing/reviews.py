"""Review scores in relation to price and freight, without double-counting reviews or items."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from tillwise.functions.exact import exact_ratio, exact_sum, percent, ratio
from tillwise.functions.statistics import correlation, weighted_count
from tillwise.operators.rows import COPIES, count_copies
from tillwise.operators.skew import skew_aware_distinct
from tillwise.plans.sold_items import (
    get_categorized_sales,
    compute_avg_order_scores,
    compute_order_totals,
)
from tillwise.sources.schemas import REVIEW_SCORES
from tillwise.sources.tables import Source, open_tables


def review_grain_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the review count and mean order value per score, counting each review once per order.

    ``review_score_prices`` counts a review once per item, which overweights large orders.
    """
    raw = open_tables(spark, source)
    reviews = raw["order_reviews"].select("review_id", "order_id", "review_score")
    is_valid = isnotnull("review_id") & col("review_score").isin(*REVIEW_SCORES)
    global_window = Window.partitionBy()
    return (
        count_copies(
            skew_aware_distinct(reviews, "order_id").filter(is_valid),
            "order_id",
            "review_score",
        )
        .join(compute_order_totals(raw), "order_id", "left")
        .groupBy("review_score")
        .agg(
            F.sum(COPIES).alias("reviews"),
            weighted_count("items", COPIES).alias("reviews_with_items"),
            exact_sum("revenue", COPIES).alias("revenue"),
            exact_sum("freight", COPIES).alias("freight"),
        )
        .select(
            col("review_score").cast("int"),
            "reviews",
            percent("reviews", F.sum("reviews").over(global_window)).alias("share_pct"),
            "reviews_with_items",
            ratio("revenue", "reviews_with_items").alias("avg_order_value"),
            ratio("freight", "reviews_with_items").alias("avg_order_freight"),
        )
    )


def score_correlations(sales: DataFrame) -> DataFrame:
    """Correlate ``score`` with price, freight and the freight-to-price ratio per category."""
    features = {
        "price": col("price"),
        "freight": col("freight_value"),
        "freight_ratio": exact_ratio("freight_value", "price"),
    }
    return (
        sales.filter(isnotnull("score"))
        .withColumns(features)
        .groupBy("category")
        .agg(
            count("*").alias("items"),
            avg("score").alias("avg_score"),
            *(
                F.round(correlation(name, "score"), 6).alias(f"{name}_corr")
                for name in features
            ),
        )
    )


def category_score_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate the review score with price, freight and their ratio in each category.

    Shows where buyers are sensitive to price or to freight. An item's score is the mean of its
    order's review scores; items without a score are excluded.
    """
    raw = open_tables(spark, source)
    return score_correlations(get_categorized_sales(raw, compute_avg_order_scores(raw)))
