"""Analysis of the relationship between item prices and order review scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    isnotnull,
    lit,
    percentile,
    sequence,
    when,
)

from tillwise.functions.exact import exact_sum, ratio
from tillwise.functions.parsing import number
from tillwise.functions.statistics import (
    weighted_correlation,
    weighted_count,
    weighted_mean,
    weighted_slope,
)
from tillwise.operators.joins import salted_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import COPIES, count_copies
from tillwise.operators.sampling import deterministic_sample
from tillwise.operators.skew import expand_copies, find_hot_keys
from tillwise.plans.exploration.prices import CHART_CUTOFF
from tillwise.plans.profiling.item_totals import CATEGORY, items_with_category
from tillwise.plans.thresholds import FAIR_SCORE, GOOD_SCORE
from tillwise.sources.tables import Source, Tables, open_tables

# Maps each band label to its inclusive upper bound. The first band starts above zero.
PRICE_BANDS = {
    "R$0-50": 50,
    "R$50-100": 100,
    "R$100-200": 200,
    "R$200-500": 500,
    "R$500-1k": 1000,
    "R$1k+": 10000,
}

SAMPLE_SIZE = 5000
SAMPLE_SEED = 42
TREND_POINTS = 100


def _select_chart_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        number("price").alias("price"),
        "review_score",
        CATEGORY,
        number("freight_value").alias("freight_value"),
        *extra_columns,
    )


def _get_review_scores(raw_tables: Tables) -> DataFrame:
    scores = raw_tables["order_reviews"].select(
        "order_id", number("review_score").alias("review_score")
    )
    return scores.dropna()


def scored_items(raw_tables: Tables) -> DataFrame:
    """Return ``price_score_rows`` with duplicate reviews and products collapsed into ``copies``.

    This limits join fan-out to one row per item and distinct score, even for large orders.
    """
    score_counts = count_copies(
        _get_review_scores(raw_tables), "order_id", "review_score", name="reviews"
    )
    hot_keys = find_hot_keys(raw_tables["order_items"], "order_id")
    joined_df = salted_join(
        items_with_category(raw_tables, named_only=True),
        score_counts,
        "order_id",
        hot_keys,
    )
    return _select_chart_columns(
        joined_df.withColumn(COPIES, col(COPIES) * col("reviews")), COPIES
    )


def _select_price_score_pairs(scored: DataFrame) -> DataFrame:
    """Select price and score, setting the score to null where the price is null."""
    score = when(isnotnull("price"), col("review_score"))
    return scored.select("price", score.alias("score"), COPIES)


def correlate(scored: DataFrame) -> DataFrame:
    """Return one row with the row count, non-null price count and price-score correlation."""
    return _select_price_score_pairs(scored).agg(
        coalesce(F.sum(COPIES), lit(0)).alias("joined_rows"),
        weighted_count("price", COPIES).alias("pairs"),
        weighted_correlation("price", "score", COPIES).alias("correlation"),
    )


def grade_bands(scored: DataFrame) -> DataFrame:
    """Compute the mean review score and satisfaction grade for each price band."""
    price = col("price")
    band_no = sum(
        ((price > limit).cast("int") for limit in PRICE_BANDS.values()), lit(1)
    )
    avg_score = col("avg_score")
    grade = (
        when(avg_score >= GOOD_SCORE, "good")
        .when(avg_score >= FAIR_SCORE, "fair")
        .otherwise("poor")
    )
    return (
        scored.filter((price > 0) & (price <= max(PRICE_BANDS.values())))
        .groupBy(band_no.alias("band_no"))
        .agg(
            F.sum(COPIES).alias("total"),
            exact_sum("review_score", COPIES).alias("points"),
        )
        .select(
            "band_no",
            element_at(lit(list(PRICE_BANDS)), col("band_no")).alias("price_range"),
            "total",
            ratio("points", "total").alias("avg_score"),
        )
        .withColumn("satisfaction", grade)
        .orderBy("band_no")
    )


def draw_sample(
    scored: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample the scored items and add the sample's 95th percentile price as the axis limit."""
    sample = deterministic_sample(scored, size, seed)
    axis_limit = percentile("price", CHART_CUTOFF).over(Window.partitionBy())
    return sample.withColumn("price_p95", axis_limit)


def fit_trend_line(scored: DataFrame) -> DataFrame:
    """Return evenly spaced points on the least-squares regression line of score on price."""
    regression_stats = _select_price_score_pairs(scored).agg(
        F.min("price").alias("least"),
        F.max("price").alias("greatest"),
        weighted_mean("price", COPIES).alias("mean_price"),
        weighted_mean("score", COPIES).alias("mean_score"),
        weighted_slope("score", "price", COPIES).alias("slope"),
    )
    last_index = TREND_POINTS - 1
    slope, min_price = col("slope"), col("least")
    intercept = col("mean_score") - slope * col("mean_price")
    price = min_price + col("point") * (col("greatest") - min_price) / last_index
    return (
        regression_stats.filter(slope.isNotNull())
        .withColumn("point", explode(sequence(lit(0), lit(last_index))))
        .select(
            "point",
            price.alias("price"),
            (slope * price + intercept).alias("fitted_score"),
            slope,
            intercept.alias("intercept"),
        )
    )


def fit_sample_line(sample: DataFrame) -> DataFrame:
    """Fit a trend line to the scatter plot sample."""
    return fit_trend_line(sample.withColumn(COPIES, lit(1)))


def price_score_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Join each item in a named category to every numeric review score for its order.

    An order with three items and two reviews produces six rows. The other price and score jobs
    summarize these rows.
    """
    return expand_copies(materialize(scored_items(open_tables(spark, source))))


def price_score_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation between item price and review score.

    Returns one row with the number of scored items, the number with a non-null price (``pairs``)
    and the coefficient, which is null if price or score is constant.
    """
    return correlate(scored_items(open_tables(spark, source)))


def price_band_satisfaction(spark: SparkSession, source: Source) -> DataFrame:
    """Compare mean review scores across six price bands and grade each band.

    Upper bounds are inclusive. Non-positive prices and prices above 10,000 are excluded.
    """
    return grade_bands(scored_items(open_tables(spark, source)))


def price_score_sample(
    spark: SparkSession,
    source: Source,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Draw a reproducible random sample of price and score rows for a scatter plot.

    Sampling is uniform and independent of input order and partitioning. ``price_p95`` is the
    sample's 95th percentile price, used as the axis limit.
    """
    return draw_sample(scored_items(open_tables(spark, source)), size, seed)


def price_score_sample_trend(
    spark: SparkSession,
    source: Source,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Regress review score on price over the scatter plot sample and return 100 fitted points."""
    return fit_sample_line(price_score_sample(spark, source, size, seed))


def price_score_trend_line(spark: SparkSession, source: Source) -> DataFrame:
    """Regress review score on price over all rows and return 100 fitted points.

    The points span the minimum to the maximum price. The result is empty if there are fewer than
    two distinct prices.
    """
    return fit_trend_line(scored_items(open_tables(spark, source)))
