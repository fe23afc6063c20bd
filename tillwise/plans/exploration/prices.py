"""Item price distribution: summary statistics, histogram and box plot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    when,
)

from tillwise.functions.exact import (
    difference,
    exact_ratio,
    exact_sum,
    evaluate_exact,
    ratio,
)
from tillwise.functions.parsing import number
from tillwise.functions.statistics import weighted_count, weighted_stddev
from tillwise.operators.lineage import materialize
from tillwise.operators.quantiles import (
    count_amounts,
    fence_side,
    quantile_position,
    quantile,
    compute_iqr_fences,
    get_values_at_positions,
)
from tillwise.operators.rows import COPIES, create_literal_df
from tillwise.sources.schemas import ITEM_AMOUNT_COLUMNS
from tillwise.sources.tables import Source, open_tables

# Charts exclude prices above this quantile so that outliers do not dominate the axis range.
CHART_CUTOFF = 0.95
HISTOGRAM_BINS = 50


def count_prices(items: DataFrame) -> DataFrame:
    """Count raw items per price into ``copies``. All price charts build on these counts."""
    return count_amounts(items, [], "price")


def price_cutoff(prices: DataFrame) -> Column:
    """Return the exact 95th percentile price from price counts, as a scalar subquery."""
    return quantile(prices, "price", CHART_CUTOFF)


def count_prices_with_freight(items: DataFrame) -> DataFrame:
    """Like ``count_prices``, but also return the sum and count of freight charges per price."""
    freight = number("freight_value")
    freight_aggs = exact_sum(freight).alias("freight"), count(freight).alias("freights")
    price_counts = items.groupBy("price").agg(count("*").alias(COPIES), *freight_aggs)
    return materialize(price_counts.withColumn("price", number("price")))


def describe_prices(prices: DataFrame) -> DataFrame:
    """Compute one row of summary statistics from the output of ``count_prices_with_freight``."""
    return prices.agg(
        coalesce(F.sum(COPIES), lit(0)).alias("total_items"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        ratio(exact_sum("price", COPIES), weighted_count("price", COPIES)).alias(
            "price_mean"
        ),
        quantile(prices, "price", 0.5).alias("price_median"),
        weighted_stddev("price", COPIES).alias("price_std"),
        ratio(exact_sum("freight"), F.sum("freights")).alias("freight_mean"),
    )


def bin_prices(prices: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build a histogram of prices up to the cutoff from price counts.

    Bins are assigned by exact division, so a price on an edge always falls in the upper bin.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")

    def get_bound_positions(row_count: Column) -> dict[str, Column]:
        return {
            "least": lit(0),
            "greatest": floor(quantile_position(CHART_CUTOFF, row_count)),
        }

    _, min_price, max_price = get_values_at_positions(
        prices, [], "price", get_bound_positions
    ).first()
    padding = 0.5 if min_price == max_price else 0.0
    lower_bound = difference(lit(min_price), lit(padding))
    price_range = (
        lit(2 * padding) if padding else difference(lit(max_price), lower_bound)
    )

    scaled_offset = evaluate_exact(
        lambda price, start: (price - start) * bins, "price", lower_bound
    )
    bin_index = floor(exact_ratio(scaled_offset, price_range))
    binned_prices = prices.filter(col("price") <= max_price).select(
        least(bin_index + 1, lit(bins)).alias("bin"), COPIES
    )
    all_bins = prices.sparkSession.range(1, bins + 1, numPartitions=1).withColumn(
        COPIES, lit(0)
    )

    def get_bin_edge(edge_index: Column) -> Column:
        return evaluate_exact(
            lambda start, span: start + span * edge_index / bins,
            lower_bound,
            price_range,
        )

    return (
        binned_prices.union(all_bins.filter(lower_bound.isNotNull()))
        .groupBy(col("bin").cast("int").alias("bin"))
        .agg(F.sum(COPIES).alias("total"))
        .select(
            "bin",
            get_bin_edge(col("bin") - 1).alias("lower_edge"),
            get_bin_edge(col("bin")).alias("upper_edge"),
            "total",
        )
        .orderBy("bin")
    )


def box_statistics(items: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute price and freight box plot statistics for raw items priced up to the cutoff."""
    trimmed_items = items.filter(number("price") <= price_cutoff(prices))
    unpivoted_df = trimmed_items.unpivot([], list(ITEM_AMOUNT_COLUMNS), "tipo", "value")
    value_counts = materialize(count_amounts(unpivoted_df, ["tipo"], "value"))
    iqr_fences = broadcast(compute_iqr_fences(value_counts, ["tipo"], "value"))
    value = col("value")
    min_inlier = F.min(when(value >= col("lower_fence"), value))
    max_inlier = F.max(when(value <= col("upper_fence"), value))
    box_stats = (
        value_counts.join(iqr_fences, "tipo")
        .groupBy("tipo")
        .agg(
            weighted_count(value, COPIES).alias("total"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            least(min_inlier, F.max("q1")).alias("whisker_low"),
            greatest(max_inlier, F.max("q3")).alias("whisker_high"),
            weighted_count(fence_side("value"), COPIES).alias("outliers"),
        )
    )
    measure_rows = ({"tipo": name} for name in ITEM_AMOUNT_COLUMNS)
    measures_df = create_literal_df(items.sparkSession, measure_rows, "tipo string")
    return measures_df.join(broadcast(box_stats), "tipo", "left").fillna(
        0, ["total", "outliers"]
    )


def price_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute descriptive statistics for all item prices, with an exact median.

    Returns one row. Zero and negative prices are included, and ``total_items`` also counts rows
    with a null price.
    """
    return describe_prices(
        count_prices_with_freight(open_tables(spark, source)["order_items"])
    )


def price_p95_trim(spark: SparkSession, source: Source) -> DataFrame:
    """Filter to items priced at or below the 95th percentile.

    These are the items used in the price charts. Each row carries the cutoff in ``price_p95``.
    """
    items = open_tables(spark, source)["order_items"]
    cutoff = price_cutoff(count_prices(items))
    return items.filter(number("price") <= cutoff).select(
        "order_id",
        "order_item_id",
        number("price").alias("price"),
        number("freight_value").alias("freight_value"),
        cutoff.alias("price_p95"),
    )


def price_histogram(
    spark: SparkSession, source: Source, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count prices up to the 95th percentile in equal-width bins, including empty bins.

    The bins span the minimum to the maximum included price, padded by 0.5 on each side if the two
    are equal.
    """
    return bin_prices(
        materialize(count_prices(open_tables(spark, source)["order_items"])), bins
    )


def price_freight_boxplot(spark: SparkSession, source: Source) -> DataFrame:
    """Compute price and freight box plot statistics for items priced up to the 95th percentile.

    Returns one row per measure, identified by ``tipo``. Whiskers extend to the furthest value
    within 1.5 * IQR of the box, and ``outliers`` counts the values beyond them.
    """
    items = open_tables(spark, source)["order_items"]
    return box_statistics(items, count_prices(items))
