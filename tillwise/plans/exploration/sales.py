"""Chart datasets for categories, order statuses, payments, sellers and monthly sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from tillwise.functions.exact import (
    difference,
    exact_ratio,
    exact_sum,
    round_amount,
    rounded_ratio,
)
from tillwise.functions.labels import (
    millions_label,
    month_label,
    title_case,
    whole_money_label,
)
from tillwise.functions.parsing import truncate_to_month, timestamp
from tillwise.operators.lineage import materialize
from tillwise.operators.quantiles import compute_iqr_fences
from tillwise.operators.rows import COPIES, count_copies
from tillwise.plans.profiling.item_totals import (
    CATEGORY,
    SELLER,
    count_category_prices,
    category_totals,
    aggregate_items,
)
from tillwise.plans.profiling.sales import (
    freight_ranking,
    summarize_price_outliers,
    revenue_ranking,
    rank_sellers_by_revenue,
    top_categories,
)
from tillwise.plans.profiling.shares import (
    order_status_share,
    summarize_payment_types,
    with_pct_of_total,
)
from tillwise.plans.thresholds import (
    FREIGHT_ADJUST_PCT,
    FREIGHT_FLAG_PCT,
    FREIGHT_WATCH_PCT,
)
from tillwise.sources.schemas import DELIVERED, UNDEFINED_PAYMENT
from tillwise.sources.tables import Source, Tables, open_tables

CHART_CATEGORIES = 15
CHART_SELLERS = 8

# Statuses excluded from the minor status breakdown.
HIDDEN_STATUSES = (DELIVERED, "approved", "created")


def revenue_chart(totals: DataFrame) -> DataFrame:
    """Return the top categories by revenue, given category totals."""
    return revenue_ranking(totals, CHART_CATEGORIES).drop(
        "min_price", "max_price", "avg_freight"
    )


def freight_chart(totals: DataFrame) -> DataFrame:
    """Return the top categories by freight ratio with their risk bands, given category totals."""
    freight_pct = col("freight_ratio_pct")
    risk_band = when(freight_pct > FREIGHT_ADJUST_PCT, "high").when(
        freight_pct > FREIGHT_WATCH_PCT, "medium"
    )
    return (
        freight_ranking(totals, CHART_CATEGORIES)
        .withColumnRenamed("freight_price_ratio_pct", "freight_ratio_pct")
        .withColumn("risk_band", risk_band.otherwise("low"))
        .withColumn(
            "above_threshold", coalesce(freight_pct > FREIGHT_FLAG_PCT, lit(False))
        )
    )


def compute_monthly_totals(raw_tables: Tables) -> DataFrame:
    """Compute exact counts and revenue for delivered raw orders by purchase ``month``."""
    month = truncate_to_month(timestamp("order_purchase_timestamp")).alias("month")
    delivered_orders = raw_tables["orders"].filter(col("order_status") == DELIVERED)
    copies = col(COPIES)
    return (
        count_copies(delivered_orders, "order_id", month)
        .filter(isnotnull("month"))
        .join(
            aggregate_items(raw_tables["order_items"], "order_id"), "order_id", "left"
        )
        .groupBy("month")
        .agg(
            count("order_id").alias("total_orders"),
            coalesce(F.sum(copies * col("total_items")), lit(0)).alias("total_items"),
            F.sum(copies * col("prices")).alias("prices"),
            exact_sum("revenue", COPIES).alias("revenue"),
        )
    )


def _with_mean_avg_price(chart_df: DataFrame) -> DataFrame:
    """Add the unweighted mean of the rounded ``avg_price`` and an ``above_mean`` flag.

    The window is unpartitioned, so this is only suitable for small chart datasets.
    """
    price = col("avg_price")
    global_window = Window.partitionBy()
    mean = exact_ratio(
        exact_sum(price, over=global_window), count(price).over(global_window)
    )
    is_above_mean = coalesce(price > col("mean_avg_price"), lit(False))
    return chart_df.withColumn("mean_avg_price", mean).withColumn(
        "above_mean", is_above_mean
    )


def month_chart(totals: DataFrame) -> DataFrame:
    """Label monthly totals and flag the peak revenue month.

    The unpartitioned windows are safe because there is only one row per month.
    """
    monthly_df = totals.select(
        col("month").cast("timestamp_ntz").alias("mes"),
        month_label("month").alias("month_label"),
        "total_orders",
        "total_items",
        round_amount("revenue").alias("total_revenue"),
        rounded_ratio("revenue", "prices").alias("avg_price"),
    )
    revenue_rank = row_number().over(
        Window.orderBy(desc_nulls_last("total_revenue"), "mes")
    )
    flagged_df = monthly_df.withColumn(
        "is_peak", (revenue_rank == 1) & isnotnull("total_revenue")
    )
    return _with_mean_avg_price(flagged_df).drop("above_mean").orderBy("mes")


def named_category_revenue_top15(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top 15 named categories by revenue.

    Items without a category are excluded, since a chart cannot label them.
    """
    return revenue_chart(category_totals(open_tables(spark, source), named_only=True))


def freight_risk_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top 15 named categories by freight ratio and classify their margin risk.

    The risk is high above 30% and medium above 20%. ``above_threshold`` flags ratios above 25%.
    """
    return freight_chart(category_totals(open_tables(spark, source), named_only=True))


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate delivered orders by purchase month, with a peak revenue flag and the mean price.

    ``mes`` is the start of the month. ``mean_avg_price`` weights all months equally and serves as
    the chart's reference line for monthly average prices.
    """
    return month_chart(compute_monthly_totals(open_tables(spark, source)))


def minor_status_share(spark: SparkSession, source: Source) -> DataFrame:
    """Break down stalled and cancelled orders by status.

    They are too few to be visible in a chart that includes delivered orders. ``percentual`` is the
    percentage of all orders and ``slice_pct`` is the percentage of the orders in this breakdown.
    """
    is_minor = isnull("order_status") | ~col("order_status").isin(*HIDDEN_STATUSES)
    minor_statuses = materialize(
        order_status_share(spark, source).filter(is_minor).drop("is_delivered")
    )
    return with_pct_of_total(minor_statuses, "slice_pct").orderBy(
        desc("total"), "order_status"
    )


def payment_ticket_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report share, average ticket and revenue per payment type, with display labels.

    Undefined and null types are filtered out before the shares are computed.
    """
    payments = open_tables(spark, source)["order_payments"]
    return (
        summarize_payment_types(
            payments.filter(col("payment_type") != UNDEFINED_PAYMENT)
        )
        .withColumnRenamed("avg_payment_value", "avg_ticket")
        .withColumn("ticket_label", whole_money_label(col("avg_ticket")))
        .withColumn("revenue_label", millions_label(col("total_revenue")))
        .orderBy(desc("total"), "payment_type")
    )


def top_seller_tickets(
    spark: SparkSession, source: Source, top: int = CHART_SELLERS
) -> DataFrame:
    """Label the top sellers by location and flag those whose average price exceeds the group mean.

    This distinguishes sellers that lead on premium prices from those that lead on volume.
    """
    label = concat(title_case("seller_city"), lit("/"), "seller_state")
    chart_df = rank_sellers_by_revenue(open_tables(spark, source), top).select(
        *SELLER,
        label.alias("seller_label"),
        "total_revenue",
        "avg_price",
        "revenue_share_pct"
    )
    return _with_mean_avg_price(chart_df)


def price_outliers_iqr(
    spark: SparkSession, source: Source, top: int = CHART_CATEGORIES
) -> DataFrame:
    """Find the named categories with the most prices above their upper IQR fence.

    The fences lie 1.5 * IQR beyond the quartiles. Unlike bounds based on the standard deviation,
    they are robust to outliers.
    """
    price_counts = materialize(
        count_category_prices(open_tables(spark, source), named_only=True)
    )
    bounds = compute_iqr_fences(price_counts, [CATEGORY], "price").select(
        CATEGORY,
        "q1",
        "q3",
        difference("q3", "q1").alias("iqr"),
        col("lower_fence").alias("lower_bound"),
        col("upper_fence").alias("upper_bound"),
    )
    report = summarize_price_outliers(price_counts, bounds).withColumnRenamed(
        "item_rows", "total_items"
    )
    return top_categories(report.drop("numbered"), "outliers_above", top)
