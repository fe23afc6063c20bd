"""Profile the distributions of order statuses, payment types and review scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from tillwise.functions.exact import (
    exact_sum,
    round_amount,
    rounded_percent,
    rounded_ratio,
)
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import COPIES, count_copies, grand_total
from tillwise.plans.profiling.item_totals import aggregate_items
from tillwise.sources.schemas import DELIVERED
from tillwise.sources.tables import Source, open_tables, cast_raw_columns


def with_pct_of_total(
    group_totals: DataFrame, output_column: str = "percentual"
) -> DataFrame:
    """Add each group's ``total`` as a rounded percentage of the grand total."""
    return group_totals.withColumn(
        output_column, rounded_percent("total", grand_total(group_totals, "total"))
    )


def summarize_payment_types(payments: DataFrame) -> DataFrame:
    """Aggregate raw payments into a count, share, mean value and revenue per payment type."""
    by_type = materialize(
        cast_raw_columns(payments)
        .groupBy("payment_type")
        .agg(
            count("*").alias("total"),
            rounded_ratio(exact_sum("payment_value"), count("payment_value")).alias(
                "mean"
            ),
            round_amount(exact_sum("payment_value")).alias("total_revenue"),
        )
    )
    return with_pct_of_total(by_type).select(
        "payment_type",
        "total",
        "percentual",
        col("mean").alias("avg_payment_value"),
        "total_revenue",
    )


def order_status_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report the distribution of orders by status.

    ``percentual`` is the percentage of all order rows. Case and whitespace variants are counted as
    separate statuses to show what the delivered-order filter excludes.
    """
    by_status = count_copies(
        open_tables(spark, source)["orders"], "order_status", name="total"
    )
    return (
        with_pct_of_total(by_status)
        .withColumn("is_delivered", col("order_status").eqNullSafe(DELIVERED))
        .orderBy(desc("total"), "order_status")
    )


def payment_type_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report each payment type's share of payments, mean value and revenue.

    ``percentual`` is the percentage of all payment rows, including undefined and null types.
    """
    payments = open_tables(spark, source)["order_payments"]
    return summarize_payment_types(payments).orderBy(desc("total"), "payment_type")


def review_score_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Report the distribution of review scores with the mean price and freight of reviewed items.

    A review counts once per item in its order, or once if the order has no items. Both sides are
    pre-aggregated by order, so review-item pairs are counted without a join fan-out.
    """
    raw = open_tables(spark, source)
    copies = col(COPIES)
    by_score = materialize(
        count_copies(raw["order_reviews"], "order_id", "review_score")
        .join(aggregate_items(raw["order_items"], "order_id"), "order_id", "left")
        .groupBy("review_score")
        .agg(
            F.sum(copies * coalesce("item_rows", lit(1))).alias("total"),
            exact_sum("revenue", COPIES).alias("revenue"),
            F.sum(copies * col("prices")).alias("prices"),
            exact_sum("freight", COPIES).alias("freight"),
            F.sum(copies * col("freights")).alias("freights"),
        )
    )
    return (
        with_pct_of_total(by_score)
        .select(
            "review_score",
            "total",
            "percentual",
            rounded_ratio("revenue", "prices").alias("avg_price"),
            rounded_ratio("freight", "freights").alias("avg_freight"),
        )
        .orderBy(desc("review_score"))
    )
