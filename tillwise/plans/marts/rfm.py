"""Customer scoring and segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    when,
)

from tillwise.functions.exact import exact_sum, percent, ratio
from tillwise.functions.parsing import timestamp_ntz_literal
from tillwise.operators.joins import salted_join
from tillwise.operators.lineage import temporary_table
from tillwise.operators.quantiles import get_values_at_positions
from tillwise.operators.rows import count_copies, max_value_per_key
from tillwise.operators.skew import find_hot_keys
from tillwise.plans.sold_items import (
    get_delivered_order_customers,
    compute_order_totals,
)
from tillwise.plans.thresholds import AS_OF
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

TOP_SCORE = 5

# Minimum recency score for an active customer, and minimum monetary score for a big spender.
ACTIVE_SCORE = 3
BIG_SPENDER_SCORE = 4


def compute_customer_rfm(raw: Tables, as_of: datetime) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per unique customer.

    Only sales before ``as_of`` count; customers without any are omitted.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    prior_orders = get_delivered_order_customers(raw).filter(
        col("purchased_at") < as_of_ts
    )
    orders = prior_orders.join(compute_order_totals(raw), "order_id")
    customers = max_value_per_key(
        raw["customers"], "customer_id", "customer_unique_id"
    ).dropna()
    return (
        salted_join(
            orders,
            customers,
            "customer_id",
            find_hot_keys(raw["orders"], "customer_id"),
        )
        .groupBy("customer_unique_id")
        .agg(
            datediff(as_of_ts, F.max("purchased_at")).alias("recency_days"),
            count("*").alias("frequency"),
            exact_sum("revenue").alias("monetary"),
        )
    )


def _quintile_positions(people: Column) -> dict[str, Column]:
    """Return the last position in each of the lower four quintiles, given the customer count."""
    return {
        f"limit_{score}": call_function("div", people * score - 1, lit(TOP_SCORE))
        for score in range(1, TOP_SCORE)
    }


def _with_scores(customers: DataFrame) -> DataFrame:
    """Add RFM quintile scores to a materialized customer DataFrame.

    Each score is 1 plus the number of quintile cutoffs the value strictly exceeds. A cutoff is the
    highest value in its quintile, so twelve cutoffs determine all scores without a global ranking.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    cutoffs_df = get_values_at_positions(
        count_copies(metric_values, "score", "merit"),
        ["score"],
        "merit",
        _quintile_positions,
    )
    cutoffs = {score: values for score, *values in cutoffs_df.drop("size").collect()}
    return customers.withColumns(
        {
            name: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def customer_rfm_scores(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5; ties share a score.

    A score of 5 means ranking strictly above at least 80% of customers, and 1 above fewer than 20%.
    """
    with temporary_table(
        compute_customer_rfm(open_tables(spark, source), as_of)
    ) as customers:
        scores = _with_scores(customers)
        return get_or_create_warehouse(spark, warehouse).replace(
            "marts.customer_rfm_scores", scores
        )


def _segment() -> Column:
    base_segment = (
        when(col("frequency") > 1, "loyal")
        .when(col("m_score") >= BIG_SPENDER_SCORE, "big_spender")
        .otherwise("occasional")
    )
    return concat_ws("_", when(col("r_score") < ACTIVE_SCORE, "lapsed"), base_segment)


def customer_segment_summary(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Aggregate customers into six named segments for campaign targeting.

    Repeat customers are loyal; the rest are big spenders or occasional buyers. Each group is
    further split into active and lapsed.
    """
    all_segments_window = Window.partitionBy()
    with temporary_table(
        compute_customer_rfm(open_tables(spark, source), as_of)
    ) as customers:
        segments = (
            _with_scores(customers)
            .groupBy(_segment().alias("segment"))
            .agg(
                count("*").alias("people"),
                *(F.sum(name).alias(name) for name in ("recency_days", "frequency")),
                exact_sum("monetary").alias("monetary"),
            )
            .select(
                "segment",
                "people",
                percent("people", F.sum("people").over(all_segments_window)).alias(
                    "people_pct"
                ),
                col("monetary").alias("revenue"),
                percent(
                    "monetary", exact_sum("monetary", over=all_segments_window)
                ).alias("revenue_pct"),
                ratio("recency_days", "people").alias("avg_recency_days"),
                ratio("frequency", "people").alias("avg_frequency"),
                ratio("monetary", "frequency").alias("avg_order_value"),
            )
        )
        return get_or_create_warehouse(spark, warehouse).replace(
            "marts.customer_segment_summary", segments
        )
