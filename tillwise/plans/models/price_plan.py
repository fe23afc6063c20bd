"""Dynamic pricing plan with a proposed price per product and upcoming month."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    months_between,
    sort_array,
    struct,
    transform,
    when,
)

from tillwise.functions.exact import exact_sum, percent, ratio
from tillwise.functions.statistics import clamp, weighted_mean
from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize, temporary_table
from tillwise.plans.models.demand import forecast_demand
from tillwise.plans.models.training import PREDICTION_DECIMALS
from tillwise.plans.pricing.trends import category_elasticities
from tillwise.plans.sold_items import (
    get_categorized_sales,
    compute_avg_order_scores,
    product_months,
)
from tillwise.plans.thresholds import (
    AS_OF,
    FAIR_SCORE,
    FREIGHT_FLAG_PCT,
    GOOD_SCORE,
    MIN_PRICE,
)
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

PLAN_MONTHS = 12

# The base price is a recency-weighted median of monthly prices, with this half-life in months.
BASE_HALF_LIFE = 4

# Price changes are revenue-neutral at this elasticity, so it is the prior when data is sparse.
NEUTRAL_ELASTICITY = -1.0

# Prior strengths: the sample sizes at which the prior and the observed value have equal weight.
_ELASTICITY_PRIOR_CELLS = 200
_SCORE_PRIOR_ITEMS = 3

_WEIGHTED_PRICE_SCHEMA = "struct<price: double, weight: double>"
_SIGNALS = ("season_index", "elasticity", "freight_ratio_pct", "review_score")
_ADJUSTMENT_COLUMNS = (
    "season_change",
    "response_change",
    "freight_change",
    "review_change",
)


@dataclass(frozen=True)
class PricingPolicy:
    """Price adjustment rates and caps. All values are fractions of the base price."""

    per_season_index: float = 0.2
    per_elasticity_unit: float = 0.03
    per_excess_freight: float = 0.25
    per_missing_star: float = 0.05
    max_single_change: float = 0.1
    max_total_change: float = 0.15


DEFAULT_POLICY = PricingPolicy()


def _round_price(price: Column) -> Column:
    return greatest(F.round(price, 2), lit(MIN_PRICE))


def _with_adjustments(
    signals: DataFrame, policy: PricingPolicy, **adjustments: Column
) -> DataFrame:
    limit = policy.max_single_change
    return signals.withColumns(
        {
            name: F.round(clamp(col, -limit, limit), 4)
            for name, col in adjustments.items()
        }
    )


def _weighted_median(entries: Column) -> Column:
    """Return the weighted median of a sorted array of (``price``, ``weight``) structs.

    Ties resolve to the lower price, since mistyped prices are usually too high.
    """
    half_weight = (
        aggregate(entries["weight"], lit(0.0), lambda acc, weight: acc + weight) / 2
    )

    def merge(acc: Column, entry: Column) -> Column:
        updated = struct(entry["price"], acc["weight"] - entry["weight"]).cast(
            _WEIGHTED_PRICE_SCHEMA
        )
        return when(acc["weight"] > 0, updated).otherwise(acc)

    return aggregate(
        entries, struct(lit(None), half_weight).cast(_WEIGHTED_PRICE_SCHEMA), merge
    )["price"]


def _compute_product_signals(
    monthly_sales: DataFrame, policy: PricingPolicy
) -> DataFrame:
    """Compute each product's base price, freight ratio, review score and price adjustments.

    The input has one row per product and month, so the ``collect_list`` arrays stay small.
    """

    def to_weighted_price(entry: Column) -> Column:
        age = months_between(F.max("month"), entry["month"])
        return struct(entry["price"], 0.5 ** (age / BASE_HALF_LIFE)).cast(
            _WEIGHTED_PRICE_SCHEMA
        )

    monthly_prices = collect_list(
        struct("month", ratio("revenue", "items").alias("price"))
    )
    base_price = _weighted_median(
        sort_array(transform(monthly_prices, to_weighted_price))
    )
    freight_ratio = percent(exact_sum("freight"), exact_sum("revenue"))
    score_total = (
        coalesce(F.sum("score_points"), lit(0)) + _SCORE_PRIOR_ITEMS * GOOD_SCORE
    )
    smoothed_score = score_total / (F.sum("scored_items") + _SCORE_PRIOR_ITEMS)
    signals = (
        monthly_sales.filter(isnotnull("product_id"))
        .groupBy("category", "product_id")
        .agg(
            _round_price(base_price).alias("base_price"),
            F.round(freight_ratio, PREDICTION_DECIMALS).alias("freight_ratio_pct"),
            F.round(smoothed_score, PREDICTION_DECIMALS).alias("review_score"),
        )
    )
    excess_freight = (
        greatest(F.col("freight_ratio_pct") - FREIGHT_FLAG_PCT, lit(0)) / 100
    )
    score_shortfall = greatest(FAIR_SCORE - F.col("review_score"), lit(0))
    return _with_adjustments(
        signals,
        policy,
        freight_change=policy.per_excess_freight * excess_freight,
        review_change=-policy.per_missing_star * score_shortfall,
    )


def _compute_category_signals(
    monthly_sales: DataFrame, policy: PricingPolicy, start: date, months: int
) -> DataFrame:
    """Compute the seasonal index, elasticity and price adjustments per category and planned month.

    Elasticities estimated only from months with sales are biased towards zero. Each category is
    therefore measured relative to the pooled estimate, which shares that bias and is treated as
    neutral.
    """
    demand = materialize(
        monthly_sales.groupBy("category", "month").agg(F.sum("items").alias("items"))
    )
    estimates = materialize(category_elasticities(monthly_sales))
    pooled_elasticity = estimates.agg(weighted_mean("elasticity", "cells")).scalar()
    estimate_weight = F.col("cells") / (F.col("cells") + _ELASTICITY_PRIOR_CELLS)
    deviation = coalesce(
        estimate_weight * (F.col("elasticity") - pooled_elasticity), lit(0.0)
    )
    elasticity = least(NEUTRAL_ELASTICITY + deviation, lit(0.0))
    signals = (
        forecast_demand(demand, start, months)
        .join(estimates, "category", "left")
        .select(
            "category",
            "month",
            F.round("season_index", PREDICTION_DECIMALS).alias("season_index"),
            F.round(elasticity, PREDICTION_DECIMALS).alias("elasticity"),
        )
    )
    return _with_adjustments(
        signals,
        policy,
        season_change=policy.per_season_index * (F.col("season_index") - 1),
        response_change=policy.per_elasticity_unit
        * (F.col("elasticity") - NEUTRAL_ELASTICITY),
    )


def _planned_price(policy: PricingPolicy) -> Column:
    review_cap = when(F.col("review_score") < FAIR_SCORE, F.col("review_change"))
    adjustment = least(sum(map(F.col, _ADJUSTMENT_COLUMNS)), review_cap)
    limit = policy.max_total_change
    return _round_price(F.col("base_price") * (1 + clamp(adjustment, -limit, limit)))


def dynamic_price_plan(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    months: int = PLAN_MONTHS,
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Propose monthly prices per product from the month of ``as_of``, using earlier sales.

    The base price is raised for the category's high season, inelastic demand and high freight
    costs, and lowered for its low season and elastic demand. Poorly reviewed products are
    discounted and never marked up. The output includes every signal and its adjustment, so that a
    buyer can see how each price was derived.
    """
    raw = open_tables(spark, source)
    start = as_of.date().replace(day=1)
    sales = get_categorized_sales(raw, compute_avg_order_scores(raw)).filter(
        F.col("purchased_at") < start
    )
    score_aggs = F.sum("score").alias("score_points"), count("score").alias(
        "scored_items"
    )
    with temporary_table(product_months(sales, *score_aggs)) as monthly_sales:
        categories = materialize(
            _compute_category_signals(monthly_sales, policy, start, months)
        )
        plan = lookup_join(
            _compute_product_signals(monthly_sales, policy), categories, "category"
        ).select(
            "product_id",
            "category",
            "month",
            "base_price",
            *_SIGNALS,
            *_ADJUSTMENT_COLUMNS,
            _planned_price(policy).alias("planned_price"),
        )
        return get_or_create_warehouse(spark, warehouse).replace(
            "marts.price_plan", plan
        )
