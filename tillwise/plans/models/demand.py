"""Category demand forecasting from a base level, seasonality and marketplace growth."""

from collections.abc import Callable
from datetime import date, datetime
from statistics import median

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    months_between,
    pmod,
    transform,
    try_divide,
)

from tillwise.functions.parsing import truncate_to_month
from tillwise.operators.lineage import temporary_table
from tillwise.operators.rows import count_copies
from tillwise.plans.models.training import PREDICTION_DECIMALS
from tillwise.plans.sold_items import get_categorized_sales
from tillwise.plans.thresholds import HOLDOUT_START
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

FORECAST_MONTHS = 3

# Yearly exponential decay of each month's weight, applied over the full history. It is below the
# minimum growth factor, so very old placeholder dates are damped rather than amplified.
YEARLY_DECAY = 0.45

# Prior strength: above this many expected items in a month, a category's own seasonality outweighs
# the marketplace's.
SEASON_PRIOR_ITEMS = 20

# Growth is clamped because the rates seen just after a marketplace launches are not sustained.
YEARLY_GROWTH_LIMITS = (0.5, 2.0)

_MONTHS_PER_YEAR = 12

# Prior strength in weighted months: a season with less exposure is shrunk towards the average.
_MARKET_PRIOR_MONTHS = 0.001


def _age_in_months(start: date) -> Column:
    """Return the number of months from ``month`` to ``start``: 1 for the last month of history."""
    return months_between(lit(start), "month").cast("int")


def _estimate_yearly_growth(items_by_age: dict[int, int]) -> float:
    """Return the clamped median year-over-year ratio of items sold in the last twelve months."""
    yoy_ratios = [
        items / items_by_age[age + _MONTHS_PER_YEAR]
        for age, items in items_by_age.items()
        if age <= _MONTHS_PER_YEAR and age + _MONTHS_PER_YEAR in items_by_age
    ]
    min_growth, max_growth = YEARLY_GROWTH_LIMITS
    return min(max(median(yoy_ratios or [1.0]), min_growth), max_growth)


def _season(age: Column) -> Column:
    """Return the position in the yearly cycle (0-11), where 0 is the first forecast month."""
    return pmod(-age, lit(_MONTHS_PER_YEAR))


def _decay_weight(age: int | Column) -> float | Column:
    return YEARLY_DECAY ** (age / _MONTHS_PER_YEAR)


def _exposure(age: int | Column, growth: float) -> float | Column:
    """Return a month's decay weight times its marketplace size relative to the current size."""
    return (YEARLY_DECAY / growth) ** (age / _MONTHS_PER_YEAR)


def _compute_market_seasonality(
    items_by_age: dict[int, int], growth: float
) -> list[float]:
    """Return marketplace seasonal indices relative to an average month, defaulting to 1."""
    weighted_items, exposure = np.zeros((2, _MONTHS_PER_YEAR))
    for age, items in sorted(items_by_age.items()):
        weighted_items[-age % _MONTHS_PER_YEAR] += items * _decay_weight(age)
        exposure[-age % _MONTHS_PER_YEAR] += _exposure(age, growth)
    if not weighted_items.any():
        return [1.0] * _MONTHS_PER_YEAR
    mean_rate = weighted_items.sum() / exposure.sum()
    rates = (weighted_items / mean_rate + _MARKET_PRIOR_MONTHS) / (
        exposure + _MARKET_PRIOR_MONTHS
    )
    return (rates / rates.mean()).tolist()


def forecast_demand(monthly_sales: DataFrame, start: date, months: int) -> DataFrame:
    """Forecast ``season_index`` and ``expected_items`` per category and month from ``start``.

    Uses all rows of ``monthly_sales`` (category, month, items) before ``start``, weighted by
    recency. Sales are detrended so that growth is not mistaken for seasonality. Each category is
    fitted on the months since its first sale, and low-volume categories are shrunk towards the
    marketplace's seasonality.
    """
    history = monthly_sales.withColumn("age", _age_in_months(start)).filter("age > 0")
    age = col("age")
    items_by_age = dict(history.groupBy("age").sum("items").collect())
    growth = _estimate_yearly_growth(items_by_age)
    market_index = lit(_compute_market_seasonality(items_by_age, growth))
    market_ages = lit(sorted(items_by_age)).cast("array<int>")

    def sum_exposure(season_weight: Callable[[Column], Column]) -> Column:
        """Sum season-weighted exposure over the months since the category's first sale."""
        terms = transform(
            "ages_open", lambda x: _exposure(x, growth) * season_weight(_season(x))
        )
        return aggregate(terms, lit(0.0), lambda total, term: total + term)

    season_sums = (
        expr(f"sum(if(season = {s}, weighted, 0))") for s in range(_MONTHS_PER_YEAR)
    )
    level = try_divide("sold", sum_exposure(lambda s: market_index[s]))
    category_stats = (
        history.withColumns(
            {"season": _season(age), "weighted": col("items") * _decay_weight(age)}
        )
        .groupBy("category")
        .agg(
            F.max(age).alias("launch"),
            F.sum("weighted").alias("sold"),
            array(*season_sums).alias("sold_by_season"),
        )
        .withColumn("ages_open", F.filter(market_ages, lambda x: x <= col("launch")))
        .withColumn("level", coalesce(level, lit(0.0)))
    )

    offset, level = col("ahead"), col("level")
    season = offset % _MONTHS_PER_YEAR
    smoothed_items = (
        col("sold_by_season")[season] + SEASON_PRIOR_ITEMS * market_index[season]
    )
    index = smoothed_items / (
        level * sum_exposure(lambda s: (s == season).cast("int")) + SEASON_PRIOR_ITEMS
    )
    return category_stats.withColumn("ahead", explode(lit(list(range(months))))).select(
        "category",
        add_months(lit(start), offset).alias("month"),
        index.alias("season_index"),
        (level * index * F.pow(lit(growth), offset / _MONTHS_PER_YEAR)).alias(
            "expected_items"
        ),
    )


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    holdout_start: datetime = HOLDOUT_START,
    months: int = FORECAST_MONTHS,
) -> DataFrame:
    """Forecast units per category from the month of ``holdout_start``, using earlier sales.

    The baseline is the trailing twelve-month mean. The total absolute errors of the forecast and
    the baseline against actual sales are written to ``audit.demand_forecast_quality``.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    start = holdout_start.date().replace(day=1)
    sales = get_categorized_sales(open_tables(spark, source))
    month = truncate_to_month(col("purchased_at")).alias("month")
    with temporary_table(
        count_copies(sales, "category", month, name="items")
    ) as monthly_sales:
        baselines = (
            monthly_sales.filter(_age_in_months(start).between(1, _MONTHS_PER_YEAR))
            .groupBy("category")
            .agg((F.sum("items") / _MONTHS_PER_YEAR).alias("baseline_items"))
        )
        forecasts = warehouse.replace(
            "marts.demand_forecast",
            forecast_demand(monthly_sales, start, months)
            .join(monthly_sales, ["category", "month"], "left")
            .join(baselines, "category", "left")
            .select(
                "category",
                "month",
                col("items").alias("actual_items"),
                "baseline_items",
                F.round("expected_items", PREDICTION_DECIMALS).alias("forecast_items"),
            )
            .fillna(0),
        )
    error_metrics = forecasts.selectExpr(
        "sum(actual_items) AS actual_items",
        "sum(abs(forecast_items - actual_items)) AS forecast_error",
        "sum(abs(baseline_items - actual_items)) AS baseline_error",
    )
    warehouse.replace("audit.demand_forecast_quality", error_metrics)
    return forecasts
