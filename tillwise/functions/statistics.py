"""Frequency-weighted aggregates, where each row represents ``weight`` identical observations.

Pre-aggregating identical rows before a join or shuffle reduces skew from hot keys. These aggregates
return the same results as their unweighted counterparts would on the expanded rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    isnan,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillwise.functions.exact import round_float_noise

OUTLIER_STDDEVS = 2


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def weighted_count(value: Column | str, weight: str) -> Column:
    """Return the weighted count of non-null values."""
    return coalesce(F.sum(when(isnotnull(value), col(weight))), lit(0))


def weighted_mean(value: str, weight: str) -> Column:
    """Return the weighted mean as a double."""
    total = F.sum(col(value).cast("double") * col(weight))
    return try_divide(total, weighted_count(value, weight))


def has_variation(value: Column | str) -> Column:
    """Check whether any values differ, without the rounding error of a computed variance."""
    return F.min(value) < F.max(value)


def _comoment(x: str, y: str, weight: str) -> Column:
    """Return the weighted sum of products of deviations. x and y must be null in the same rows.

    Uses Spark's online covariance aggregates to avoid the catastrophic cancellation that a naive
    sum of squares suffers on large values.
    """
    w = col(weight).cast("double")
    return F.count(x) * (
        covar_pop(w * col(x), y) - weighted_mean(x, weight) * covar_pop(w, y)
    )


def weighted_stddev(value: str, weight: str) -> Column:
    """Return the weighted sample standard deviation, or null for fewer than two observations."""
    count = weighted_count(value, weight)
    stddev = sqrt(F.abs(_comoment(value, value, weight)) / (count - 1))
    return when(has_variation(value), stddev).when(count > 1, 0.0)


def deviation_bounds(value: str, weight: str) -> list[Column]:
    """Return ``stddev``, ``lower_bound`` and ``upper_bound`` (mean +/- two standard deviations)."""
    mean = weighted_mean(value, weight)
    stddev = weighted_stddev(value, weight)

    def compute_bound(z_score: int) -> Column:
        return when(stddev == 0, F.min(value)).otherwise(
            round_float_noise(mean + z_score * stddev)
        )

    return [
        round_float_noise(stddev).alias("stddev"),
        compute_bound(-OUTLIER_STDDEVS).alias("lower_bound"),
        compute_bound(OUTLIER_STDDEVS).alias("upper_bound"),
    ]


def weighted_slope(y: str, x: str, weight: str) -> Column:
    """Return the weighted least-squares slope of y on x, or null if x is constant."""
    return when(
        has_variation(x), try_divide(_comoment(x, y, weight), _comoment(x, x, weight))
    )


def _pearson(x: str, y: str, covariance: Column, variance_product: Column) -> Column:
    coefficient = try_divide(covariance, sqrt(variance_product))
    return when(
        has_variation(x) & has_variation(y) & ~isnan(coefficient),
        clamp(coefficient, -1.0, 1.0),
    )


def weighted_correlation(x: str, y: str, weight: str) -> Column:
    """Return the weighted Pearson correlation, or null if either variable is constant."""
    variance_product = _comoment(x, x, weight) * _comoment(y, y, weight)
    return _pearson(x, y, _comoment(x, y, weight), variance_product)


def correlation(x: str, y: str) -> Column:
    """Return the unweighted Pearson correlation. A constant variable yields null, not an error."""
    return _pearson(x, y, covar_pop(x, y), var_pop(x) * var_pop(y))
