"""Arithmetic on amounts and counts that avoids floating-point representation error.

Amounts are stored as the double nearest to the source value, regardless of its length, which
preserves numeric ordering. Arithmetic uses fixed-point micros (integer millionths) and rounds the
result once, so 0.1 + 0.2 equals 0.3, equal means compare equal, and sums are independent of row
order. Values too precise or too large for micros fall back to floating point and are never dropped.
"""

import operator
from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

_MICROS_PER_UNIT = 10**6

# Every integer below this limit is exactly representable as a double.
_EXACT_INTEGER_LIMIT = 2**53


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def _to_micros(values: list[Column]) -> tuple[list[Column], Column]:
    """Return the values in micros and a flag indicating whether all conversions were lossless."""
    micros = [rint(value * _MICROS_PER_UNIT) for value in values]
    pairs = zip(micros, values, strict=True)
    checks = (
        (scaled / _MICROS_PER_UNIT == value) & (F.abs(scaled) < _EXACT_INTEGER_LIMIT)
        for scaled, value in pairs
    )
    return micros, reduce(operator.and_, checks)


def evaluate_exact(formula: Callable[..., Column], *amounts: Column | str) -> Column:
    """Evaluate a linear combination of amounts, using micros when the conversion is lossless."""
    values = list(map(_to_double, amounts))
    micros, is_lossless = _to_micros(values)
    return when(is_lossless, formula(*micros) / _MICROS_PER_UNIT).otherwise(
        formula(*values)
    )


def exact_multiply(value: Column | str, count: Column | str) -> Column:
    """Multiply an amount by an integer ``count``."""
    return evaluate_exact(lambda amount: amount * _to_double(count), value)


def difference(value: Column | str, subtrahend: Column | str) -> Column:
    return evaluate_exact(operator.sub, value, subtrahend)


def exact_sum(
    value: Column | str, weight_col: str | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum an amount in a group or ``over`` a window, optionally weighted by an integer column.

    Whole micros are summed as decimals, and any remainders are summed as doubles.
    """

    def sum_terms(terms: Column) -> Column:
        return F.sum(terms) if over is None else F.sum(terms).over(over)

    value = _to_double(value)
    scaled = coalesce(rint(value * _MICROS_PER_UNIT).try_cast("long"), lit(0))
    micros = scaled.cast("decimal(19,0)")
    remainder = value - scaled / _MICROS_PER_UNIT
    if weight_col:
        micros = micros * col(weight_col).cast("decimal(18,0)")
        remainder = remainder * col(weight_col)
    return (sum_terms(micros) * (Decimal(1) / _MICROS_PER_UNIT)).cast(
        "double"
    ) + sum_terms(remainder)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return the unrounded percentage, or null if ``whole`` is zero."""
    return ratio(_to_double(part) * 100, whole)


def exact_ratio(
    numerator: Column | str, denominator: Column | str, factor: int = 1
) -> Column:
    """Return the double nearest the exact quotient times ``factor``, for comparing or rounding."""
    values = [_to_double(numerator), _to_double(denominator)]
    micros, is_lossless = _to_micros(values)
    exact, fallback = (
        try_divide(num * factor, denom) for num, denom in (micros, values)
    )
    return when(is_lossless, exact).otherwise(fallback)


def round_amount(value: Column | str) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return F.round(_to_double(value), 2)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the exact quotient rounded to two decimals, or null if the denominator is zero."""
    return round_amount(exact_ratio(numerator, denominator))


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """Return the exact percentage rounded to two decimals, or null if ``whole`` is zero."""
    return round_amount(exact_ratio(part, whole, 100))


def round_float_noise(value: Column) -> Column:
    """Round a computed double to ten decimal places to remove floating-point noise.

    Square roots are inexact. Rounding restores a bound such as 10.005 to its true value, so a
    price equal to the bound is not treated as outside it and the bound itself rounds up.
    """
    return F.round(value, 10)
