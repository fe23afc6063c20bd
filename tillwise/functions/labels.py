"""Format display labels for chart data. Null inputs produce null labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    concat,
    format_number,
    left,
    lit,
    lower,
    lpad,
    monthname,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    year,
)

from tillwise.functions.exact import exact_ratio, round_amount

CURRENCY = "R$ "


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters. ``initcap`` would miss those after ``'`` and ``-``."""
    words = split(text, r"(?<=\P{L})(?=\p{L})")
    capitalized = transform(
        words,
        lambda word: concat(upper(left(word, lit(1))), lower(substr(word, lit(2)))),
    )
    return array_join(capitalized, "")


def _format_currency(value: Column, digits: Column) -> Column:
    return concat(when(value < 0, CURRENCY + "-").otherwise(CURRENCY), digits)


def _round_abs(value: Column) -> Column:
    return round_amount(F.abs(value))


def price_label(value: Column) -> Column:
    """Format an amount as ``R$ 1,234.50``."""
    return _format_currency(value, format_number(_round_abs(value), 2))


def whole_money_label(value: Column) -> Column:
    """Format an amount as ``R$ 1.234``: no cents, half-even rounding, dot thousands separator."""
    digits = format_number(bround(_round_abs(value), 0), 0)
    return _format_currency(value, translate(digits, ",", "."))


def millions_label(value: Column) -> Column:
    """Format an amount in millions as ``R$ 12.5M``, rounded half-even to one decimal place."""
    millions = bround(exact_ratio(_round_abs(value), lit(1_000_000)), 1)
    digits = translate(format_number(millions, 1), ",", "")
    return _format_currency(value, concat(digits, lit("M")))


def count_label(count: Column) -> Column:
    """Format a count as ``12,345``."""
    return format_number(count, 0)


def percent_label(percentage: Column) -> Column:
    """Format a percentage as ``12.5%``."""
    return concat(format_number(percentage, 1), lit("%"))


def month_label(month: Column | str) -> Column:
    """Format a date's month and year as ``Jan/2024``."""
    return concat(monthname(month), lit("/"), lpad(year(month).cast("string"), 4, "0"))
