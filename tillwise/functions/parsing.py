"""Strict parsers for raw string columns.

Spark's casts accept padding, exponents, ``NaN`` and partial dates. In an export these indicate
corrupt data, so each parser validates the format before casting and returns null on a mismatch.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trunc

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
INTEGER_PATTERN = r"[0-9]{1,9}"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> Column:
    return expr(
        rf"CASE WHEN `{column}` RLIKE r'\A{pattern}\z' THEN try_cast(`{column}` AS {sql_type}) END"
    )


def number(column: str) -> Column:
    """Parse a number of any length to the nearest double. Use ``functions.exact`` for arithmetic."""
    return _cast_if_matches(column, NUMBER_PATTERN, "double")


def integer(column: str) -> Column:
    """Parse a count or sequence number of one to nine digits."""
    return _cast_if_matches(column, INTEGER_PATTERN, "int")


def timestamp(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, unaffected by the session time zone."""
    return _cast_if_matches(column, TIMESTAMP_PATTERN, "timestamp_ntz")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for comparison with parsed timestamps."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_month(timestamp_col: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp_col.cast("date"), "month")
