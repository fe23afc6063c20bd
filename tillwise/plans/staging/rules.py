"""Validation rules and scope filters for raw rows.

Each raw row gets the first outcome that applies: *rejected* as invalid and quarantined, *filtered*
as out of scope, dropped as a *duplicate*, or staged.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tillwise.functions.geo import LATITUDE_LIMITS, LONGITUDE_LIMITS
from tillwise.functions.parsing import number
from tillwise.sources.schemas import (
    DELIVERED,
    REVIEW_SCORES,
    UNDEFINED_PAYMENT,
    first_column,
)


def _get_validation_rules(table: str) -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by reject reason."""
    key = first_column(table)
    rules = {f"no_{key}": isnotnull(key)}
    match table:
        case "order_items":
            rules["bad_price"] = number("price") > 0
            rules["bad_freight"] = number("freight_value") >= 0
        case "order_payments":
            rules["bad_value"] = number("payment_value").isNotNull()
        case "order_reviews":
            rules["bad_score"] = col("review_score").isin(*REVIEW_SCORES)
        case "geolocation":
            rules["bad_latitude"] = number("geolocation_lat").between(*LATITUDE_LIMITS)
            rules["bad_longitude"] = number("geolocation_lng").between(
                *LONGITUDE_LIMITS
            )
    return rules


def reject_reason(table: str) -> Column:
    """Return the reject reason of the first rule a raw row fails, or null if the row is valid."""
    failures = (
        when(is_valid, None).otherwise(reason)
        for reason, is_valid in _get_validation_rules(table).items()
    )
    return coalesce(*failures)


def is_in_scope(table: str) -> Column:
    """Return the scope predicate: orders must be delivered and payment types must be defined."""
    match table:
        case "orders":
            return col("order_status").eqNullSafe(DELIVERED)
        case "order_payments":
            return isnotnull("payment_type") & (
                col("payment_type") != UNDEFINED_PAYMENT
            )
    return lit(True)


def is_accepted(table: str) -> Column:
    """Return a predicate matching raw rows that are valid and in scope."""
    return reduce(
        operator.and_, _get_validation_rules(table).values(), is_in_scope(table)
    )
