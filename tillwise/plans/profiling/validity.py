"""Data quality checks for unparseable and invalid raw values."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_samp,
    when,
)

from tillwise.functions.exact import (
    exact_sum,
    round_amount,
    rounded_ratio,
    round_float_noise,
)
from tillwise.functions.geo import LATITUDE_LIMITS, LONGITUDE_LIMITS, STATE_CODES
from tillwise.functions.parsing import integer, timestamp_ntz_literal, number, timestamp
from tillwise.functions.statistics import weighted_count
from tillwise.operators.rows import create_literal_df, top_by_measure, union_by_name
from tillwise.plans.thresholds import AS_OF
from tillwise.sources.schemas import (
    AMOUNT_COLUMNS,
    COORDINATE_COLUMNS,
    INTEGER_COLUMNS,
    RAW_COLUMNS,
    TIMESTAMP_COLUMNS,
)
from tillwise.sources.tables import Source, open_tables, cast_raw_columns

_TARGET_TYPES = {
    **dict.fromkeys((*COORDINATE_COLUMNS, *AMOUNT_COLUMNS), "number"),
    **dict.fromkeys(INTEGER_COLUMNS, "integer"),
    **dict.fromkeys(TIMESTAMP_COLUMNS, "time"),
}
_PARSERS_BY_TYPE = {"number": number, "integer": integer, "time": timestamp}


def _is_approved_before_purchase() -> Column:
    return col("order_approved_at") < col("order_purchase_timestamp")


def _is_delivered_before_purchase() -> Column:
    return col("order_delivered_customer_date") < col("order_purchase_timestamp")


def invalid_timestamp_aggs(as_of: datetime) -> list[Column]:
    """Return aggregate expressions that count invalid timestamps in typed orders.

    They count purchases after ``as_of``, and deliveries and approvals that precede the purchase.
    """
    checks = {
        "future_dates": col("order_purchase_timestamp") > timestamp_ntz_literal(as_of),
        "delivered_before_purchase": _is_delivered_before_purchase(),
        "approved_before_purchase": _is_approved_before_purchase(),
    }
    return [count_if(is_invalid).alias(name) for name, is_invalid in checks.items()]


def _is_latitude_out_of_range() -> Column:
    return ~col("geolocation_lat").between(*LATITUDE_LIMITS)


def _is_longitude_out_of_range() -> Column:
    return ~col("geolocation_lng").between(*LONGITUDE_LIMITS)


def price_range_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for item prices and freight, and count invalid values.

    Returns one row. ``price_zero_negativo`` counts non-positive prices and ``freight_negativo``
    counts negative freight. These values are still included in the statistics.
    """
    return cast_raw_columns(open_tables(spark, source)["order_items"]).agg(
        count("*").alias("total"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        rounded_ratio(exact_sum("price"), count("price")).alias("price_avg"),
        round_amount(round_float_noise(stddev_samp("price"))).alias("price_stddev"),
        F.min("freight_value").alias("freight_min"),
        F.max("freight_value").alias("freight_max"),
        rounded_ratio(exact_sum("freight_value"), count("freight_value")).alias(
            "freight_avg"
        ),
        count_if(col("price") <= 0).alias("price_zero_negativo"),
        count_if(col("freight_value") < 0).alias("freight_negativo"),
    )


def order_date_checks(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the purchase timestamp range and count future purchases and out-of-order events.

    Returns one row. A purchase is in the future if it is later than ``as_of``. An approval or
    delivery is out of order if it precedes the purchase.
    """
    return cast_raw_columns(open_tables(spark, source)["orders"]).agg(
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
        *invalid_timestamp_aggs(as_of),
    )


def geolocation_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Count points outside the country or with an unknown state. A null count means none was found.

    Pre-aggregating by state and city lets the two distinct counts run over one row per location
    instead of every point.
    """
    location_counts = (
        cast_raw_columns(open_tables(spark, source)["geolocation"])
        .groupBy("geolocation_state", "geolocation_city")
        .agg(
            count("*").alias("points"),
            F.sum(when(_is_latitude_out_of_range(), 1)).alias("invalid_lat"),
            F.sum(when(_is_longitude_out_of_range(), 1)).alias("invalid_lng"),
        )
    )
    is_unknown_state = ~col("geolocation_state").isin(STATE_CODES)
    return location_counts.agg(
        coalesce(F.sum("points"), lit(0)).alias("total"),
        count_distinct("geolocation_state").alias("total_states"),
        count_distinct("geolocation_city").alias("total_cities"),
        F.sum("invalid_lat").alias("invalid_lat"),
        F.sum("invalid_lng").alias("invalid_lng"),
        F.sum(when(is_unknown_state, col("points"))).alias("invalid_states"),
    )


def invalid_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the item, order and geolocation rows with at least one invalid value.

    Unlike the individual checks, this counts each row once even if it fails several of them.
    """
    raw = open_tables(spark, source)
    invalid_conditions = {
        "order_items": (col("price") <= 0) | (col("freight_value") < 0),
        "orders": _is_approved_before_purchase() | _is_delivered_before_purchase(),
        "geolocation": _is_latitude_out_of_range() | _is_longitude_out_of_range(),
    }
    return union_by_name(
        cast_raw_columns(raw[table]).agg(
            lit(table).alias("table_name"), count_if(is_invalid).alias("invalid_rows")
        )
        for table, is_invalid in invalid_conditions.items()
    )


def _count_parse_failures(df: DataFrame, table: str) -> DataFrame:
    """Count non-null values by column and ``failure``, the raw text that failed to parse.

    ``failure`` is null for parseable values. Grouping by all failure columns at once collapses the
    rows with no failures into a single row before unpivoting.
    """
    columns = [name for name in RAW_COLUMNS[table] if name in _TARGET_TYPES]

    def get_unparseable_value(name: str) -> Column:
        parsed = _PARSERS_BY_TYPE[_TARGET_TYPES[name]](name)
        return when(parsed.isNull(), col(name)).alias(f"{name}_failure")

    stack_args = ", ".join(
        f"'{table}', '{name}', {name}_failure, {name}_cells" for name in columns
    )
    return (
        df.groupBy(*map(get_unparseable_value, columns))
        .agg(*(count(name).alias(f"{name}_cells") for name in columns))
        .selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (table_name, column_name, failure, cells)"
        )
    )


def cast_failure_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count cast failures per numeric and timestamp column, with the most frequent failing value.

    All other jobs read these values as null, so use this report to detect export format changes.
    """
    raw = open_tables(spark, source)
    key_columns = ["table_name", "column_name"]
    checked_columns = [
        {"table_name": table, "column_name": name, "target_type": _TARGET_TYPES[name]}
        for table, columns in RAW_COLUMNS.items()
        for name in columns
        if name in _TARGET_TYPES
    ]
    tables = dict.fromkeys(column["table_name"] for column in checked_columns)
    failure_stats = (
        union_by_name(_count_parse_failures(raw[table], table) for table in tables)
        .groupBy(*key_columns, "failure")
        .agg(F.sum("cells").alias("cells"))
        .groupBy(key_columns)
        .agg(
            F.sum("cells").alias("filled"),
            weighted_count("failure", "cells").alias("failures"),
            top_by_measure("failure", "cells")["failure"].alias("top_failure"),
        )
    )
    return (
        create_literal_df(
            spark,
            checked_columns,
            "table_name string, column_name string, target_type string",
        )
        .join(failure_stats, key_columns, "left")
        .fillna(0, ["filled", "failures"])
    )
