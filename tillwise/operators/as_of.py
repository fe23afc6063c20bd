"""As-of (point-in-time) join of rows to the value in effect at their timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    struct,
    to_date,
)

from tillwise.operators.joins import null_safe_lookup_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import union_by_name


def as_of_join(
    df: DataFrame, time_col: str, changes: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each row's time, or null if none.

    ``df`` should be materialized, and ``changes`` has one row per non-null key and ``valid_from``.
    Neither side is sorted or joined to the other's full history: rows are joined to a lookup table
    with the opening value and intraday changes for each key and day. Each window partition is
    therefore bounded by the number of days, even for a hot key.
    """
    change = struct("valid_from", value_col).alias("change")
    events_df = union_by_name(
        [
            changes.select(key, to_date("valid_from").alias("day"), change),
            df.select(key, to_date(time_col).alias("day")).dropna(),
        ]
    )
    prior_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = materialize(
        events_df.groupBy(key, "day")
        .agg(collect_list("change").alias("changes"))
        .withColumn("opening", F.max(array_max("changes")).over(prior_days))
    )
    applied_changes = F.filter(
        "changes", lambda entry: entry["valid_from"] <= col(time_col)
    )
    effective_value = coalesce(array_max(applied_changes), "opening")[value_col].alias(
        value_col
    )
    joined_df = null_safe_lookup_join(
        df.withColumn("day", to_date(time_col)), daily_df, [key, "day"], "left"
    )
    return joined_df.select(*df.columns, effective_value)
