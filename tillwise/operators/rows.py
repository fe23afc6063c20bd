"""Count, deduplicate and union rows. Partial aggregation combines hot keys before the shuffle."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    from_json,
    inline,
    isnotnull,
    lit,
    negate,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from tillwise.functions.exact import exact_sum

COPIES = "copies"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def count_copies(
    df: DataFrame, *columns: Column | str, name: str = COPIES
) -> DataFrame:
    """Count the rows for each distinct combination of the given columns."""
    return df.groupBy(*columns).agg(count("*").alias(name))


def row_digest(*columns: str) -> Column:
    """Return a 16-byte hash of the given text columns, for use in equality comparisons."""
    return unhex(substring(sha2(to_json(array(*columns)), 256), 1, 32))


def deduplicate_by_key(df: DataFrame, key: str, first: Sequence[str] = ()) -> DataFrame:
    """Keep one row per non-null key, with the key's original row count in ``copies``.

    The greatest row is kept, comparing the columns in ``first`` and then the rest in order, with
    nulls lowest. The result is therefore independent of input order and partitioning.
    """
    order_by = [
        *first,
        *(name for name in df.columns if name != key and name not in first),
    ]
    columns = (key if name == key else f"chosen.{name}" for name in df.columns)
    return (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.max(struct(*order_by)).alias("chosen"), count("*").alias(COPIES))
        .select(*columns, COPIES)
    )


def max_value_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the maximum value of ``column`` for each non-null key."""
    return df.filter(isnotnull(key)).groupBy(key).agg(F.max(column).alias(column))


def top_by_measure(name: str, measure: str, *extra_cols: str) -> Column:
    """Aggregate to a struct for the row with the highest measure, ignoring null names and measures.

    Ties are broken by the smallest name.
    """
    candidate = struct(negate(measure).alias("descending"), name, measure, *extra_cols)
    return F.min(when(isnotnull(name) & isnotnull(measure), candidate))


def sum_of(df: DataFrame, column: str) -> Column:
    """Return an aggregate expression for the exact sum of a count or amount column."""
    return exact_sum(column) if dict(df.dtypes)[column] == "double" else F.sum(column)


def grand_total(df: DataFrame, column: str) -> Column:
    """Return a column's sum as a scalar subquery; a global window would put all rows in one task."""
    return df.agg(sum_of(df, column)).scalar()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a literal DataFrame without a Python worker, e.g. for rows a report must always show."""
    values = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(values))
