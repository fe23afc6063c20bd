"""Inner, left and anti joins that handle key skew on the left side."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tillwise.operators.rows import unique_column_name
from tillwise.operators.skew import HotKeys, find_hot_keys, is_small

# Salts are hash-partitioned. With only one salt per partition, collisions would cause skew.
_SALTS_PER_PARTITION = 16


def _salt_count(key: str, hot_keys: HotKeys) -> Column:
    salt_counts = {
        value: math.ceil(size * _SALTS_PER_PARTITION)
        for value, size in hot_keys.items()
    }
    count_expr = when(isnull(key), salt_counts.pop(None, 1))
    if salt_counts:
        count_map = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )
        count_expr = count_expr.when(col(key).isin(*salt_counts), count_map[col(key)])
    return count_expr.otherwise(1)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join with salting, spreading each hot key's left rows over as many tasks as they need.

    Only the right rows of hot keys are replicated, in proportion to the key's size, so replication
    of a table with unique keys is bounded by the number of partitions. Without hot keys this is a
    plain join, which reuses any existing partitioning.

    The salt comes from the row's partition id: unlike a hash it also spreads identical rows, and
    unlike a random number it is stable across task retries.
    """
    if not hot_keys:
        return left.join(right, key, how)
    salt_col = unique_column_name("salt", left, right)
    n_salts = _salt_count(key, hot_keys)
    salted_df = left.withColumn(salt_col, spark_partition_id() % n_salts)
    replicated_df = right.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table that is usually small, such as per-category aggregates.

    Its size is not guaranteed, so it is broadcast only if small on disk; otherwise the join is salted.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, find_hot_keys(df, key), how)


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` on any number of join keys, treating nulls as equal."""
    join_key = unique_column_name("joint_key", df, lookup_df)
    key_expr = to_json(struct(*keys))
    right = lookup_df.withColumn(join_key, key_expr).drop(*keys)
    return lookup_join(df.withColumn(join_key, key_expr), right, join_key, how).drop(
        join_key
    )
