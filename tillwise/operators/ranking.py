"""Running totals and ranks over groups too large to sort in one task.

The sort order is split into contiguous blocks. A prefix sum over each group's block totals gives
every block an offset, from which its running total is computed in a separate window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    log1p,
    rank,
    signum,
    spark_partition_id,
)

from tillwise.operators.joins import null_safe_lookup_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import count_copies
from tillwise.operators.skew import HotKeys, is_hot

BLOCK = "block"

# A block's relative width is under 1%, giving about 10,000 blocks over the full range of amounts.
_BLOCKS_PER_LOG_UNIT = 128
_MIN_SCALE = 0.001


def with_magnitude_blocks(df: DataFrame, value_col: str) -> DataFrame:
    """Add a log-scale block id that increases with ``value_col``, without a pass over the data.

    Equal values share a block, so aggregate them into value counts first.
    """
    scaled = col(value_col).cast("double") / _MIN_SCALE
    block_id = floor(signum(scaled) * log1p(F.abs(scaled)) * _BLOCKS_PER_LOG_UNIT)
    return df.withColumn(BLOCK, block_id)


def with_range_blocks(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Assign rows to blocks of roughly equal size by range partitioning on any sort order.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def compute_block_offsets(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per group and block, with three sums for each measure ``m``.

    ``m_before`` covers the group's preceding blocks, ``m_through`` also includes the current block,
    and ``m_total`` covers the whole group.
    """
    block_sums = df.groupBy(*keys, BLOCK).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    running_window = Window.partitionBy(*keys).orderBy(BLOCK)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {}
    for name in measures:
        cumulative_sum = F.sum(name).over(running_window)
        offsets[f"{name}_before"] = cumulative_sum - col(name)
        offsets[f"{name}_through"] = cumulative_sum
        offsets[f"{name}_total"] = F.sum(name).over(group_window)
    return block_sums.withColumns(offsets).drop(*measures)


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {name: f"right_{name}" for name in keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions).drop(
        *aliases.values()
    )


def join_offsets(df: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join rows to their block's offsets, treating null keys as equal."""
    return _join_null_safe(df, offsets, [*keys, BLOCK])


def running_sum(
    measure: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the inclusive running sum for rows already joined to their block's offsets."""
    block_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return col(f"{measure}_before") + F.sum(measure).over(block_window)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``m_running`` and ``m_total`` for each measure ``m`` to rows that have a block id."""
    joined_df = join_offsets(df, compute_block_offsets(df, keys, measures), keys)
    return joined_df.select(
        *(name for name in df.columns if name != BLOCK),
        *(
            running_sum(name, keys, order_by).alias(f"{name}_running")
            for name in measures
        ),
        *(f"{name}_total" for name in measures),
    )


def _rank_with_window(df: DataFrame, key: str, value_col: str) -> DataFrame:
    rank_window = Window.partitionBy(key).orderBy(value_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "rank": rank().over(rank_window).cast("long"),
            "group_size": count("*").over(group_window),
            "group_min": F.min(value_col).over(group_window),
        }
    )


def _rank_in_blocks(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Rank distinct values and join back, so even a group of all ties does not land in one task."""
    counts_df = count_copies(df, key, value_col, name="tied")
    ranks_df = with_running_totals(
        with_magnitude_blocks(counts_df, value_col), [key], [value_col], ["tied"]
    ).selectExpr(
        key, value_col, "tied_running - tied + 1 AS rank", "tied_total AS group_size"
    )
    min_df = df.groupBy(key).agg(F.min(value_col).alias("group_min"))
    return null_safe_lookup_join(
        df, materialize(_join_null_safe(ranks_df, min_df, [key])), [key, value_col]
    )


def rank_within_groups(
    df: DataFrame, key: str, value_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Add each row's ascending ``rank`` by a numeric column, plus ``group_size`` and ``group_min``.

    Ties share a rank. Groups with hot keys are ranked in blocks.
    """
    if not hot_keys:
        return _rank_with_window(df, key, value_col)
    non_hot_df = _rank_with_window(df.filter(~is_hot(key, hot_keys)), key, value_col)
    return non_hot_df.unionByName(
        _rank_in_blocks(df.filter(is_hot(key, hot_keys)), key, value_col)
    )
