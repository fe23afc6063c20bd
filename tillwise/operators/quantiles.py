"""Exact quantiles without collecting a whole group into a single task.

Spark's ``percentile`` keeps all of a group's distinct values in one task's memory and interpolates
in floating point. Here, per-block counts identify the blocks that contain the target positions,
only those blocks are sorted, and the interpolation is exact.

The input is a table of value counts: the group keys, an amount and its ``copies``. An amount may
appear in several rows, and null amounts are ignored.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, nvl2, when

from tillwise.functions.exact import evaluate_exact
from tillwise.functions.parsing import number
from tillwise.operators.lineage import materialize
from tillwise.operators.ranking import (
    compute_block_offsets,
    join_offsets,
    with_magnitude_blocks,
    running_sum,
)
from tillwise.operators.rows import COPIES, count_copies

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def count_amounts(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return value counts of a raw text column, counting first to avoid parsing duplicates."""
    return count_copies(df, *keys, text_col).withColumn(text_col, number(text_col))


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return value counts of a numeric column, materialized as position lookups read them twice."""
    return materialize(count_copies(df, *keys, value_col))


def get_values_at_positions(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions_fn: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return each group's ``size`` and its values at zero-based positions in ascending order.

    ``positions_fn`` maps the group size to the named target positions. Groups with no values are
    omitted; with no keys, the result always has exactly one row.
    """
    size = col(f"{COPIES}_total")
    positions = positions_fn(size)
    blocked_df = with_magnitude_blocks(
        counts_df.select(
            *keys, value_col, nvl2(value_col, COPIES, lit(0)).alias(COPIES)
        ),
        value_col,
    )
    block_start = col(f"{COPIES}_before")
    block_end = col(f"{COPIES}_through")
    target_blocks = compute_block_offsets(blocked_df, keys, [COPIES]).filter(
        reduce(
            operator.or_,
            ((block_start <= pos) & (pos < block_end) for pos in positions.values()),
        )
    )
    end = col("end")
    start = end - col(COPIES)
    agg_exprs = (
        F.max(when((start <= pos) & (pos < end), col(value_col))).alias(name)
        for name, pos in positions.items()
    )
    return (
        join_offsets(blocked_df, target_blocks, keys)
        .withColumn("end", running_sum(COPIES, keys, [value_col]))
        .groupBy(*keys)
        .agg(F.max(size).alias("size"), *agg_exprs)
    )


def quantile_position(fraction: float, size: Column) -> Column:
    """Return a quantile's zero-based position among ``size`` sorted values, as an exact decimal."""
    return (size - 1) * Decimal(str(fraction))


def compute_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles per group, interpolating linearly between the two nearest values."""

    def get_positions(size: Column) -> dict[str, Column]:
        return {
            f"{name}_{side}": round_fn(quantile_position(fraction, size)).cast("long")
            for name, fraction in fractions.items()
            for side, round_fn in (("below", floor), ("above", ceil))
        }

    def quantile_expr(name: str) -> Column:
        per_mille = quantile_position(fractions[name], col("size")) % 1 * 1000

        def interpolate(lower: Column, upper: Column) -> Column:
            return lower + (upper - lower) * per_mille / 1000

        return evaluate_exact(interpolate, f"{name}_below", f"{name}_above").alias(name)

    return get_values_at_positions(counts_df, keys, value_col, get_positions).select(
        *keys, *map(quantile_expr, fractions)
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` per group from raw rows rather than value counts."""
    return compute_quantiles(
        count_values(df, keys, value_col), keys, value_col, {"median": 0.5}
    )


def quantile(counts_df: DataFrame, value_col: str, fraction: float) -> Column:
    """Return a single quantile over all values as a scalar subquery."""
    return compute_quantiles(counts_df, [], value_col, {"quantile": fraction}).scalar()


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add Tukey's ``lower_fence`` and ``upper_fence`` to rows with ``q1`` and ``q3``."""
    lower = evaluate_exact(lambda q1, q3: q1 - (q3 - q1) * IQR_MULTIPLIER, "q1", "q3")
    upper = evaluate_exact(lambda q1, q3: q3 + (q3 - q1) * IQR_MULTIPLIER, "q1", "q3")
    return quartiles.withColumns({"lower_fence": lower, "upper_fence": upper})


def compute_iqr_fences(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``q1``, ``median``, ``q3`` and both IQR fences per group."""
    return with_fences(compute_quantiles(counts_df, keys, value_col, QUARTILES))


def fence_side(value_col: str) -> Column:
    """Return ``above`` or ``below`` for a value strictly outside the fences, otherwise null."""
    return when(col(value_col) > col("upper_fence"), "above").when(
        col(value_col) < col("lower_fence"), "below"
    )
