"""Exact-size random samples that are independent of input order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillwise.operators.rows import COPIES

_OVERSAMPLING_MARGIN = 100


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows of a materialized DataFrame with the lowest hashes, in hash order.

    Rows that are very unlikely to be selected are filtered out first. Otherwise every task would
    send its own top ``size`` rows to the final task, whose input would grow with the table.
    """
    uniform_hash = shiftrightunsigned(xxhash64(*df.columns), 12) / 2**52
    candidates_df = df.filter(
        uniform_hash * df.count() < 2 * size + _OVERSAMPLING_MARGIN
    )
    return candidates_df.orderBy(uniform_hash).limit(size)


def _interarrival_time(copy_idx: Column, seed: int) -> Column:
    """Return the exponential interarrival time between a row's previous copy and this one."""
    uniform = (
        shiftrightunsigned(xxhash64("identity", copy_idx, lit(seed)), 12) + 0.5
    ) / 2**52
    return -log(uniform) / (col(COPIES) - copy_idx)


def deterministic_sample(counts_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, treating each input row as ``copies`` identical rows.

    Every copy gets an exponential arrival time and the earliest are selected, which gives a uniform
    sample. A row's arrival times can be generated in order (Renyi's representation of order
    statistics), so only rows whose first copy is among the earliest are exploded, and a row with a
    billion copies costs no more than one with ``size``.
    """
    columns = [name for name in counts_df.columns if name != COPIES]
    zero = lit(0).cast("long")
    candidates_df = (
        counts_df.groupBy(*columns)
        .agg(F.sum(COPIES).alias(COPIES))
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        .withColumn("identity", xxhash64(*columns, *map(isnull, columns)))
        .withColumn("first_arrival", _interarrival_time(zero, seed))
        .orderBy("first_arrival", *columns)
        .limit(size)
    )
    copy_idx = explode(sequence(zero, least(COPIES, lit(size)) - 1))
    copy_window = Window.partitionBy(*columns).orderBy("copy")
    return (
        candidates_df.withColumn("copy", copy_idx)
        .withColumn(
            "arrival", F.sum(_interarrival_time(col("copy"), seed)).over(copy_window)
        )
        .orderBy("arrival", *columns)
        .limit(size)
        .select(*columns)
    )
