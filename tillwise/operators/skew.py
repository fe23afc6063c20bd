"""Hot key detection and shuffle strategies that mitigate data skew.

Skew handling only affects how rows are distributed across tasks, never the output rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from tillwise.operators.rows import (
    COPIES,
    count_copies,
    grand_total,
    unique_column_name,
)
from tillwise.session import get_shuffle_partitions

# A table within both limits is small enough to broadcast or process in a single task. The byte
# limit alone is not enough, since millions of duplicate rows compress to almost nothing.
SMALL_BYTES = 8 * 2**20
SMALL_ROWS = 250_000

SAMPLE_SHARE = 0.01

# Keys with fewer hits in the sample are sampling noise or have too few rows to cause skew.
_MIN_SAMPLE_HITS = 10

# Copies are expanded in stages to keep each exploded array small.
_EXPANSION_CHUNK_SIZES = (10**8, 1000)

# Maps each hot key to its row count as a multiple of the average shuffle partition size.
HotKeys = Mapping[str | int | None, float]


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size from plan statistics. An unknown size yields a very large value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


@dataclass(frozen=True)
class _TableCacheKey:
    """Cache key that assumes tables with the same plan and input size have the same row count."""

    plan_hash: int
    size: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _row_count(table: _TableCacheKey) -> int:
    return table.rows.coalesce(1).count()


def is_small(rows: DataFrame) -> bool:
    """Return whether a stored table is within ``SMALL_BYTES`` and ``SMALL_ROWS``.

    Rows are counted only if the byte check passes and the count is cached, so this is always cheap.
    """
    size = estimate_input_bytes(rows)
    return (
        size <= SMALL_BYTES
        and _row_count(_TableCacheKey(rows.semanticHash(), size, rows)) <= SMALL_ROWS
    )


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the keys, including null, that have more rows than an average shuffle partition.

    By definition there are fewer hot keys than partitions. They are estimated by sampling the key
    column, so pass a stored table rather than a DataFrame with a long lineage.
    """
    if is_small(rows):
        return {}
    key_counts = count_copies(
        rows.select(key).sample(SAMPLE_SHARE, seed=0), key, name="hits"
    )
    avg_partition_rows = grand_total(key_counts, "hits") / get_shuffle_partitions(
        rows.sparkSession
    )
    hot_keys_df = (
        key_counts.filter(col("hits") > _MIN_SAMPLE_HITS)
        .select(key, (col("hits") / avg_partition_rows).alias("partitions"))
        .filter("partitions > 1")
    )
    return dict(hot_keys_df.collect())


def is_hot(key: str, hot: HotKeys) -> Column:
    """Return a boolean column, never null, that flags rows with a hot key."""
    non_null_keys = [value for value in hot if value is not None]
    return when(isnull(key), None in hot).otherwise(col(key).isin(non_null_keys))


def skew_aware_distinct(
    rows: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Deduplicate a stored table ahead of a join or aggregation on ``key``.

    Without hot keys, rows are shuffled by ``key`` alone so the next step reuses the partitioning
    and sort order. With hot keys, rows are partially aggregated and shuffled by all columns.
    """
    if hot is None:
        hot = find_hot_keys(rows, key)
    if hot:
        return rows.distinct()
    non_key_columns = (name for name in rows.columns if name != key)
    row_number = F.row_number().over(
        Window.partitionBy(key, *non_key_columns).orderBy(key)
    )
    return (
        rows.repartition(key)
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )


def expand_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row of a stored table ``copies`` times.

    Rows with high counts are first split into chunks, which are repartitioned across all tasks.
    """
    copies = col(COPIES)
    offset_column = unique_column_name("portion", counts_df)
    high_count_df = counts_df.filter(copies > _EXPANSION_CHUNK_SIZES[-1])
    for chunk_size in _EXPANSION_CHUNK_SIZES:
        high_count_df = (
            high_count_df.withColumn(
                offset_column, explode(sequence(lit(0), copies - 1, lit(chunk_size)))
            )
            .withColumn(COPIES, least(copies - col(offset_column), lit(chunk_size)))
            .drop(offset_column)
            .repartition(get_shuffle_partitions(counts_df.sparkSession))
        )
    chunks_df = counts_df.filter(copies <= _EXPANSION_CHUNK_SIZES[-1]).union(
        high_count_df
    )
    expanded_df = chunks_df.withColumn(
        COPIES, explode(array_repeat(copies, copies.cast("int")))
    )
    return expanded_df.drop(COPIES)
