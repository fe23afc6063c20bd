"""Look up a few keys in a large stored table without shuffling it.

The table is written sorted by a hash of its key. Parquet statistics then act as an index, letting
readers skip files and pages that cannot contain a given key.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import temporary_table

BUCKET = "key_bucket"

_NUM_BUCKETS = 2**30

# Beyond this many keys nearly every file has a match, so a bucket filter would prune nothing.
_MAX_FILTER_BUCKETS = 200


def hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), _NUM_BUCKETS).cast("int")


def cluster_by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add ``key_bucket``, then range-partition and sort by it in preparation for writing."""
    bucketed_df = df.withColumn(BUCKET, hash_bucket(key))
    return bucketed_df.repartitionByRange(BUCKET).sortWithinPartitions(BUCKET)


@contextmanager
def rows_for(stored: DataFrame, wanted: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield the rows of a clustered table that match ``wanted``, a stored table of distinct keys.

    The clustered table is shuffled only if there are too many keys to broadcast.
    """
    buckets = [
        bucket
        for (bucket,) in wanted.select(hash_bucket(key)).take(_MAX_FILTER_BUCKETS + 1)
    ]
    if len(buckets) <= _MAX_FILTER_BUCKETS:
        stored = stored.filter(col(BUCKET).isin(buckets))
    matched_df = lookup_join(stored.drop(BUCKET), wanted.select(key), key, "semi")
    with temporary_table(matched_df) as result_df:
        yield result_df
