"""A merge-on-read warehouse table that supports upserts by key without a full rewrite."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillwise.operators.joins import lookup_join
from tillwise.operators.lookup import BUCKET, hash_bucket, cluster_by_bucket, rows_for
from tillwise.operators.rows import COPIES, deduplicate_by_key
from tillwise.operators.skew import estimate_input_bytes
from tillwise.sources.warehouse import Warehouse

# Compact once this many parts have been appended, since each one adds read overhead.
PARTS_PER_MERGE = 50


class KeyedTable:
    """A clustered base plus appended deltas. The greatest row per key by ``order`` is current.

    The base is only rewritten once the deltas have grown to its size, so the amortized cost stays
    proportional to the volume of changes.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, key: str, order: Sequence[str]
    ) -> None:
        self.warehouse, self.table = warehouse, table
        self._key, self._order = key, order

    def exists(self) -> bool:
        return self.warehouse.exists(self.table)

    def reset(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which must have unique keys."""
        self.warehouse.replace(self.table, cluster_by_bucket(rows, self._key))

    def append(self, updates: DataFrame, label: str) -> DataFrame:
        """Append updates once per label and return the stored rows.

        Each update must supersede the current row for its key.
        """
        bucketed = updates.withColumn(
            BUCKET, hash_bucket(self._key)
        ).sortWithinPartitions(BUCKET)
        return self.warehouse.append(self.table, bucketed, label).drop(BUCKET)

    def current(self) -> DataFrame:
        """Return the current row per key. The base is not shuffled while the deltas are small."""
        base, deltas = self.warehouse.base_and_appended(self.table)
        unchanged = lookup_join(base, deltas.select(self._key), self._key, "anti")
        return unchanged.unionByName(self.newest(deltas)).drop(BUCKET)

    @contextmanager
    def current_for(self, lookup_keys: DataFrame) -> Iterator[DataFrame]:
        """Yield the current rows for ``lookup_keys``, a materialized table of distinct keys."""
        with rows_for(
            self.warehouse.read(self.table), lookup_keys, self._key
        ) as matched:
            yield self.newest(matched)

    def newest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, keeping the latest version of each key."""
        return deduplicate_by_key(rows, self._key, self._order).drop(COPIES)

    def compact_if_due(self) -> None:
        """Compact the table if it has too many parts, dropping superseded rows.

        Compaction discards the parts' labels, so none of them may still be awaiting a replay.
        """
        if len(self.warehouse.folders(self.table)) <= PARTS_PER_MERGE:
            return
        self.warehouse.expire(self.table)
        base, deltas = self.warehouse.base_and_appended(self.table)
        if estimate_input_bytes(deltas) >= estimate_input_bytes(base):
            self.reset(self.current())
        else:
            self.warehouse.replace_appended(
                self.table, cluster_by_bucket(self.newest(deltas), self._key)
            )
