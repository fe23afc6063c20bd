"""Layered Parquet tables that stay readable if a job is interrupted at any point.

Every write goes to a new folder, ``<root>/<layer>/<table>/<number>.<kind>.<label>``, and is
committed only once Spark writes its ``_SUCCESS`` marker. A table consists of its latest committed
``full`` folder (a snapshot) plus the committed ``more`` folders (appends) after it; a ``merged``
folder supersedes all earlier appends. Nothing is overwritten. Only one job at a time may write to
a table.
"""

import os
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.operators.rows import sum_of
from tillwise.session import run_concurrently, new_scratch_path
from tillwise.sources.paths import StoragePath

LAYERS = {
    "raw": "Exports as loaded, every column text",
    "staging": "Typed and cleaned rows",
    "marts": "Tables for BI and pricing decisions",
    "audit": "Load history, quarantined rows and quality reports",
}

DEFAULT_NAME = "tillwise"
DEFAULT_LABEL = "data"

_FULL, _MORE, _MERGED = "full", "more", "merged"
_VERSION_PATTERN = re.compile(
    rf"(?P<number>\d+)\.(?P<kind>{_FULL}|{_MORE}|{_MERGED})\.[\w-]+"
)


class Warehouse:
    """Tables named ``<layer>.<table>`` under one root folder.

    A write may carry a label, such as a micro-batch's number. A table that already holds the
    label is left as it is, which makes the write safe to repeat after a stop.
    """

    def __init__(
        self, spark: SparkSession, root: str | os.PathLike, name: str = DEFAULT_NAME
    ) -> None:
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot name a warehouse in the catalog")
        self.spark = spark
        self.root = StoragePath(spark, os.fspath(root)).absolute().rstrip("/")
        self.name = name
        # Committed folders are immutable, so their metadata is safe to cache.
        self._complete: set[str] = set()
        self._schemas: dict[str, StructType] = {}
        self._written_here: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, deleted on application exit."""
        root = new_scratch_path(spark, "warehouse")
        root_path = StoragePath(spark, root)
        root_path.create_folder()
        root_path.remove_on_exit()
        return cls(spark, root, name=root.rpartition("/")[2])

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        folders = self.folders(table)
        if not folders:
            raise LookupError(f"{table} has not been written to {self.root}")
        return self._open(folders)

    def read_part(self, table: str, label: str) -> DataFrame:
        """Read the rows written to a table under the given label."""
        return self._open(self._labelled(table, label))

    def base_and_appended(self, table: str) -> tuple[DataFrame, DataFrame]:
        """Return one DataFrame for the table's oldest active folder and one for the rest."""
        base_folder, *appended = self.folders(table)
        df = self._open([base_folder])
        return df, (
            self._open(appended)
            if appended
            else self.spark.read.schema(df.schema).parquet()
        )

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """Read a layer's tables, keyed by unqualified name. The raw layer can feed any job."""
        return {
            table.partition(".")[2]: self.read(table) for table in self.tables(layer)
        }

    def tables(self, layer: str) -> list[str]:
        names = StoragePath(self.spark, f"{self.root}/{layer}").names()
        candidates = (f"{layer}.{name}" for name in names if name.isidentifier())
        return list(filter(self.exists, candidates))

    def exists(self, table: str) -> bool:
        return bool(self.folders(table))

    def labels(self, table: str) -> list[str]:
        """Return the labels of the writes in the table's current snapshot."""
        return [folder.rpartition(".")[2] for folder in self.folders(table)]

    def folders(self, table: str) -> list[str]:
        """Return the folders in the table's current snapshot, oldest first."""
        active, is_merged = [], False
        for version in reversed(self._versions(table)):
            folder = f"{self._path(table)}/{version[0]}"
            if is_merged and version["kind"] != _FULL:
                continue
            if folder in self._complete or StoragePath(self.spark, folder).has(
                "_SUCCESS"
            ):
                self._complete.add(folder)
                active.append(folder)
                is_merged = version["kind"] == _MERGED
                if version["kind"] == _FULL:
                    break
        return active[::-1]

    def superseded(self, table: str) -> list[str]:
        """Return the replaced or abandoned folders that no new reader will open."""
        active = self.folders(table)
        folders = (
            f"{self._path(table)}/{version[0]}" for version in self._versions(table)
        )
        return [
            path
            for path in folders
            if active and path < active[-1] and path not in active
        ]

    def expire(self, table: str) -> None:
        """Delete the superseded folders written by this instance.

        Call this just before the next write to give readers of the previous version time to finish.
        Folders from earlier runs may have unknown readers and are left to a retention job.
        """
        for folder in self._written_here.intersection(self.superseded(table)):
            StoragePath(self.spark, folder).remove()
            self._written_here.remove(folder)
            self._complete.discard(folder)
            del self._schemas[folder]

    def replace(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._write(table, df, _FULL, label)

    def append(self, table: str, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` unless the label exists, and return the rows stored under that label."""
        return self._write(table, df, _MORE, label)

    def replace_appended(self, table: str, df: DataFrame) -> None:
        """Replace all rows appended since the table's last full write with ``df``."""
        self._write(table, df, _MERGED, None)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]], label: str | None = None
    ) -> dict[str, DataFrame]:
        """Rebuild independent tables concurrently, skipping any that already contain the label."""

        def build(table: str) -> DataFrame:
            if label and label in self.labels(table):
                return self.read(table)
            return self.replace(table, builders[table](), label)

        return run_concurrently(
            self.spark, {table: partial(build, table) for table in builders}
        )

    def checkpoint_path(self, table: str) -> str:
        """Return the checkpoint location of the stream that writes to a table.

        The checkpoint and the table are only valid together.
        """
        return f"{self.root}/checkpoints/{table}"

    def _path(self, table: str) -> str:
        layer, _, name = table.partition(".")
        if layer not in LAYERS or not name.isidentifier():
            raise ValueError(
                f"{table!r} is not <layer>.<table> with a layer of {list(LAYERS)}"
            )
        return f"{self.root}/{layer}/{name}"

    def _versions(self, table: str) -> list[re.Match]:
        """Return the parsed folder names of all table versions, committed or not, oldest first."""
        names = StoragePath(self.spark, self._path(table)).names()
        return list(filter(None, map(_VERSION_PATTERN.fullmatch, names)))

    def _labelled(self, table: str, label: str) -> list[str]:
        return [
            folder for folder in self.folders(table) if folder.endswith(f".{label}")
        ]

    def _open(self, folders: list[str]) -> DataFrame:
        schema = self._schemas.get(folders[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*folders)

    def _write(
        self, table: str, df: DataFrame, kind: str, label: str | None
    ) -> DataFrame:
        if label and (existing_folders := self._labelled(table, label)):
            return self._open(existing_folders)
        latest = max(
            (int(version["number"]) for version in self._versions(table)), default=0
        )
        name = f"{latest + 1:010d}.{kind}.{label or DEFAULT_LABEL}"
        if not _VERSION_PATTERN.fullmatch(name):
            raise ValueError(f"the label {label!r} cannot be part of a folder's name")
        folder = f"{self._path(table)}/{name}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, mode="errorifexists")
        self._schemas[folder] = df.schema
        self._written_here.add(folder)
        return self._open([folder])


def get_or_create_warehouse(
    spark: SparkSession, warehouse: Warehouse | None
) -> Warehouse:
    """Return the given warehouse, or create a scratch warehouse if none is provided."""
    return warehouse or Warehouse.scratch(spark)


def merge_running_totals(
    warehouse: Warehouse, table: str, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a small table's updated running totals, summing each non-key ``delta_df`` column."""
    if warehouse.exists(table):
        warehouse.expire(table)
        delta_df = delta_df.unionByName(warehouse.read(table).select(delta_df.columns))
    sums = (
        sum_of(delta_df, name).alias(name)
        for name in delta_df.columns
        if name not in keys
    )
    return delta_df.groupBy(*keys).agg(*sums)
