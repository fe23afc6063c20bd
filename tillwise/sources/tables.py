"""Job input sources: a folder of Parquet tables, or a mapping of table names to DataFrames."""

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.parsing import integer, number, timestamp
from tillwise.sources.schemas import (
    AMOUNT_COLUMNS,
    COORDINATE_COLUMNS,
    INTEGER_COLUMNS,
    ITEM_AMOUNT_COLUMNS,
    RAW_COLUMNS,
    SCHEMAS,
    TIMESTAMP_COLUMNS,
)

Tables = Mapping[str, DataFrame]
Source = str | os.PathLike | Tables

_PARSERS_BY_COLUMN = {
    **dict.fromkeys((*COORDINATE_COLUMNS, *AMOUNT_COLUMNS), number),
    **dict.fromkeys(INTEGER_COLUMNS, integer),
    **dict.fromkeys(TIMESTAMP_COLUMNS, timestamp),
}


def file_name(table: str) -> str:
    """Return the name of a table's Parquet file or folder within a source folder."""
    return f"raw_{table}.parquet" if table in RAW_COLUMNS else f"{table}.parquet"


class _LazyParquetTables(Tables):
    """Opens tables on access. Schemas are explicit, so opening a table triggers no Spark job."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[table]).parquet(
            f"{self._path}/{file_name(table)}"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a source's tables keyed by name, such as ``order_items`` or ``stage_files``."""
    return (
        source
        if isinstance(source, Mapping)
        else _LazyParquetTables(spark, os.fspath(source))
    )


def cast_raw_columns(df: DataFrame) -> DataFrame:
    """Cast all numeric and timestamp columns of a raw table. Unparseable values become null."""
    columns_to_cast = (name for name in df.columns if name in _PARSERS_BY_COLUMN)
    return df.withColumns(
        {name: _PARSERS_BY_COLUMN[name](name) for name in columns_to_cast}
    )


def cast_item_amounts(items: DataFrame) -> DataFrame:
    """Cast the price and freight of raw items to numbers, leaving other columns unchanged."""
    return items.withColumns({name: number(name) for name in ITEM_AMOUNT_COLUMNS})
