"""Split CSV files of any size into segments of complete records, in parallel.

A newline ends a record unless it follows an odd number of quotes. Files are read as lines across
input splits, and each chunk of lines computes its record boundaries for both quote parities. A
running quote count selects the right one, and only records that span chunks need reassembly.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    get,
    is_valid_utf8,
    isnull,
    left,
    length,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from tillwise.operators.joins import null_safe_lookup_join
from tillwise.operators.lineage import temporary_table
from tillwise.operators.ranking import BLOCK, with_running_totals
from tillwise.sources.csv_files import BROKEN_QUOTING, FILE_COLUMNS
from tillwise.sources.paths import StoragePath
from tillwise.sources.schemas import RAW_COLUMNS

LINES_PER_CHUNK = 1000

# A record must fit in one row. Longer records are not reassembled, and their file is rejected.
LONGEST_RECORD_BYTES = 2**28

_SPLIT_KEYS = ("file_name", BLOCK)
_COMPLETE_RECORD = r'\G(?:[^"\n]++|"[^"]*+")*+\n'
_FILE_SYSTEM_PREFIX = r"^[^/]*:(//[^/]*)?"
_BYTE_ORDER_MARK_BYTES = 3


def _infer_target_table(file_name: Column) -> Column:
    """The one table that a file's name mentions, as ``shop_order_items_2024.csv`` does."""
    base_name = lower(substring_index(file_name, "/", -1))
    normalized_name = regexp_replace(base_name, "category_name", "category")
    matches = regexp_extract_all(normalized_name, lit("|".join(RAW_COLUMNS)), 0)
    return when(size(array_distinct(matches)) == 1, get(matches, 0))


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all ``*.csv`` files under a folder, naming files by relative path.

    ``block`` is the start offset of the line's input split, and ``line`` increases within a split.
    """
    root = StoragePath(spark, folder).absolute()
    reader = spark.read.options(
        pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    name_start = len(re.sub(_FILE_SYSTEM_PREFIX, "", root).rstrip("/")) + 2
    return reader.text(root, lineSep="\n").select(
        substr(regexp_replace(path, _FILE_SYSTEM_PREFIX, ""), lit(name_start)).alias(
            "file_name"
        ),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
        col("_metadata.file_size").alias("file_bytes"),
        col("_metadata.file_block_start").alias(BLOCK),
        monotonically_increasing_id().alias("line"),
        "value",
    )


def _find_record_ends(prefix: str) -> Column:
    """Return the number of record ends in ``text`` and the offsets of the first and last.

    ``prefix`` is a quote if the chunk starts inside a quoted field, and empty otherwise.
    """
    records = regexp_extract_all(concat(lit(prefix), "text"), lit(_COMPLETE_RECORD), 0)
    return struct(
        size(records).alias("count"),
        (length(get(records, 0)) - len(prefix)).alias("first"),
        (length(array_join(records, "")) - len(prefix)).alias("last"),
    )


def _concat_lines(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines of a split into one ``value`` per chunk, without a shuffle."""
    chunk_size = LINES_PER_CHUNK

    # Nested so that it is pickled by value and executors do not need this package installed.
    def concat_chunk_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_ids = batch["line"].to_numpy()
            values = batch["value"]
            is_chunk_start = (np.diff(line_ids) != 1) | (line_ids[1:] % chunk_size == 0)
            for key in _SPLIT_KEYS:
                is_chunk_start |= np.asarray(
                    pc.not_equal(batch[key][1:], batch[key][:-1])
                )
            offsets = np.flatnonzero(np.append(True, is_chunk_start))
            chunks = pa.ListArray.from_arrays(np.append(offsets, len(line_ids)), values)
            joined = pc.binary_join(chunks, pa.scalar(b"\n", values.type))
            yield batch.drop_columns("value").take(offsets).append_column(
                "value", joined
            )

    binary_lines = lines.withColumn("value", col("value").cast("binary"))
    return binary_lines.mapInArrow(concat_chunk_lines, binary_lines.schema)


def _build_chunks(lines: DataFrame) -> DataFrame:
    return (
        _concat_lines(lines)
        .withColumnRenamed("line", "chunk")
        .withColumn("text", concat(col("value").cast("string"), lit("\n")))
        .drop("value")
        .withColumns(
            {
                "bytes": octet_length("text"),
                "quotes": octet_length("text")
                - octet_length(replace("text", lit('"'))),
                "is_utf8": is_valid_utf8("text"),
                "if_outside": _find_record_ends(""),
                "if_inside": _find_record_ends('"'),
            }
        )
    )


def _resolve_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's record ``ends``, its starting ``record`` index and any ``defect``."""

    def add_running_totals(df: DataFrame, *measures: str) -> DataFrame:
        with_split = df.withColumn("split", col(BLOCK))
        totals = with_running_totals(with_split, ["file_name"], ["chunk"], measures)
        return totals.withColumnRenamed("split", BLOCK)

    record_ends = expr("if((quotes_running - quotes) % 2 = 0, if_outside, if_inside)")
    chunk_stats = add_running_totals(
        chunks.drop("text"), "quotes", "bytes"
    ).withColumns({"ends": record_ends, "records": record_ends["count"]})
    record_window = Window.partitionBy("file_name", "record")
    is_too_long = (
        F.sum(expr("if(records = 0, bytes, 0)")).over(record_window)
        > LONGEST_RECORD_BYTES
    )
    defect = (
        when(~col("is_utf8"), "not_utf8")
        .when(col("quotes_total") % 2 == 1, BROKEN_QUOTING)
        .when(is_too_long, "record_too_long")
    )
    # Sizes can differ because the reader strips a BOM and a newline is appended to every line.
    has_added_newline = (
        col("bytes_total") - col("file_bytes")
    ) % _BYTE_ORDER_MARK_BYTES != 0
    return (
        add_running_totals(chunk_stats, "records")
        .withColumn("record", col("records_running") - col("records"))
        .select(
            *_SPLIT_KEYS,
            "chunk",
            "ends",
            "record",
            defect.alias("defect"),
            (has_added_newline & (col("bytes_running") == col("bytes_total"))).alias(
                "is_padded"
            ),
        )
    )


def _group_boundaries_by_split(boundaries: DataFrame) -> DataFrame:
    """Return one row per split, with ``notes`` mapping each chunk to its boundary metadata.

    The result is small enough to join to the text without a shuffle.
    """
    entry = struct("chunk", struct("ends", "record", "defect", "is_padded"))
    metadata_by_chunk = map_from_entries(sort_array(collect_list(entry)))
    return boundaries.groupBy(*_SPLIT_KEYS).agg(metadata_by_chunk.alias("notes"))


def _build_segments(chunks: DataFrame) -> DataFrame:
    """Build one segment for each chunk's interior records and one per boundary record."""
    text = left("text", length("text") - col("is_padded").cast("int"))
    prepared_chunks = chunks.withColumns(
        {
            "text": when(isnull("defect"), text).otherwise(""),
            "target_table": _infer_target_table(col("file_name")),
        }
    )
    interior_segments = prepared_chunks.filter("ends.count > 1").selectExpr(
        *FILE_COLUMNS,
        "defect",
        "record + 1 AS first_record",
        "substr(text, ends.first + 1, ends.last - ends.first) AS text",
    )
    head = "(record AS first_record, if(ends.count > 0, left(text, ends.first), text) AS part)"
    tail = "(record + ends.count AS first_record, substr(text, ends.last + 1) AS part)"
    boundary_parts = f"inline(if(ends.count > 0, array({head}, {tail}), array({head})))"
    sorted_parts = sort_array(collect_list(struct(BLOCK, "chunk", "part")))["part"]
    boundary_segments = (
        prepared_chunks.selectExpr(
            *FILE_COLUMNS, "defect", BLOCK, "chunk", boundary_parts
        )
        .groupBy(*FILE_COLUMNS, "first_record")
        .agg(
            F.max("defect").alias("defect"), array_join(sorted_parts, "").alias("text")
        )
    )
    return interior_segments.unionByName(boundary_segments)


@contextmanager
def folder_pieces(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield a folder's files as segments for ``csv_files``. No task needs to hold a whole file."""
    with (
        temporary_table(_build_chunks(folder_lines(spark, folder))) as chunks,
        temporary_table(
            _group_boundaries_by_split(_resolve_record_boundaries(chunks))
        ) as splits,
    ):
        joined = null_safe_lookup_join(chunks, splits, _SPLIT_KEYS)
        with_boundaries = joined.withColumn("note", col("notes")[col("chunk")])
        yield _build_segments(with_boundaries.select(*chunks.columns, "note.*"))
