"""Validate CSV exports (RFC 4180) per file and parse their records without altering values.

Spark's CSV reader cannot reject one file and continue with the rest, accepts stray quotes, and
rewrites line breaks inside quoted fields. Files are therefore parsed with regexes in the JVM.

Input arrives as segments of complete records, so a large file can be parsed in parallel. Each
segment has the file metadata columns, its ``text``, the index of its ``first_record`` (0 is the
header), and any ``defect`` detected during splitting.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    flatten,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    nvl2,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    try_element_at,
    when,
)

from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import temporary_table
from tillwise.sources.schemas import RAW_COLUMNS

# Files up to this size form a single segment. Larger ones are split at a fixed record count.
WHOLE_FILE_BYTES = 2**18
RECORDS_PER_PIECE = 1000

BROKEN_QUOTING = "broken_quoting"

FILE_COLUMNS = ("file_name", "target_table", "arrived_at")
VALIDATION_COLUMNS = (
    "quoting_ok",
    "header_matches",
    "records",
    "bad_records",
    "first_bad_record",
    "loadable",
)

# All quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"

# Group 1 is a record and its line ending. If none matches, the remainder yields one empty string.
_NEXT_RECORD = rf"\G(?!\z)(?:({_FIELD}(?:,{_FIELD})*+(?:\r?\n|\z))|(?s:.++))"
_NEXT_FIELD = rf"\G,({_FIELD})"

# Matches up to the next newline outside quotes, which is one record if the quoting is valid.
_UNCHECKED_RECORD = r'(?:[^"\n]++|"[^"]*+"?+)*+\n?+'

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_NEXT_FIELD), 1)


def _parse_field(field: Column) -> Column:
    """Unquote a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _expected_columns() -> Column:
    """Return the column names of a file's target table, or null if the table is unknown."""
    columns_by_table = from_json(
        lit(json.dumps(RAW_COLUMNS)), "map<string, array<string>>"
    )
    return try_element_at(columns_by_table, "target_table")


def split_staged_files(files: DataFrame) -> DataFrame:
    """Split the ``content`` of each staged file into one or more segments."""
    content = col("content")
    defect = when(content.isNull(), "no_content").when(
        ~is_valid_utf8(content), "not_utf8"
    )
    segment_pattern = rf"\G(?!\z)(?:{_UNCHECKED_RECORD}){{1,{RECORDS_PER_PIECE}}}+"
    segments = regexp_extract_all(content, lit(segment_pattern), 0)
    texts = when(octet_length(content) > WHOLE_FILE_BYTES, segments).otherwise(
        array(content)
    )
    return (
        files.withColumn("defect", defect)
        .select(*FILE_COLUMNS, "defect", posexplode(texts).alias("piece", "text"))
        .repartition("file_name", "piece")
        .withColumn("first_record", col("piece").cast("long") * RECORDS_PER_PIECE)
        .drop("piece")
    )


def _parse_segments(pieces: DataFrame) -> DataFrame:
    """Compute validation metrics per segment and parse the records of valid ones into ``data``."""
    text = col("text")
    lines = col("lines")
    width_mismatches = col("misfits")
    has_header = col("first_record") == 0
    header_rows = has_header.cast("int")
    without_bom = when(
        has_header & text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    )
    header = transform(_fields(get(lines, 0)), _parse_field)
    record_offset = col("first_record") + header_rows - 1
    first_mismatch = nullif(array_position(width_mismatches, True), lit(0))
    cells = flatten("data")
    has_bad_quoting = array_contains(lines, "") | col("defect").eqNullSafe(
        BROKEN_QUOTING
    )
    is_valid = isnull("defect") & col("quoting_ok") & (col("bad_records") == 0)
    return (
        pieces.withColumn(
            "defect", nvl2(_expected_columns(), "defect", lit("unknown_table"))
        )
        .withColumn(
            "lines",
            regexp_extract_all(without_bom.otherwise(text), lit(_NEXT_RECORD), 1),
        )
        .withColumn("width", array_size(_expected_columns()))
        .withColumn(
            "data", transform(F.slice(lines, 1 + header_rows, size(lines)), _fields)
        )
        .withColumn(
            "misfits", transform("data", lambda fields: size(fields) != col("width"))
        )
        .withColumns(
            {
                "quoting_ok": ~has_bad_quoting,
                "header_matches": has_header & header.eqNullSafe(_expected_columns()),
                "records": array_size("data"),
                "bad_records": array_size(array_remove(width_mismatches, False)),
                "first_bad_record": record_offset + first_mismatch,
                "null_cells": array_size(cells) - array_size(array_remove(cells, "")),
            }
        )
        .withColumn("data", when(is_valid, col("data")))
        .drop("text", "lines", "width", "misfits")
    )


def _aggregate_file_validation(pieces: DataFrame) -> DataFrame:
    defect = F.max("defect")
    quoting_ok = bool_and("quoting_ok")
    quote_error = when(~quoting_ok, BROKEN_QUOTING)
    reject_reason = coalesce(
        defect, quote_error.when(F.sum("bad_records") > 0, "wrong_field_count")
    )
    metrics = {
        "header_matches": bool_or("header_matches"),
        "records": F.sum("records"),
        "bad_records": F.sum("bad_records"),
        "first_bad_record": F.min("first_bad_record"),
    }
    is_parseable = defect.isNull() & quoting_ok
    is_loadable = reject_reason.isNull()
    return pieces.groupBy(*FILE_COLUMNS).agg(
        quoting_ok.alias("quoting_ok"),
        *(when(is_parseable, metric).alias(name) for name, metric in metrics.items()),
        is_loadable.alias("loadable"),
        reject_reason.alias("refusal"),
        when(is_loadable, F.sum("records")).otherwise(0).alias("rows_loaded"),
        when(is_loadable, F.sum("null_cells")).otherwise(0).alias("null_cells"),
        (count("*") > 1).alias("was_cut"),
    )


def validate_files(pieces: DataFrame) -> DataFrame:
    """Return one validation result per file.

    A file is ``loadable`` if it is UTF-8, its quoting is valid and every data record has one field
    per target table column; otherwise ``refusal`` holds the rejection reason. Fields map to columns
    by position, so the header does not have to match.
    """
    return _aggregate_file_validation(_parse_segments(pieces)).drop("was_cut")


@contextmanager
def parsed_files(pieces: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse files once and yield the records of loadable files and validation results for all.

    Each record has ``file_name``, ``target_table`` and ``fields``. Records are stored in a
    temporary table partitioned by target table, so filtering on that column prunes partitions.
    """
    # The outer explode keeps empty segments, so validation results can come from the same table.
    indexed_records = posexplode_outer("data").alias("position", "fields")
    exploded = _parse_segments(pieces).select("*", indexed_records).drop("data")
    with (
        temporary_table(exploded, "target_table") as parsed,
        temporary_table(
            _aggregate_file_validation(
                parsed.filter("position IS NULL OR position = 0")
            )
        ) as validation_results,
    ):
        records = parsed.filter(isnotnull("position")).select(
            "file_name", "target_table", "fields"
        )
        # A rejected file can only have valid segments if it was split. Drop those records too.
        rejected_files = validation_results.filter("was_cut AND NOT loadable").select(
            "file_name"
        )
        if not rejected_files.isEmpty():
            records = lookup_join(records, rejected_files, "file_name", "anti")
        yield records, validation_results.drop("was_cut")


def fields_to_columns(table: str) -> list[Column]:
    """Map a record's ``fields`` to the string columns of a raw table."""
    fields = col("fields")
    return [
        _parse_field(fields[i]).alias(name) for i, name in enumerate(RAW_COLUMNS[table])
    ]
