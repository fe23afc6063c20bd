"""Test CSV validation and parsing against a reference parser. All data is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import substring_index

from tests.awkward import to_csv_text
from tillwise.plans.loading.raw_layer import csv_review_load
from tillwise.sources import csv_files, csv_splits
from tillwise.sources.csv_files import (
    validate_files,
    parsed_files,
    split_staged_files,
    fields_to_columns,
)
from tillwise.sources.csv_splits import folder_pieces
from tillwise.sources.schemas import RAW_COLUMNS, SCHEMAS

TWO_COLUMN_TABLE = "category_translation"


def reference_parse_csv(text):
    """Parse CSV text into records one character at a time. Return None if quoting is malformed."""
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        value = None
        if text.startswith('"', pos):
            value, pos = "", pos + 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None
                value, pos = value + text[pos], pos + 1 + text.startswith('"', pos)
            pos += 1
        else:
            while pos < len(text) and not text.startswith(
                ('"', ",", "\n", "\r\n"), pos
            ):
                value, pos = (value or "") + text[pos], pos + 1
        fields.append(value)
        delimiter = next(
            (sep for sep in (",", "\n", "\r\n") if text.startswith(sep, pos)), ""
        )
        if not delimiter and pos < len(text):
            return None
        pos += len(delimiter)
        if delimiter != ",":
            records, fields = [*records, fields], []
    return records


def stage_files(spark, table, contents):
    files = [(str(i), table, None, content) for i, content in enumerate(contents)]
    return spark.createDataFrame(files, SCHEMAS["stage_files"])


def stage_contents(spark, table, contents):
    return split_staged_files(stage_files(spark, table, contents))


def validate_folder(spark, folder):
    with folder_pieces(spark, str(folder)) as chunks_df:
        return validate_files(chunks_df).collect()


@pytest.fixture(params=[None, 1, 2])
def random_files(request, monkeypatch):
    """Generate random file contents, to be parsed whole or in chunks of one or two records."""
    if request.param:
        monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 0)
        monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", request.param)
    rng = random.Random(0)
    tokens = ["a", "é", ",", ",", '"', '""', '"x"', "\n", "\n", "\r\n", "\r", "\\"]
    records = ["a,b\n", ',""\r\n', '"two\nlines",""""\n']
    return [
        "".join(rng.choices(tokens + records * record_weight, k=rng.randrange(10)))
        for record_weight in (1, 20)
        for _ in range(1500)
    ]


def test_validation_results_match_reference_parser(spark, random_files):
    for file in validate_files(
        stage_contents(spark, TWO_COLUMN_TABLE, random_files)
    ).collect():
        text = random_files[int(file.file_name)]
        records = reference_parse_csv(text)
        expected = (False, None, None, None, False)
        if records is not None:
            bad_rows = [
                i for i, fields in enumerate(records[1:], start=1) if len(fields) != 2
            ]
            expected = (
                True,
                len(records[1:]),
                len(bad_rows),
                min(bad_rows, default=None),
                not bad_rows,
            )
        actual = file.quoting_ok, file.records, file.bad_records, file.first_bad_record
        assert (*actual, file.loadable) == expected, text


def test_parsed_values_match_reference_parser(spark, random_files):
    with parsed_files(stage_contents(spark, TWO_COLUMN_TABLE, random_files)) as (
        records_df,
        _,
    ):
        rows = records_df.select(
            "file_name", *fields_to_columns(TWO_COLUMN_TABLE)
        ).collect()
    records_by_file = [(reference_parse_csv(text) or [])[1:] for text in random_files]
    expected = [
        (str(i), *fields)
        for i, file_records in enumerate(records_by_file)
        if all(len(fields) == 2 for fields in file_records)
        for fields in file_records
    ]
    assert len(expected) > 100
    assert Counter(rows) == Counter(expected)


@pytest.mark.parametrize("random_files", [None], indirect=True)
@pytest.mark.parametrize("lines", [1, 3])
def test_folder_and_staged_files_validate_and_parse_identically(
    spark, tmp_path, monkeypatch, random_files, lines
):
    monkeypatch.setattr(csv_splits, "LINES_PER_CHUNK", lines)
    prefixes = ["", "", "\N{BYTE ORDER MARK}"]
    texts = [prefixes[i % 3] + text for i, text in enumerate(random_files[::5]) if text]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.{TWO_COLUMN_TABLE}.csv").write_bytes(text.encode())

    def parse_and_collect(chunks_df):
        numbered_df = chunks_df.withColumn(
            "file_name", substring_index("file_name", ".", 1)
        )
        with parsed_files(numbered_df) as tables:
            return [
                Counter(map(repr, df.drop("arrived_at").collect())) for df in tables
            ]

    with folder_pieces(spark, str(tmp_path)) as chunks_df:
        assert parse_and_collect(chunks_df) == parse_and_collect(
            stage_contents(spark, TWO_COLUMN_TABLE, texts)
        )


def test_header_mismatch_is_reported_but_does_not_reject_file(spark):
    header = ",".join(RAW_COLUMNS[TWO_COLUMN_TABLE])
    contents = [
        f"\N{BYTE ORDER MARK}{header}\r\na,b",
        f"{header.upper()}\na,b",
        "one\na,b",
        "",
    ]
    results = validate_files(
        stage_contents(spark, TWO_COLUMN_TABLE, contents)
    ).collect()
    assert [file.header_matches for file in results] == [True, False, False, False]
    assert all(file.loadable for file in results)


def test_load_preserves_very_long_comment(spark):
    comment = 'line, "quoted" \\ \U0001f600\r\n' * 50_000
    text = to_csv_text(
        "order_reviews", [{"review_id": "r", "review_comment_message": comment}]
    )
    (review,) = csv_review_load(
        spark, {"stage_files": stage_files(spark, "order_reviews", [text])}
    ).collect()
    assert review.review_comment_message == comment


def test_target_table_is_inferred_from_file_name(spark, tmp_path):
    expected_tables = {
        "shop_order_items_2024.csv": "order_items",
        "Orders.CSV": "orders",
        "category_name_translation.csv": "category_translation",
        "customers_geolocation.csv": None,
        "notes.csv": None,
    }
    for name in [*expected_tables, "orders.txt"]:
        (tmp_path / name).write_text("header\n")
    files = validate_folder(spark, tmp_path)
    assert {file.file_name: file.target_table for file in files} == expected_tables


def test_rejected_files_report_rejection_reason(spark, tmp_path):
    contents = {
        "unknown_table.csv": b"header\ns1\n",
        "not_utf8.sellers.csv": "header\ns1,01234,são tomé,SP\n".encode("latin-1"),
        "broken_quoting.sellers.csv": b'header\ns1,01234,"vila,SP\n',
        "wrong_field_count.sellers.csv": b"header\ns1,01234,vila\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rejected_files = [
        file for file in validate_folder(spark, tmp_path) if not file.loadable
    ]
    reasons = {file.file_name: file.refusal for file in rejected_files}
    assert reasons == {name: name.partition(".")[0] for name in contents}


def test_file_with_null_content_is_rejected(spark):
    (file,) = validate_files(stage_contents(spark, "sellers", [None])).collect()
    assert (file.loadable, file.refusal) == (False, "no_content")
