"""Test loading a folder of CSV exports. All data is synthetic; some is deliberately malformed."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.awkward import generate_edge_case_tables, to_csv_text
from tillwise.operators.lineage import materialize
from tillwise.plans.loading.exports import load_exports, load_whole_tables
from tillwise.plans.loading.raw_layer import LOAD_HISTORY
from tillwise.sources import csv_splits
from tillwise.sources.csv_files import validate_files
from tillwise.sources.csv_splits import folder_lines, folder_pieces

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
SELLER_CSV_TEMPLATE = "header\n{},01234,vila,SP\n"


def write_folder(path, files):
    path.mkdir()
    for name, text in files.items():
        (path / name).write_bytes(text.encode())
    return str(path)


def read_first_column(warehouse, table):
    return sorted(row[0] for row in warehouse.read(table).collect())


def test_load_overwrites_only_tables_with_input_files(warehouse, tmp_path):
    orders_csv = to_csv_text("orders", [{"order_id": "o1"}])
    first_batch = {
        "orders.csv": orders_csv,
        "sellers.csv": SELLER_CSV_TEMPLATE.format("old"),
    }
    second_batch = {
        "shop%20sellers.csv": SELLER_CSV_TEMPLATE.format("s1"),
        "sellers[1].csv": SELLER_CSV_TEMPLATE.format("s2"),
    }

    load_exports(write_folder(tmp_path / "first", first_batch), warehouse)
    load_exports(write_folder(tmp_path / "the second", second_batch), warehouse)

    assert read_first_column(warehouse, "raw.orders") == ["o1"]
    assert read_first_column(warehouse, "raw.sellers") == ["s1", "s2"]
    assert read_first_column(warehouse, LOAD_HISTORY) == sorted(
        ["orders.csv", *second_batch]
    )


def test_header_only_file_does_not_truncate_table(warehouse, tmp_path):
    load_exports(
        write_folder(
            tmp_path / "first", {"sellers.csv": SELLER_CSV_TEMPLATE.format("s1")}
        ),
        warehouse,
    )
    load_exports(
        write_folder(tmp_path / "second", {"sellers.csv": "header\n"}), warehouse
    )
    assert read_first_column(warehouse, "raw.sellers") == ["s1"]


def test_malformed_export_leaves_table_unchanged(warehouse, tmp_path):
    load_exports(
        write_folder(
            tmp_path / "sound", {"sellers.csv": SELLER_CSV_TEMPLATE.format("s1")}
        ),
        warehouse,
    )
    malformed_folder = write_folder(
        tmp_path / "broken", {"sellers.csv": SELLER_CSV_TEMPLATE.format("s2,surplus")}
    )

    load_exports(malformed_folder, warehouse)

    assert read_first_column(warehouse, "raw.sellers") == ["s1"]
    assert (
        warehouse.read(LOAD_HISTORY).filter("refusal = 'wrong_field_count'").count()
        == 1
    )


@pytest.fixture
def tiny_splits(settings, monkeypatch):
    """Use 500-byte input splits and three-line chunks so that most records span a boundary."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    monkeypatch.setattr(csv_splits, "LINES_PER_CHUNK", 3)

    def materialize_and_reset_split_size(lines_df):
        materialized_df = materialize(lines_df)
        settings({"spark.sql.files.maxPartitionBytes": "128m"})
        return materialized_df

    read_lines = csv_splits.folder_lines
    monkeypatch.setattr(
        csv_splits,
        "folder_lines",
        lambda *args: materialize_and_reset_split_size(read_lines(*args)),
    )


def test_files_spanning_many_splits_load_correctly(
    spark, warehouse, tmp_path, tiny_splits
):
    rows = generate_edge_case_tables(seed=3)["order_reviews"]
    rows[40] = {**rows[40], "review_comment_message": 'line, "quoted" é\r\n\n' * 200}
    unclosed_quote_csv = (
        to_csv_text("order_reviews", rows[:2])
        + 'r,o,5,,,,"open\nr,o,5,,,,\nr,o,5,,,,\n'
    )
    files = {
        "order_reviews_1.csv": to_csv_text("order_reviews", rows[::2]),
        "order_reviews_2.csv": BYTE_ORDER_MARK
        + to_csv_text("order_reviews", rows[1::2], "\r\n")[:-2],
        "order_reviews_3.csv": unclosed_quote_csv,
    }
    folder = write_folder(tmp_path / "exports", files)
    partition_counts = (
        folder_lines(spark, folder).groupBy(spark_partition_id()).count().collect()
    )
    assert max(n for _, n in partition_counts) < 0.15 * sum(
        n for _, n in partition_counts
    )

    load_exports(folder, warehouse)

    loaded_rows = warehouse.read("raw.order_reviews").toArrow().to_pylist()
    assert sorted(loaded_rows, key=repr) == sorted(rows, key=repr)
    rejected_df = (
        warehouse.read(LOAD_HISTORY)
        .filter("NOT loadable")
        .select("file_name", "refusal")
    )
    assert rejected_df.collect() == [("order_reviews_3.csv", "broken_quoting")]


def test_oversized_record_is_not_reassembled(spark, tmp_path, tiny_splits, monkeypatch):
    monkeypatch.setattr(csv_splits, "LONGEST_RECORD_BYTES", 500)
    oversized_csv = SELLER_CSV_TEMPLATE.format('"' + "line\n" * 400 + '"')
    folder = write_folder(tmp_path / "exports", {"sellers.csv": oversized_csv})
    with folder_pieces(spark, folder) as chunks_df:
        assert max(len(chunk.text) for chunk in chunks_df.collect()) < 500
        assert validate_files(chunks_df).first().refusal == "record_too_long"


def test_lines_are_concatenated_into_chunks_without_shuffle(spark, tmp_path):
    text = SELLER_CSV_TEMPLATE.format("s1") * 1300
    folder = write_folder(tmp_path / "exports", {"sellers.csv": text})
    chunks_df = csv_splits._build_chunks(folder_lines(spark, folder))
    assert "Exchange" not in chunks_df._jdf.queryExecution().executedPlan().toString()
    texts = [chunk.text for chunk in chunks_df.orderBy("chunk").collect()]
    assert [chunk_text.count("\n") for chunk_text in texts] == [1000, 1000, 600]
    assert "".join(texts) == text


def test_distinct_row_count_handles_hash_collisions(warehouse, tmp_path):
    # Spark's hash function skips nulls, so the first three records hash to the same value.
    sellers_csv = 'header\na,,,\n,a,,\n,a,,\n"",,,\nb,,,\nc,,,\n,,,\n,,,\n'
    folder = write_folder(tmp_path / "exports", {"sellers.csv": sellers_csv})
    summary = load_whole_tables(folder, warehouse).first()
    assert (summary.row_count, summary.distinct_rows) == (8, 6)
