"""Tests that streams match batch results regardless of micro-batching, late data or restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    FaultInjectingWarehouse,
    add_file,
    assert_matches_plain_sql,
    write_tables,
)
from tillwise.plans.loading.raw_layer import LOAD_HISTORY
from tillwise.sources import keyed_table
from tillwise.sources.tables import file_name
from tillwise.streaming.files import stream_file_ingest
from tillwise.streaming.items import (
    MONTHLY_SALES_TABLE,
    PRICE_ALERTS_TABLE,
    ITEMS_WITHOUT_BOUNDS_TABLE,
    stream_monthly_sales,
    stream_price_alerts,
)
from tillwise.streaming.orders import (
    DAILY_QUALITY_TABLE,
    STATUS_COUNTS_TABLE,
    stream_order_quality,
    stream_order_status,
)
from tillwise.streaming.runner import AVAILABLE_NOW, TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

parametrize_streams = pytest.mark.parametrize(
    ("job", "table", "last_written"),
    [
        (stream_file_ingest, "stage_files", LOAD_HISTORY),
        (stream_monthly_sales, "order_items", MONTHLY_SALES_TABLE),
        (stream_price_alerts, "order_items", PRICE_ALERTS_TABLE),
        (stream_order_quality, "orders", DAILY_QUALITY_TABLE),
        (stream_order_status, "order_updates", STATUS_COUNTS_TABLE),
    ],
)


@parametrize_streams
def test_stream_recovers_from_failures_before_and_after_final_write(
    spark, tmp_path, warehouse, monkeypatch, job, table, last_written
):
    monkeypatch.setattr(keyed_table, "PARTS_PER_MERGE", 1)
    tables = generate_edge_case_tables(seed=5)
    rows = tables[table]
    source = write_tables(tmp_path / "source", **{**tables, table: rows[0::3]})
    add_file(source, table, rows[1::3])
    add_file(source, table, rows[2::3])

    for failing_warehouse in (
        FaultInjectingWarehouse(warehouse, before=last_written, spared=1),
        FaultInjectingWarehouse(warehouse, after=last_written),
    ):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, source, failing_warehouse, ONE_FILE_PER_BATCH)

    assert_matches_plain_sql(
        job, job(spark, source, warehouse, ONE_FILE_PER_BATCH), source
    )


@parametrize_streams
def test_stream_can_start_with_empty_source(
    spark, tmp_path, warehouse, job, table, last_written
):
    tables = generate_edge_case_tables(seed=5, scale=0.5)
    source = tmp_path / "source"
    (source / file_name(table)).mkdir(parents=True)
    for other_table in tables.keys() - {table}:
        add_file(source, other_table, tables[other_table])
    assert job(spark, source, warehouse).isEmpty()
    assert warehouse.exists(last_written)

    add_file(source, table, tables[table])

    assert_matches_plain_sql(job, job(spark, source, warehouse), source)


def test_stream_restart_fails_when_checkpoint_is_missing(
    spark, awkward_folder, tmp_path, warehouse, monkeypatch
):
    stream_order_status(spark, awkward_folder, warehouse)
    monkeypatch.setattr(
        warehouse, "checkpoint_path", lambda table: str(tmp_path / "lost")
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        stream_order_status(spark, awkward_folder, warehouse)


def test_late_arriving_items_are_deduplicated(spark, tmp_path, warehouse):
    tables = generate_edge_case_tables(seed=6)
    items = tables["order_items"]
    source = write_tables(tmp_path / "source", **{**tables, "order_items": items[::2]})
    stream_monthly_sales(spark, source, warehouse)

    old_timestamp = 10**9
    os.utime(add_file(source, "order_items", items), (old_timestamp, old_timestamp))

    result_df = stream_monthly_sales(spark, source, warehouse)
    assert_matches_plain_sql(stream_monthly_sales, result_df, source)


@pytest.mark.parametrize("pace", [ONE_FILE_PER_BATCH, AVAILABLE_NOW])
def test_redelivered_file_is_loaded_only_once(spark, tmp_path, warehouse, pace):
    files = generate_edge_case_tables(seed=6)["stage_files"]
    source = write_tables(tmp_path / "source", stage_files=files[::2])
    add_file(source, "stage_files", files)

    result_df = stream_file_ingest(spark, source, warehouse, pace)

    deduplicated_source = write_tables(tmp_path / "once", stage_files=files)
    assert_matches_plain_sql(stream_file_ingest, result_df, deduplicated_source)
    stored_row_count = sum(df.count() for df in warehouse.layer("raw").values())
    assert stored_row_count == sum(row.rows_loaded for row in result_df.collect())


def test_price_alerts_reuse_outlier_bounds_from_first_run(spark, tmp_path, warehouse):
    baseline_items = [{"price": str(price)} for price in (10, 11, 12, 13, 14)]
    source = write_tables(tmp_path / "source", order_items=baseline_items)
    assert stream_price_alerts(spark, source, warehouse).isEmpty()

    add_file(
        source,
        "order_items",
        [{"price": "16"}, {"price": "7.99"}, *[{"price": "99"}] * 20],
    )
    new_category_row = {
        "product_id": "p",
        "product_category_name": "new",
        "price": "500",
    }
    for table in ("products", "order_items"):
        add_file(source, table, [new_category_row])

    alerts = stream_price_alerts(spark, source, warehouse).groupBy(
        "direction", "upper_fence"
    )
    assert sorted(alerts.count().collect()) == [("above", 16, 20), ("below", 16, 1)]
    assert warehouse.read(ITEMS_WITHOUT_BOUNDS_TABLE).select(
        "category", "price"
    ).collect() == [("new", 500)]
