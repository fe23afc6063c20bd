"""Test that loads and merges can be rerun, batched and interrupted without row loss or duplicates."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    FaultInjectingWarehouse,
    assert_matches_plain_sql,
    run_sql,
    write_tables,
)
from tillwise.plans.loading.order_merge import (
    ORDER_VERSIONS,
    UNIDENTIFIED_ORDERS,
    OrderVersions,
    order_upsert,
)
from tillwise.plans.loading.publishing import published_catalog_report
from tillwise.plans.loading.raw_layer import (
    LOAD_HISTORY,
    csv_file_validation,
    raw_layer_load,
)
from tillwise.plans.loading.refresh import warehouse_refresh
from tillwise.sources import catalog
from tillwise.sources.csv_files import VALIDATION_COLUMNS
from tillwise.sources.schemas import RAW_COLUMNS
from tillwise.sources.tables import open_tables


def test_interrupted_load_can_be_rerun(spark, awkward_folder, warehouse):
    with pytest.raises(Stopped):
        raw_layer_load(
            spark,
            awkward_folder,
            FaultInjectingWarehouse(warehouse, before="raw.orders"),
        )

    summary_df = raw_layer_load(spark, awkward_folder, warehouse)

    assert_matches_plain_sql(raw_layer_load, summary_df, awkward_folder)
    assert set(RAW_COLUMNS) <= set(catalog.list_tables(warehouse)["tillwise_raw"])
    validation_df = warehouse.read(LOAD_HISTORY).select(
        "file_name", "target_table", *VALIDATION_COLUMNS
    )
    assert_matches_plain_sql(csv_file_validation, validation_df, awkward_folder)


def test_refresh_resumes_and_rebuilds_only_when_files_change(
    spark, tmp_path, warehouse
):
    files = generate_edge_case_tables(seed=4)["stage_files"]
    source = write_tables(tmp_path / "source", stage_files=files)
    with pytest.raises(Stopped):
        warehouse_refresh(
            spark, source, FaultInjectingWarehouse(warehouse, before="staging.orders")
        )
    committed = {
        table: warehouse.folders(table) for table in ("raw.orders", "staging.sellers")
    }

    assert_matches_plain_sql(
        warehouse_refresh, warehouse_refresh(spark, source, warehouse), source
    )
    assert all(
        warehouse.folders(table) == folders for table, folders in committed.items()
    )

    corrected_files = [
        {**file, "content": file["content"].replace("10", "99")} for file in files
    ]
    source = write_tables(tmp_path / "corrected", stage_files=corrected_files)
    assert_matches_plain_sql(
        warehouse_refresh, warehouse_refresh(spark, source, warehouse), source
    )
    assert all(
        warehouse.folders(table) != folders for table, folders in committed.items()
    )


def test_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_folder, warehouse
):
    tables = open_tables(spark, awkward_folder)
    updates_df = tables["order_updates"]
    order_upsert(spark, {**tables, "order_updates": updates_df.limit(0)}, warehouse)
    for day in (11, 9, 10, 9):
        batch_df = updates_df.filter(f"day(exported_at) = {day}")
        merged_df = order_upsert(spark, {"order_updates": batch_df}, warehouse)

    assert_matches_plain_sql(order_upsert, merged_df, awkward_folder)
    null_id_sql = (
        "FROM (FROM raw_orders UNION BY NAME FROM order_updates) WHERE order_id IS NULL"
    )
    assert warehouse.read(UNIDENTIFIED_ORDERS).count() == len(
        run_sql(awkward_folder, null_id_sql)
    )


def test_interrupted_merge_leaves_table_readable_and_resumes(
    spark, awkward_folder, warehouse
):
    with pytest.raises(Stopped):
        order_upsert(
            spark,
            awkward_folder,
            FaultInjectingWarehouse(warehouse, after=ORDER_VERSIONS),
        )
    assert {row.change for row in OrderVersions(warehouse).current().collect()} == {
        "unchanged"
    }

    merged_df = order_upsert(spark, awkward_folder, warehouse)

    assert_matches_plain_sql(order_upsert, merged_df, awkward_folder)


def test_publishing_is_idempotent_and_table_names_are_case_insensitive(
    spark, awkward_folder, warehouse
):
    report = published_catalog_report(spark, awkward_folder, warehouse).collect()
    folders = warehouse.folders("raw.orders")

    assert (
        published_catalog_report(spark, warehouse.layer("raw"), warehouse).collect()
        == report
    )
    assert warehouse.folders("raw.orders") == folders
    assert [table.size_rank for table in report] == list(range(1, 10))
    (order_count,) = (table.total for table in report if table.tabela == "orders")
    assert (
        spark.table("ORDERS").count()
        == spark.table("Tillwise_Raw.Orders").count()
        == order_count
    )
