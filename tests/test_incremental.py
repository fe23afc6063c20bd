"""Test that incremental processing scales with the batch size, not the size of existing tables."""

import re
from datetime import date, datetime

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    FaultInjectingWarehouse,
    add_file,
    assert_matches_plain_sql,
    get_query_plan,
    write_tables,
)
from tillwise.plans.loading.order_merge import ORDER_VERSIONS, order_upsert
from tillwise.plans.marts.incremental import (
    MART_CHANGES,
    ORDER_CATEGORIES,
    SALES_MART,
    incremental_sales_mart,
)
from tillwise.sources import keyed_table
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.items import (
    ALERT_CATEGORIES_TABLE,
    ORDER_MONTHS_TABLE,
    stream_monthly_sales,
    stream_price_alerts,
)
from tillwise.streaming.orders import STATUS_VERSIONS_TABLE, stream_order_status

UPDATED_VALUES = {
    "order_id": "o1",
    "order_status": "canceled",
    "exported_at": datetime(2030, 1, 1),
    "product_id": "p1",
    "price": "77",
    "freight_value": "0",
}


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every Parquet write. These cover all the work done by a batch."""
    plans, writer_cls = [], type(spark.range(0).write)
    original_write = writer_cls.parquet

    def capture_plan_and_write(self, *args, **kwargs):
        plans.append(get_query_plan(self._df))
        original_write(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("job", "arriving", "stored"),
    [
        (stream_monthly_sales, "order_items", ORDER_MONTHS_TABLE),
        (stream_price_alerts, "order_items", ALERT_CATEGORIES_TABLE),
        (stream_order_status, "order_updates", STATUS_VERSIONS_TABLE),
        (order_upsert, "order_updates", ORDER_VERSIONS),
        (incremental_sales_mart, "order_updates", ORDER_CATEGORIES),
    ],
)
def test_small_batch_does_not_shuffle_or_aggregate_existing_table(
    spark, tmp_path, warehouse, settings, written_plans, job, arriving, stored
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = write_tables(tmp_path / "source", **generate_edge_case_tables(seed=7))
    job(spark, source, warehouse)
    written_plans.clear()

    add_file(source, arriving, [UPDATED_VALUES])
    job(spark, source, warehouse)

    scan_plans = [
        plan for plan in written_plans if warehouse.folders(stored)[0] in plan
    ]
    assert scan_plans
    for plan in scan_plans:
        assert not re.search(r"\bExchange\b|Aggregate|Sort", plan)
        assert re.search(r"PushedFilters: .*(In|EqualTo)\(key_bucket", plan)


def test_single_order_upsert_writes_one_row(spark, awkward_folder, tmp_path, warehouse):
    order_upsert(spark, awkward_folder, warehouse)
    folders_before = warehouse.folders(ORDER_VERSIONS)

    merged_df = order_upsert(
        spark,
        write_tables(tmp_path / "news", order_updates=[UPDATED_VALUES]),
        warehouse,
    )

    *existing_folders, new_folder = warehouse.folders(ORDER_VERSIONS)
    assert existing_folders == folders_before
    assert spark.read.parquet(new_folder).count() == 1
    assert [
        row.order_status for row in merged_df.filter("order_id = 'o1'").collect()
    ] == ["canceled"]


def test_compaction_rewrites_base_only_when_deltas_exceed_its_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "PARTS_PER_MERGE", 2)
    table = KeyedTable(warehouse, "staging.counters", "id", ["version"])

    def build_batch(row_count, version):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "id", f"{version} AS version"
        )

    table.reset(build_batch(2000, 0))
    (base_folder,) = warehouse.folders(table.table)
    for version in (1, 2):
        table.append(build_batch(3, version), f"batch-{version}")
    table.compact_if_due()
    assert warehouse.folders(table.table)[0] == base_folder
    assert warehouse.read(table.table).count() == 2003
    assert dict(table.current().groupBy("version").count().collect()) == {0: 1997, 2: 3}

    table.append(build_batch(3000, 3), "batch-3")
    table.compact_if_due()
    assert base_folder in warehouse.superseded(table.table)
    assert warehouse.read(table.table).count() == table.current().count() == 3000


def test_expire_removes_only_superseded_versions_from_current_run(spark, warehouse):
    warehouse.replace("marts.numbers", spark.range(1))
    previous_run_folders = warehouse.folders("marts.numbers")
    next_run = Warehouse(spark, warehouse.root)
    for row_count in (2, 3):
        next_run.replace("marts.numbers", spark.range(row_count))
    assert len(next_run.superseded("marts.numbers")) == 2

    next_run.expire("marts.numbers")

    assert next_run.superseded("marts.numbers") == previous_run_folders
    assert next_run.read("marts.numbers").count() == 3


def test_mart_stays_readable_and_recovers_after_mid_batch_failure(
    spark, awkward_folder, warehouse
):
    for fault in ({"before": MART_CHANGES}, {"after": MART_CHANGES, "spared": 1}):
        with pytest.raises(Stopped):
            incremental_sales_mart(
                spark, awkward_folder, FaultInjectingWarehouse(warehouse, **fault)
            )
        assert warehouse.read(SALES_MART).count() > 0

    mart_df = incremental_sales_mart(spark, awkward_folder, warehouse, batches=2)

    assert_matches_plain_sql(incremental_sales_mart, mart_df, awkward_folder)


def test_order_date_change_moves_sales_and_drops_empty_group(
    spark, tmp_path, warehouse
):
    order = {
        **UPDATED_VALUES,
        "order_status": "delivered",
        "order_purchase_timestamp": "2024-01-31 10:00:00",
    }
    update = {**order, "order_purchase_timestamp": "2024-02-01 10:00:00"}
    source = write_tables(
        tmp_path / "source", orders=[order], order_items=[order], order_updates=[update]
    )

    mart_df = incremental_sales_mart(spark, source, warehouse, batches=1)

    assert mart_df.collect() == [(date(2024, 2, 1), "uncategorized", 1, 1, 77, 0)]
    changes_df = warehouse.read(MART_CHANGES).select("month", "revenue")
    assert dict(changes_df.collect()) == {date(2024, 1, 1): -77, date(2024, 2, 1): 77}
