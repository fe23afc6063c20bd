"""Tests for the warehouse tables that the larger jobs write as a side effect."""

import pytest

from tests.support import assert_same_rows, run_sql, write_tables
from tillwise.jobs import discover_jobs
from tillwise.plain_sql import load_job_sql
from tillwise.plans.exploration.run import eda_report_run
from tillwise.plans.marts.star_schema import find_key_violations, star_schema_build
from tillwise.plans.profiling.run import run_raw_profiling
from tillwise.plans.staging.build import staged_order_items

ITEM = {
    "order_id": "o",
    "product_id": "p",
    "seller_id": "s",
    "price": "9.90",
    "freight_value": "0",
}
ORDER = {
    "order_id": "o",
    "customer_id": "c",
    "order_status": "delivered",
    "order_purchase_timestamp": "2024-02-29 10:00:00",
}


def run_job_sql(folder, job_name):
    return run_sql(folder, load_job_sql(discover_jobs()[job_name]))


def assert_tables_match_job_sql(warehouse, layer, prefix, folder):
    """Check each job's table in the layer against its reference SQL; return the number checked."""
    tables = {
        name.removeprefix(prefix): df for name, df in warehouse.layer(layer).items()
    }
    job_names = [
        name
        for name, job in discover_jobs().items()
        if name in tables and load_job_sql(job)
    ]
    for name in job_names:
        expected = run_job_sql(folder, name)
        assert_same_rows(tables[name].select(expected.column_names).toArrow(), expected)
    return len(job_names)


def test_profiling_run_writes_all_reports(spark, awkward_folder, warehouse):
    run_raw_profiling(spark, awkward_folder, warehouse)
    assert assert_tables_match_job_sql(warehouse, "audit", "", awkward_folder) == 17


def test_eda_run_writes_all_chart_tables(spark, awkward_folder, warehouse):
    eda_report_run(spark, awkward_folder, warehouse)
    assert (
        assert_tables_match_job_sql(warehouse, "marts", "chart_", awkward_folder) == 15
    )
    sample_df = warehouse.read("marts.chart_price_score_sample").drop("price_p95")
    assert_same_rows(
        sample_df.toArrow(), run_job_sql(awkward_folder, "price_score_rows")
    )
    counts = [
        row.total_registros
        for row in warehouse.read("marts.chart_record_counts").collect()
    ]
    assert counts == sorted(counts, reverse=True)
    for row in warehouse.read("marts.chart_category_revenue").collect():
        assert row.total_revenue_label == f"R$ {row.total_revenue:,.2f}"


def test_rejected_items_are_quarantined_with_raw_values_and_reason(
    spark, tmp_path, warehouse
):
    bad_item = {**ITEM, "price": "9,90"}
    items = [
        ITEM,
        ITEM,
        bad_item,
        bad_item,
        {**bad_item, "order_id": None},
        {**ITEM, "freight_value": "-1"},
    ]

    staged_order_items(
        spark, write_tables(tmp_path / "source", order_items=items), warehouse
    )

    staged_df = warehouse.read("staging.order_items").select("price", "copies")
    assert staged_df.collect() == [(9.9, 2)]
    quarantine_df = warehouse.read("audit.rejected_order_items")
    assert sorted(
        quarantine_df.select("reject_reason", "price", "copies").collect()
    ) == [
        ("bad_freight", "9.90", 1),
        ("bad_price", "9,90", 2),
        ("no_order_id", "9,90", 1),
    ]


def test_star_schema_reports_missing_and_duplicate_dimension_keys(
    spark, tmp_path, warehouse
):
    source = write_tables(
        tmp_path / "source",
        order_items=[ITEM, {**ITEM, "seller_id": "gone"}],
        orders=[ORDER],
        customers=[{"customer_id": "c"}],
        products=[{"product_id": "p"}],
        sellers=[{"seller_id": "s"}, {"seller_id": "s", "seller_state": "SP"}],
    )
    for _ in range(2):
        assert star_schema_build(spark, source, warehouse).count() == 2

    assert warehouse.read("marts.dim_date").count() == 366
    issues_df = warehouse.read("audit.star_schema_issues")
    assert issues_df.collect() == [("marts.dim_seller", "gone", 0, 1)]
    warehouse.append("marts.dim_product", warehouse.read("marts.dim_product"), "again")
    assert ("marts.dim_product", "p", 2, 2) in find_key_violations(warehouse).collect()
