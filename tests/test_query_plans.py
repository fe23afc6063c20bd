"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from tests.support import get_query_plan
from tillwise.plans.exploration.prices import price_summary
from tillwise.plans.exploration.sales import (
    minor_status_share,
    monthly_sales,
    payment_ticket_report,
)
from tillwise.plans.marts.facts import payment_reconciliation
from tillwise.plans.pricing.trends import price_elasticity
from tillwise.plans.profiling.keys import orphan_keys
from tillwise.plans.profiling.sales import category_revenue_top20, freight_ratio_top20
from tillwise.plans.profiling.shares import payment_type_share
from tillwise.plans.sold_items import (
    get_categorized_sales,
    get_one_star_flags,
    compute_avg_order_scores,
)
from tillwise.sources.tables import open_tables


@pytest.fixture(autouse=True)
def without_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_shuffle_keys(df):
    """Return the partitioning columns of each hash shuffle."""
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*?), \d+\),", get_query_plan(df)
    )
    return sorted(re.sub(r"#\d+", "", columns) for columns in matches)


def test_sales_shuffle_each_table_once_per_join_key(spark, small_folder):
    raw = open_tables(spark, small_folder)
    sales_df = get_categorized_sales(
        raw, get_one_star_flags(raw), compute_avg_order_scores(raw)
    )
    assert get_shuffle_keys(sales_df) == ["order_id"] * 4 + ["product_id"] * 2


def test_product_aggregation_reuses_category_join_shuffle(spark, small_folder):
    keys = get_shuffle_keys(price_elasticity(spark, small_folder))
    assert keys == ["category", "order_id", "order_id", "product_id", "product_id"]


def test_reconciliation_shuffles_each_side_once(spark, small_folder):
    assert (
        get_shuffle_keys(payment_reconciliation(spark, small_folder))
        == ["order_id"] * 2
    )


def test_all_foreign_keys_are_checked_in_one_shuffle(spark, small_folder):
    assert len(get_shuffle_keys(orphan_keys(spark, small_folder))) == 1


def test_top_n_avoids_global_sort(spark, small_folder):
    plan = get_query_plan(category_revenue_top20(spark, small_folder))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_report_prunes_unused_columns(spark, small_folder):
    plan = get_query_plan(freight_ratio_top20(spark, small_folder))
    assert not re.search(
        "order_id|seller_id|shipping_limit_date|product_weight_g", plan
    )


def test_status_filter_is_pushed_down(spark, small_folder):
    assert "EqualTo(order_status,delivered)" in get_query_plan(
        monthly_sales(spark, small_folder)
    )


@pytest.mark.parametrize(
    "job",
    [payment_type_share, payment_ticket_report, minor_status_share, price_summary],
)
def test_totals_reuse_materialized_aggregates_without_rescanning(
    spark, small_folder, job
):
    assert "raw_order" not in get_query_plan(job(spark, small_folder))
