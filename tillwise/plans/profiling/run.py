"""End-to-end profiling job for the raw layer."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.rows import union_by_name
from tillwise.plans.profiling import completeness, keys, sales, shares, validity
from tillwise.plans.profiling.item_totals import category_totals
from tillwise.plans.thresholds import AS_OF
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

LOAD_CHECKS = (
    keys.orphan_counts,
    keys.duplicate_keys,
    completeness.null_profile,
    completeness.record_counts,
)

# Reports computed directly from the raw tables, ordered slowest first.
_REPORTS = (
    sales.price_outliers_stddev,
    sales.top_sellers,
    shares.review_score_prices,
    *LOAD_CHECKS,
    sales.uncategorized_impact,
    shares.order_status_share,
    shares.payment_type_share,
    validity.cast_failure_profile,
    validity.price_range_profile,
    validity.geolocation_checks,
    validity.invalid_row_counts,
)

_CATEGORY_TOTALS = "audit.category_totals"
_SUMMARY_TABLE = "audit.profile_summary"

# Columns that each stored report contributes to the summary.
_SUMMARY_EXPRS_BY_REPORT = {
    "audit.record_counts": ("tabela AS table_name", "total_registros AS records"),
    "audit.null_profile": ("table_name", "nulls AS null_cells"),
    "audit.duplicate_keys": ("tabela AS table_name", "duplicatas AS duplicates"),
    "audit.orphan_counts": (
        "substring_index(relacionamento, ' ', 1) AS table_name",
        "registros_orfaos AS orphans",
    ),
    "audit.invalid_row_counts": ("table_name", "invalid_rows"),
}


def _summary(stored: dict[str, DataFrame]) -> DataFrame:
    metrics = union_by_name(
        stored[table].selectExpr(*exprs)
        for table, exprs in _SUMMARY_EXPRS_BY_REPORT.items()
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in metrics.columns if name != "table_name"
    )
    return metrics.groupBy("table_name").agg(*sum_exprs)


def run_raw_profiling(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write every profiling report to the audit layer and return a summary per raw table.

    A metric is null for tables that its check does not cover.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    stored = warehouse.replace_all(
        {
            _CATEGORY_TOTALS: partial(category_totals, raw, named_only=False),
            **{
                f"audit.{report.__name__}": partial(report, spark, raw)
                for report in _REPORTS
            },
            "audit.order_date_checks": partial(
                validity.order_date_checks, spark, raw, as_of
            ),
        }
    )
    categories = stored[_CATEGORY_TOTALS]
    derived_builders = {
        "audit.category_revenue_top20": partial(sales.revenue_ranking, categories),
        "audit.freight_ratio_top20": partial(sales.freight_ranking, categories),
        _SUMMARY_TABLE: partial(_summary, stored),
    }
    return warehouse.replace_all(derived_builders)[_SUMMARY_TABLE]
