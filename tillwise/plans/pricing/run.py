"""End-to-end pricing analysis job."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.pricing import payments, review_list, sellers, trends
from tillwise.plans.pricing.clipping import clip_prices
from tillwise.plans.pricing.freight import freight_margins
from tillwise.plans.pricing.outliers import far_from_usual, price_flags
from tillwise.plans.pricing.reviews import score_correlations
from tillwise.plans.pricing.segments import price_levels
from tillwise.plans.sold_items import (
    get_categorized_sales,
    get_one_star_flags,
    compute_avg_order_scores,
    product_months,
)
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

SALES = "staging.sales"
PRODUCT_MONTHS = "staging.product_months"
SCORECARD = "marts.category_scorecard"


def _report_builders(
    raw: Tables, warehouse: Warehouse
) -> dict[str, Callable[[], DataFrame]]:
    sales, monthly_totals, limits = map(
        warehouse.read, (SALES, PRODUCT_MONTHS, review_list.CATEGORY_LIMITS)
    )
    build_high_price_low_score = partial(review_list.resented_products, sales, limits)
    return {
        "marts.price_clipping_rounds": partial(clip_prices, sales),
        "marts.mistyped_prices": partial(far_from_usual, sales),
        "marts.item_price_outlier_flags": partial(price_flags, sales, limits),
        "marts.high_price_low_score_products": build_high_price_low_score,
        review_list.PRODUCT_REVIEW: partial(review_list.review_products, sales, limits),
        "marts.payment_segment_pricing": partial(payments.segment_prices, sales),
        "marts.category_voucher_impact": partial(payments.voucher_impact, sales),
        "marts.seller_concentration": partial(sellers.rank_sellers, sales),
        "marts.seller_price_position": partial(sellers.rank_offers, sales),
        "marts.seller_state_concentration": partial(
            sellers.concentration_by_state, sales, raw
        ),
        "marts.category_seller_concentration": partial(
            sellers.concentration_by_category, sales
        ),
        "marts.category_price_segments": partial(price_levels, sales, limits, raw),
        "marts.category_freight_margin": partial(freight_margins, sales),
        "marts.category_score_drivers": partial(score_correlations, sales),
        "marts.category_seasonality": partial(trends.season_indexes, sales),
        "marts.category_price_trend": partial(trends.price_changes, monthly_totals),
        "marts.price_elasticity": partial(trends.category_elasticities, monthly_totals),
    }


def _build_scorecard(reports: dict[str, DataFrame]) -> DataFrame:
    peak_months = reports["marts.category_seasonality"].filter("is_peak")
    metric_dfs = (
        reports["marts.category_freight_margin"].select(
            "category", "items", "revenue", "freight_ratio_pct"
        ),
        reports["marts.category_price_segments"].selectExpr(
            "category", "median AS median_price"
        ),
        reports["marts.category_voucher_impact"].select(
            "category", "voucher_revenue_pct"
        ),
        reports["marts.category_score_drivers"].select("category", "avg_score"),
        reports["marts.category_seller_concentration"].select("category", "hhi"),
        reports["marts.price_elasticity"].select("category", "elasticity"),
        peak_months.selectExpr("category", "month_of_year AS peak_month"),
    )
    return reduce(lambda acc, df: acc.join(df, "category", "left"), metric_dfs)


def pricing_report_run(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage the sold items once, write all pricing reports and return the category scorecard.

    Each report is a table in the marts layer. Run separately, the report jobs would each
    clean and join the raw tables again, which accounts for most of their cost.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    order_facts = (
        get_one_star_flags(raw),
        compute_avg_order_scores(raw),
        payments.compute_payment_mix(raw),
    )
    sales = warehouse.replace(
        SALES, get_categorized_sales(raw, *order_facts).drop("shipping_limit_date")
    )
    warehouse.replace_all(
        {
            review_list.CATEGORY_LIMITS: partial(review_list.category_limits, sales),
            PRODUCT_MONTHS: partial(product_months, sales),
        }
    )
    reports = warehouse.replace_all(_report_builders(raw, warehouse))
    return warehouse.replace(SCORECARD, _build_scorecard(reports))
