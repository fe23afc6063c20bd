"""The whole exploratory analysis as one job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tillwise.functions.exact import percent
from tillwise.functions.labels import count_label, percent_label, price_label
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import top_by_measure
from tillwise.plans.exploration import prices, sales, satisfaction
from tillwise.plans.profiling import completeness, shares
from tillwise.plans.profiling.item_totals import CATEGORY, category_totals
from tillwise.session import run_concurrently
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

# Charts that share no intermediate result with another.
_STANDALONE_CHARTS = (
    sales.price_outliers_iqr,
    shares.review_score_prices,
    sales.top_seller_tickets,
    sales.minor_status_share,
    sales.payment_ticket_report,
    shares.order_status_share,
)

# The figures that charts print beside their bars, and how.
_BAR_LABELS = {
    **dict.fromkeys(("total", "total_registros"), count_label),
    **dict.fromkeys(("percentual", "freight_ratio_pct"), percent_label),
    **dict.fromkeys(("total_revenue", "avg_price", "avg_freight"), price_label),
}


def _labelled(build: Callable[[], DataFrame]) -> DataFrame:
    chart = build()
    figures = (name for name in chart.columns if name in _BAR_LABELS)
    return chart.withColumns(
        {f"{name}_label": _BAR_LABELS[name](col(name)) for name in figures}
    )


def _compute_shared_results(spark: SparkSession, raw: Tables) -> dict[str, DataFrame]:
    """What several charts or headline figures start from, each computed once."""
    builders = {
        "scored": lambda: materialize(satisfaction.scored_items(raw)),
        "categories": lambda: materialize(category_totals(raw, named_only=True)),
        "months": lambda: materialize(sales.compute_monthly_totals(raw)),
        "prices": lambda: prices.count_prices_with_freight(raw["order_items"]),
    }
    shared = run_concurrently(spark, builders)
    return {**shared, "sample": materialize(satisfaction.draw_sample(shared["scored"]))}


def _chart_builders(
    spark: SparkSession, raw: Tables, shared: dict[str, DataFrame]
) -> dict[str, Callable[[], DataFrame]]:
    items = raw["order_items"]
    counted = shared["prices"]
    scored = shared["scored"]

    def price_figures() -> DataFrame:
        cutoff = prices.price_cutoff(counted)
        return prices.describe_prices(counted).withColumn("price_p95", cutoff)

    def largest_first() -> DataFrame:
        counts = completeness.record_counts(spark, raw).repartition(1)
        return counts.sortWithinPartitions(desc("total_registros"), "tabela")

    return {
        "record_counts": largest_first,
        "price_freight_boxplot": partial(prices.box_statistics, items, counted),
        "price_histogram": partial(prices.bin_prices, counted),
        "price_summary": price_figures,
        **{chart.__name__: partial(chart, spark, raw) for chart in _STANDALONE_CHARTS},
        "category_revenue": partial(sales.revenue_chart, shared["categories"]),
        "freight_risk_bands": partial(sales.freight_chart, shared["categories"]),
        "monthly_sales": partial(sales.month_chart, shared["months"]),
        "price_score_sample": lambda: shared["sample"],
        "price_score_sample_trend": partial(
            satisfaction.fit_sample_line, shared["sample"]
        ),
        "price_score_trend_line": partial(satisfaction.fit_trend_line, scored),
        "price_score_correlation": partial(satisfaction.correlate, scored),
        "price_band_satisfaction": partial(satisfaction.grade_bands, scored),
    }


def _compute_headline_metrics(
    charts: dict[str, DataFrame], shared: dict[str, DataFrame]
) -> DataFrame:
    def leader_of(rows: DataFrame, name: str, measure: str) -> Column:
        return rows.agg(top_by_measure(name, measure)[name]).scalar()

    delivered = F.sum(when(col("is_delivered"), col("total")).otherwise(0))
    delivered_pct = (
        charts["order_status_share"].agg(percent(delivered, F.sum("total"))).scalar()
    )
    payments = charts["payment_ticket_report"]
    return charts["price_summary"].select(
        "total_items",
        col("price_mean").alias("mean_price"),
        col("price_median").alias("median_price"),
        "price_p95",
        col("freight_mean").alias("mean_freight"),
        delivered_pct.alias("delivered_pct"),
        leader_of(payments, "payment_type", "total").alias("top_payment_type"),
        leader_of(shared["categories"], CATEGORY, "revenue").alias("top_category"),
        charts["price_score_correlation"]
        .select("correlation")
        .scalar()
        .alias("price_score_corr"),
        leader_of(shared["months"], "month", "revenue").alias("peak_month"),
    )


def eda_report_run(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the data behind every chart as ``marts.chart_*`` and return the headline figures."""
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    shared = _compute_shared_results(spark, raw)
    builders = _chart_builders(spark, raw, shared)
    stored = warehouse.replace_all(
        {
            f"marts.chart_{name}": partial(_labelled, build)
            for name, build in builders.items()
        }
    )
    charts = dict(zip(builders, stored.values(), strict=True))
    return warehouse.replace(
        "marts.chart_headlines", _compute_headline_metrics(charts, shared)
    )
