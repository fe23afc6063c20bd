"""Product profit margins after freight and cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, max_by, when

from tillwise.functions.exact import difference, exact_sum, evaluate_exact, percent
from tillwise.functions.parsing import number
from tillwise.operators.as_of import as_of_join
from tillwise.operators.lineage import temporary_table
from tillwise.operators.rows import sum_of
from tillwise.plans.sold_items import get_categorized_sales
from tillwise.sources.schemas import ITEM_AMOUNT_COLUMNS
from tillwise.sources.tables import Source, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

PRODUCT_MARGINS = "marts.product_margins"
CATEGORY_MARGINS = "marts.category_margins"
REJECTED_COSTS = "audit.rejected_product_costs"
UNCOSTED_ITEMS = "audit.uncosted_items"

_ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "category", "purchased_at")
_COUNTS = ("items", "costed_items", "loss_items")
_SUMS = {"revenue": "price", "cost": "unit_cost", "freight": "freight_value"}


def _cost_rejection_reason() -> Column:
    """Return the reason a cost entry is rejected, or null if it is valid."""
    reason = when(isnull("product_id"), "no_product_id")
    return reason.when(number("unit_cost") > 0, None).otherwise("bad_cost")


def _deduplicate_cost_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest valid cost per product and ``valid_from``; later entries are corrections."""
    latest_cost = max_by(number("unit_cost"), "entry_id").alias("unit_cost")
    return (
        entries.filter(_cost_rejection_reason().isNull())
        .groupBy("product_id", "valid_from")
        .agg(latest_cost)
    )


def _aggregate_by_product(sales: DataFrame) -> DataFrame:
    has_cost = isnotnull("unit_cost")
    is_loss = difference("price", "freight_value") < col("unit_cost")
    sum_aggs = (
        exact_sum(when(has_cost, col(column))).alias(name)
        for name, column in _SUMS.items()
    )
    return sales.groupBy("product_id", "category").agg(
        count("*").alias("items"),
        count("unit_cost").alias("costed_items"),
        count_if(is_loss).alias("loss_items"),
        *sum_aggs,
    )


def _with_margin(totals: DataFrame, *keys: str) -> DataFrame:
    profit = evaluate_exact(
        lambda revenue, cost, freight: revenue - cost - freight, *_SUMS
    )
    return totals.fillna(0, list(_SUMS)).select(
        *keys,
        "items",
        "costed_items",
        *_SUMS,
        profit.alias("profit"),
        "loss_items",
        percent(profit, "revenue").alias("margin_pct"),
    )


def product_margin_mart(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each product's profit after freight and the unit cost as of each purchase.

    Monetary totals and ``loss_items`` cover only items with a known cost; the rest are listed in
    ``audit.uncosted_items``. Category-level totals are written to ``marts.category_margins``, and
    invalid cost entries to ``audit.rejected_product_costs``.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    flagged_costs = raw["product_costs"].withColumn(
        "reject_reason", _cost_rejection_reason()
    )
    warehouse.replace(REJECTED_COSTS, flagged_costs.filter(isnotnull("reject_reason")))

    cost_history = _deduplicate_cost_entries(raw["product_costs"])
    with temporary_table(
        get_categorized_sales(raw).select(*_ITEM_COLUMNS, *ITEM_AMOUNT_COLUMNS)
    ) as items:
        sales = as_of_join(
            items, "purchased_at", cost_history, "product_id", "unit_cost"
        )
        product_totals = _aggregate_by_product(sales.filter(isnotnull("product_id")))
        product_margins = warehouse.replace_all(
            {
                PRODUCT_MARGINS: lambda: _with_margin(
                    product_totals, "product_id", "category"
                ),
                UNCOSTED_ITEMS: lambda: sales.filter(isnull("unit_cost")).drop(
                    "unit_cost"
                ),
            }
        )[PRODUCT_MARGINS]

    category_totals = product_margins.groupBy("category").agg(
        *(sum_of(product_margins, name).alias(name) for name in (*_COUNTS, *_SUMS))
    )
    warehouse.replace(CATEGORY_MARGINS, _with_margin(category_totals, "category"))
    return product_margins
