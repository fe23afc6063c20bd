"""Raw order items aggregated by order, product, seller or category.

Reports on the raw tables match the results of a plain join, so a parent row that was loaded three
times makes its items count three times. Parent rows are counted before the join and the count is
used as a weight. This gives the same totals without join fan-out from duplicates on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, lit

from tillwise.functions.exact import exact_sum, exact_multiply
from tillwise.functions.parsing import number
from tillwise.functions.statistics import weighted_count
from tillwise.operators.joins import salted_join
from tillwise.operators.rows import COPIES, count_copies
from tillwise.operators.skew import find_hot_keys
from tillwise.sources.tables import Tables, cast_item_amounts

CATEGORY = "product_category_name"
SELLER = ("seller_id", "seller_city", "seller_state")


def aggregate_items(items: DataFrame, key: str) -> DataFrame:
    """Compute counts and exact sums of raw items per key."""
    return (
        cast_item_amounts(items)
        .groupBy(key)
        .agg(
            count("*").alias("item_rows"),
            count("order_item_id").alias("total_items"),
            count("price").alias("prices"),
            exact_sum("price").alias("revenue"),
            count("freight_value").alias("freights"),
            exact_sum("freight_value").alias("freight"),
        )
    )


def items_with_category(
    raw: Tables, named_only: bool, items: DataFrame | None = None
) -> DataFrame:
    """Join raw or pre-aggregated items to each of their product's categories, with a ``copies`` weight.

    Unless ``named_only``, items of unknown or uncategorized products are kept with a null category.
    """
    items = raw["order_items"] if items is None else items
    product_categories = count_copies(raw["products"], "product_id", CATEGORY)
    hot_keys = find_hot_keys(raw["order_items"], "product_id")
    joined = salted_join(items, product_categories, "product_id", hot_keys, "left")
    return (
        joined.filter(isnotnull(CATEGORY)) if named_only else joined.fillna({COPIES: 1})
    )


def category_totals(raw: Tables, named_only: bool) -> DataFrame:
    """Compute exact counts, sums and min/max prices per category."""
    return (
        cast_item_amounts(items_with_category(raw, named_only))
        .groupBy(CATEGORY)
        .agg(
            count_distinct("order_id").alias("total_orders"),
            weighted_count("order_item_id", COPIES).alias("total_items"),
            weighted_count("price", COPIES).alias("prices"),
            exact_sum("price", COPIES).alias("revenue"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            weighted_count("freight_value", COPIES).alias("freights"),
            exact_sum("freight_value", COPIES).alias("freight"),
        )
    )


def count_category_prices(raw: Tables, named_only: bool) -> DataFrame:
    """Count all rows (``copies``) and rows with an item ID (``numbered``) per category and price."""
    count_exprs = {"item_rows": count("*"), "numbered": count("order_item_id")}
    grouped_items = raw["order_items"].groupBy("product_id", "price")
    price_counts = grouped_items.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    row_count, item_id_count = (F.sum(col(name) * col(COPIES)) for name in count_exprs)
    return (
        items_with_category(raw, named_only, price_counts)
        .groupBy(CATEGORY, "price")
        .agg(row_count.alias(COPIES), item_id_count.alias("numbered"))
        .withColumn("price", number("price"))
    )


def compute_seller_totals(raw: Tables) -> DataFrame:
    """Compute exact counts and revenue per listed seller and location. Revenue is null without sales."""
    weight = col(COPIES)
    return (
        count_copies(raw["sellers"], *SELLER)
        .join(aggregate_items(raw["order_items"], "seller_id"), "seller_id", "left")
        .select(
            *SELLER,
            coalesce(col("total_items") * weight, lit(0)).alias("total_items"),
            (col("prices") * weight).alias("prices"),
            exact_multiply("revenue", weight).alias("revenue"),
        )
    )
