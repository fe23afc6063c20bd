"""The shared definition of a sale, used by the marts, the pricing analysis and the models.

A sold item is a distinct raw item row with a positive price and non-negative freight that belongs
to a delivered order. Orders and products are deduplicated by id before joining, so duplicate or
conflicting parent rows never cause a join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, isnotnull

from tillwise.functions.exact import exact_sum
from tillwise.functions.parsing import truncate_to_month, timestamp
from tillwise.operators.joins import lookup_join, salted_join
from tillwise.operators.rows import (
    COPIES,
    deduplicate_by_key,
    max_value_per_key,
    row_digest,
)
from tillwise.operators.skew import HotKeys, skew_aware_distinct, find_hot_keys
from tillwise.plans.staging.rules import is_accepted
from tillwise.sources.schemas import ITEM_AMOUNT_COLUMNS, REVIEW_SCORES, UNCATEGORIZED
from tillwise.sources.tables import Tables


def filter_delivered_orders(raw: Tables) -> DataFrame:
    """Return the raw orders with a non-null id and a delivered status."""
    return raw["orders"].filter(is_accepted("orders"))


def get_latest_delivered_orders(raw: Tables, *order_facts: DataFrame) -> DataFrame:
    """Return each delivered order's latest purchase timestamp, left-joined to ``order_facts``.

    Each fact DataFrame must have one row per ``order_id``. Joining them here rather than to the
    much larger items table means the items are shuffled by order only once.
    """
    purchased_at = F.max(timestamp("order_purchase_timestamp")).alias("purchased_at")
    orders = filter_delivered_orders(raw).groupBy("order_id").agg(purchased_at)
    for fact_df in order_facts:
        orders = orders.join(fact_df, "order_id", "left")
    return orders


def get_delivered_order_customers(raw: Tables) -> DataFrame:
    """Return the purchase timestamp and customer from each delivered order's latest record."""
    orders = filter_delivered_orders(raw).select(
        "order_id",
        timestamp("order_purchase_timestamp").alias("purchased_at"),
        "customer_id",
    )
    return deduplicate_by_key(orders, "order_id").drop(COPIES)


def get_one_star_flags(raw: Tables) -> DataFrame:
    """Return a ``one_star`` flag per order with a valid review, true if any review scored 1."""
    return (
        raw["order_reviews"]
        .filter(col("review_score").isin(*REVIEW_SCORES))
        .groupBy("order_id")
        .agg(bool_or(col("review_score") == REVIEW_SCORES[0]).alias("one_star"))
    )


def compute_avg_order_scores(raw: Tables) -> DataFrame:
    """Compute the mean ``score`` of distinct valid reviews per order, omitting orders with none."""
    reviews = raw["order_reviews"].filter(col("review_score").isin(*REVIEW_SCORES))
    hashed_reviews = reviews.select(
        "order_id", "review_score", row_digest(*reviews.columns).alias("row")
    )
    return (
        skew_aware_distinct(hashed_reviews, "order_id")
        .groupBy("order_id")
        .agg(avg(col("review_score").cast("int")).alias("score"))
    )


def get_valid_items(raw: Tables, hot_orders: HotKeys | None = None) -> DataFrame:
    """Return the distinct valid items. The filter validates amount formats before the cast."""
    return (
        skew_aware_distinct(raw["order_items"], "order_id", hot_orders)
        .filter(is_accepted("order_items"))
        .withColumns(
            {name: col(name).try_cast("double") for name in ITEM_AMOUNT_COLUMNS}
        )
    )


def sales_total_aggs() -> list[Column]:
    """Return aggregates for the ``items`` count and the exact ``revenue`` and ``freight`` sums."""
    return [
        count("*").alias("items"),
        exact_sum("price").alias("revenue"),
        exact_sum("freight_value").alias("freight"),
    ]


def sales_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up ``sales_total_aggs`` results to a coarser grain."""
    amount_sums = (exact_sum(name).alias(name) for name in ("revenue", "freight"))
    return [F.sum("items").alias("items"), *amount_sums]


def compute_order_totals(raw: Tables) -> DataFrame:
    """Compute sales totals for each order with valid items, regardless of order status."""
    return get_valid_items(raw).groupBy("order_id").agg(*sales_total_aggs())


def sold_items(raw: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Return the valid items with typed amounts, joined to their delivered orders."""
    orders = get_latest_delivered_orders(raw) if orders is None else orders
    hot_orders = find_hot_keys(raw["order_items"], "order_id")
    return salted_join(get_valid_items(raw, hot_orders), orders, "order_id", hot_orders)


def with_seller(sales: DataFrame, raw: Tables, sellers: DataFrame) -> DataFrame:
    """Left-join the sold items to ``sellers`` on ``seller_id``."""
    hot_sellers = find_hot_keys(raw["order_items"], "seller_id")
    return salted_join(sales, sellers, "seller_id", hot_sellers, "left")


def get_product_categories(raw: Tables) -> DataFrame:
    """Return one row per product in the products table, with its nullable ``category``."""
    categories = max_value_per_key(
        raw["products"], "product_id", "product_category_name"
    )
    return categories.withColumnRenamed("product_category_name", "category")


def with_category(
    items: DataFrame, categories: DataFrame, hot_products: HotKeys | None = None
) -> DataFrame:
    """Add each item's ``category``, or ``UNCATEGORIZED`` if its product has none or is unmatched.

    Unless ``items`` is a stored table, pass ``hot_products`` computed from its source table.
    """
    if hot_products is None:
        hot_products = find_hot_keys(items, "product_id")
    categorized = salted_join(items, categories, "product_id", hot_products, "left")
    return categorized.fillna({"category": UNCATEGORIZED})


def with_english_category(df: DataFrame, raw: Tables) -> DataFrame:
    """Add ``category_english``, falling back to ``category`` when there is no translation."""
    translations = max_value_per_key(
        raw["category_translation"],
        "product_category_name",
        "product_category_name_english",
    ).toDF("category", "category_english")
    translated = lookup_join(df, translations, "category", "left")
    return translated.withColumn(
        "category_english", coalesce("category_english", "category")
    )


def get_categorized_sales(raw: Tables, *order_facts: DataFrame) -> DataFrame:
    """Return the sold items with ``purchased_at``, ``category`` and any ``order_facts`` columns."""
    sales = sold_items(raw, get_latest_delivered_orders(raw, *order_facts))
    return with_category(
        sales,
        get_product_categories(raw),
        find_hot_keys(raw["order_items"], "product_id"),
    )


def product_months(sales: DataFrame, *figures: Column) -> DataFrame:
    """Aggregate sales by category, product and purchase ``month``, excluding undated sales."""
    return (
        sales.filter(isnotnull("purchased_at"))
        .groupBy(
            "category",
            "product_id",
            truncate_to_month(col("purchased_at")).alias("month"),
        )
        .agg(*sales_total_aggs(), *figures)
    )
