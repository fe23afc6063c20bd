"""Star schema: a fact table of sold items with customer, product, seller and date dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    quarter,
    sequence,
    trunc,
    weekday,
)

from tillwise.functions.labels import month_label
from tillwise.functions.parsing import truncate_to_month, timestamp
from tillwise.operators.joins import salted_join
from tillwise.operators.rows import COPIES, deduplicate_by_key, union_by_name
from tillwise.operators.skew import find_hot_keys
from tillwise.plans.sold_items import (
    filter_delivered_orders,
    get_delivered_order_customers,
    sold_items,
    with_english_category,
)
from tillwise.sources.schemas import UNCATEGORIZED, first_column
from tillwise.sources.tables import Source, Tables, open_tables, cast_raw_columns
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

FACT = "marts.fact_item"
DIMENSION_KEYS = {
    "marts.dim_customer": "customer_id",
    "marts.dim_product": "product_id",
    "marts.dim_seller": "seller_id",
    "marts.dim_date": "purchase_date",
}


def _build_dimension(raw: Tables, table: str) -> DataFrame:
    return deduplicate_by_key(raw[table], first_column(table)).drop(COPIES)


def _build_product_dimension(raw: Tables) -> DataFrame:
    typed_products = cast_raw_columns(_build_dimension(raw, "products"))
    products = typed_products.withColumnRenamed("product_category_name", "category")
    return with_english_category(
        products.fillna({"category": UNCATEGORIZED}), raw
    ).select(*products.columns, "category_english")


def _build_date_dimension(raw: Tables) -> DataFrame:
    """Generate every date in each year with a purchase, so days without sales show as gaps."""
    year = trunc(timestamp("order_purchase_timestamp").cast("date"), "year").alias(
        "year"
    )
    days = explode(sequence("year", date_sub(add_months("year", 12), 1)))
    day = col("purchase_date")
    return (
        filter_delivered_orders(raw)
        .select(year)
        .distinct()
        .select(days.alias("purchase_date"))
        .withColumns(
            {
                "year": F.year(day),
                "quarter": quarter(day),
                "month": truncate_to_month(day),
                "month_label": month_label(day),
                "day_of_week": weekday(day) + 1,
            }
        )
    )


def _build_item_fact(raw: Tables) -> DataFrame:
    """Build the item fact table, sorted by date within partitions to enable data skipping."""
    return (
        sold_items(raw, get_delivered_order_customers(raw))
        .withColumn("purchase_date", col("purchased_at").cast("date"))
        .select(
            "order_id",
            "order_item_id",
            *DIMENSION_KEYS.values(),
            "price",
            "freight_value",
        )
        .sortWithinPartitions("purchase_date")
    )


def find_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return the keys in the stored star schema that do not have exactly one dimension row.

    ``dimension_rows`` is 0 for orphaned foreign keys; ``fact_rows`` counts the referencing rows.
    """

    def select_keys(table: str, dimension: str) -> DataFrame:
        return warehouse.read(table).selectExpr(
            f"'{dimension}' AS dimension",
            f"string({DIMENSION_KEYS[dimension]}) AS key",
            f"{table == FACT} AS in_fact",
        )

    return (
        union_by_name(
            select_keys(table, name)
            for name in DIMENSION_KEYS
            for table in (name, FACT)
        )
        .groupBy("dimension", "key")
        .agg(
            count_if(~col("in_fact")).alias("dimension_rows"),
            count_if("in_fact").alias("fact_rows"),
        )
        .filter("dimension_rows != 1")
    )


def star_schema_build(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and validate the star schema, and return the denormalized fact table as used in BI.

    Items with an unknown customer, product or seller stay in the fact table and are reported in
    ``audit.star_schema_issues``. A duplicate dimension key would cause fan-out and fails the job.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    raw = open_tables(spark, source)
    tables = warehouse.replace_all(
        {
            FACT: partial(_build_item_fact, raw),
            "marts.dim_customer": partial(_build_dimension, raw, "customers"),
            "marts.dim_product": partial(_build_product_dimension, raw),
            "marts.dim_seller": partial(_build_dimension, raw, "sellers"),
            "marts.dim_date": partial(_build_date_dimension, raw),
        }
    )
    issues = warehouse.replace(
        "audit.star_schema_issues", find_key_violations(warehouse)
    )
    if duplicate := issues.filter("dimension_rows > 1").first():
        raise RuntimeError(
            f"{duplicate.dimension} has several rows for {duplicate.key!r}"
        )

    items = tables[FACT]
    for dimension in ("marts.dim_customer", "marts.dim_seller", "marts.dim_product"):
        join_key = DIMENSION_KEYS[dimension]
        items = salted_join(
            items,
            tables[dimension],
            join_key,
            find_hot_keys(tables[FACT], join_key),
            "left",
        )
    fallback_translation = raw["category_translation"].filter(
        col("product_category_name") == UNCATEGORIZED
    )
    fallback_english = fallback_translation.agg(
        F.max("product_category_name_english")
    ).scalar()
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "purchase_date",
        "customer_unique_id",
        "customer_state",
        "seller_state",
        "category",
        coalesce("category_english", fallback_english).alias("category_english"),
        "price",
        "freight_value",
    ).fillna(UNCATEGORIZED, ["category", "category_english"])
