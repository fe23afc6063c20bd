"""Clean raw rows for staging: cast types, deduplicate and fill missing values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize
from tillwise.operators.quantiles import compute_medians
from tillwise.operators.rows import COPIES, count_copies, deduplicate_by_key
from tillwise.operators.skew import skew_aware_distinct
from tillwise.plans.sold_items import with_english_category
from tillwise.plans.staging.rules import is_accepted, reject_reason
from tillwise.sources.schemas import (
    ENTITY_TABLES,
    PRODUCT_COUNT_COLUMNS,
    PRODUCT_MEASURE_COLUMNS,
    RAW_COLUMNS,
    UNCATEGORIZED,
    first_column,
)
from tillwise.sources.tables import Tables, cast_raw_columns

NO_COMMENT = "no comment"

# Ordering columns that take precedence when choosing which row to keep for a duplicate id.
_DEDUP_ORDER_COLUMNS = {"orders": ["order_purchase_timestamp"]}


def rejected_rows(raw: Tables, table: str) -> DataFrame:
    """Return the distinct invalid rows as raw strings, with ``reject_reason`` and ``copies``."""
    flagged = raw[table].withColumn("reject_reason", reject_reason(table))
    return count_copies(flagged.filter(isnotnull("reject_reason")), *flagged.columns)


def clean_rows(raw: Tables, table: str) -> DataFrame:
    """Return typed, deduplicated rows to stage. ``copies`` counts the raw rows each represents."""
    accepted = raw[table].filter(is_accepted(table))
    if table in ENTITY_TABLES:
        deduped = deduplicate_by_key(
            cast_raw_columns(accepted),
            first_column(table),
            _DEDUP_ORDER_COLUMNS.get(table, ()),
        )
    else:
        deduped = cast_raw_columns(count_copies(accepted, *RAW_COLUMNS[table]))
    match table:
        case "products":
            return _impute_products(deduped, raw)
        case "order_reviews":
            return deduped.fillna(
                NO_COMMENT, ["review_comment_title", "review_comment_message"]
            )
    return deduped


def get_clean_rows_by_order(raw: Tables, table: str) -> DataFrame:
    """Return distinct accepted payments or reviews, typed and ready to group by ``order_id``."""
    return cast_raw_columns(
        skew_aware_distinct(raw[table], "order_id").filter(is_accepted(table))
    )


def _compute_category_medians(products: DataFrame) -> DataFrame:
    """Compute ``median_<measure>`` per category for the weight and each dimension."""
    unpivoted = products.unpivot(
        "category", list(PRODUCT_MEASURE_COLUMNS), "measure", "value"
    )
    return (
        compute_medians(unpivoted, ["category", "measure"], "value")
        .groupBy("category")
        .pivot("measure", list(PRODUCT_MEASURE_COLUMNS))
        .max("median")
        .withColumnsRenamed(
            {name: f"median_{name}" for name in PRODUCT_MEASURE_COLUMNS}
        )
    )


def _impute_products(deduped_products: DataFrame, raw: Tables) -> DataFrame:
    """Fill null categories, add English names and impute missing measures with category medians."""
    renamed = deduped_products.withColumnRenamed("product_category_name", "category")
    products = materialize(renamed.fillna({"category": UNCATEGORIZED}))
    category_medians = materialize(_compute_category_medians(products))
    joined = with_english_category(
        lookup_join(products, category_medians, "category", "left"), raw
    )
    imputed_values = [
        when(isnull(name), col(f"median_{name}")) for name in PRODUCT_MEASURE_COLUMNS
    ]
    return joined.select(
        "product_id",
        "category",
        "category_english",
        *PRODUCT_COUNT_COLUMNS,
        *(
            coalesce(name, f"median_{name}").alias(name)
            for name in PRODUCT_MEASURE_COLUMNS
        ),
        coalesce(*imputed_values).isNotNull().alias("imputed"),
        COPIES,
    )
