"""Steps that the models share: product features, the hold-out split and linear scores."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, log, pmod, xxhash64

from tillwise.operators.quantiles import get_values_at_positions
from tillwise.operators.rows import count_copies
from tillwise.sources.schemas import PRODUCT_COUNT_COLUMNS, PRODUCT_MEASURE_COLUMNS
from tillwise.sources.tables import Tables, cast_raw_columns

HOLDOUT_FRACTION = 0.2

# Predictions are rounded to this many places, which hides the order of floating-point sums.
PREDICTION_DECIMALS = 6

_NUM_HASH_BUCKETS = 2**16


def build_product_attributes(raw: Tables) -> DataFrame:
    """One row per product: its ``category`` and the logarithms of its counts and measures.

    Sizes and prices vary by factors rather than by steps. Zero has no logarithm and is missing.
    Each value is the greatest of the product's rows, so none depends on the category.
    """
    names = (*PRODUCT_COUNT_COLUMNS, *PRODUCT_MEASURE_COLUMNS)
    return (
        cast_raw_columns(raw["products"].filter(isnotnull("product_id")))
        .groupBy("product_id")
        .agg(
            F.max("product_category_name").alias("category"),
            *(log(F.max(name)).alias(name) for name in names),
        )
    )


def with_holdout_flag(rows: DataFrame, key: str, eligible: Column) -> DataFrame:
    """Add ``held_out``, true for a fifth of the eligible rows, drawn by a hash of their key.

    The cut is a quantile of the hashes, not a fixed value, so the share also holds for few rows.
    """
    lot = pmod(xxhash64(key), lit(_NUM_HASH_BUCKETS))
    lots = count_copies(rows.filter(eligible), lot.alias("lot"))
    cut = get_values_at_positions(
        lots, [], "lot", lambda size: {"cut": F.round(size * HOLDOUT_FRACTION)}
    )
    return rows.withColumn("held_out", eligible & (lot < (cut.first()["cut"] or 0)))


def linear_score(
    features: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """A fitted linear model as an expression, so that scoring stays in generated code."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))
