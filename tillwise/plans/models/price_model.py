"""Product price recommendations based on the selling prices of similar products."""

from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    log,
)

from tillwise.functions.statistics import clamp
from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize, materialize_result
from tillwise.operators.quantiles import compute_medians
from tillwise.plans.models.training import (
    linear_score,
    build_product_attributes,
    with_holdout_flag,
)
from tillwise.plans.sold_items import (
    get_latest_delivered_orders,
    compute_avg_order_scores,
    sold_items,
)
from tillwise.plans.thresholds import MIN_PRICE
from tillwise.sources.schemas import (
    PRODUCT_COUNT_COLUMNS,
    PRODUCT_MEASURE_COLUMNS,
    UNCATEGORIZED,
)
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

FEATURES = (*PRODUCT_COUNT_COLUMNS, *PRODUCT_MEASURE_COLUMNS, "score")
RIDGE_PENALTY = 0.01

# Keep predictions within a factor of e**3 (about 20) of the category's geometric mean price, even
# for extreme feature values.
_MAX_LOG_DEVIATION = 3.0

_CENTERED_COLUMNS = (*FEATURES, "log_price")


def _build_product_features(raw: Tables) -> DataFrame:
    """Return features, ``actual_price`` and ``log_price`` for catalog products with sales."""
    orders = get_latest_delivered_orders(raw, compute_avg_order_scores(raw))
    sales = materialize(sold_items(raw, orders).select("product_id", "price", "score"))
    return (
        build_product_attributes(raw)
        .fillna({"category": UNCATEGORIZED})
        .join(compute_medians(sales, ["product_id"], "price"), "product_id")
        .join(
            sales.groupBy("product_id").agg(avg("score").alias("score")), "product_id"
        )
        .withColumns({"actual_price": col("median"), "log_price": log("median")})
    )


def _with_overall_group(training: DataFrame) -> DataFrame:
    """Duplicate each row under a null category, so grouping also yields an overall aggregate."""
    return training.withColumn("category", explode(array("category", lit(None))))


def _with_category_stats(products: DataFrame, stats: DataFrame) -> DataFrame:
    """Join category statistics to products, falling back to the overall values where missing."""
    stats = materialize(stats)
    overall = stats.filter(isnull("category")).drop("category").first()
    defaults = overall.asDict() if overall else {}
    joined = lookup_join(products, stats, "category", "left")
    return joined.fillna(
        {name: defaults.get(name) or 0.0 for name in stats.columns[1:]}
    )


def _center_by_category(products: DataFrame) -> DataFrame:
    """Center features and log price on the category's training means, filling nulls with 0."""
    means = (
        _with_overall_group(products.filter("NOT held_out"))
        .groupBy("category")
        .agg(*(avg(name).alias(f"usual_{name}") for name in _CENTERED_COLUMNS))
    )
    deviations = {
        name: expr(f"ifnull({name} - usual_{name}, 0)") for name in _CENTERED_COLUMNS
    }
    return _with_category_stats(products, means).withColumns(deviations)


def _fit_deviation(training: DataFrame) -> Column:
    """Fit a ridge regression in one pass and return its clamped centered log price prediction."""
    if training.isEmpty():
        return lit(0.0)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training
    )
    estimator = LinearRegression(
        labelCol="log_price", regParam=RIDGE_PENALTY, solver="normal"
    )
    model = estimator.fit(vectors)
    deviation = linear_score(FEATURES, model.coefficients, model.intercept)
    return clamp(deviation, -_MAX_LOG_DEVIATION, _MAX_LOG_DEVIATION)


def _evaluate_holdout(recommendations: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute log error of the model and a category-median baseline."""
    training = _with_overall_group(recommendations.filter("NOT held_out"))
    category_medians = compute_medians(training, ["category"], "actual_price")

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log(col(prediction_col) / col("actual_price"))))

    holdout = recommendations.filter("held_out")
    return _with_category_stats(holdout, category_medians).agg(
        count("*").alias("held_out_products"),
        mean_abs_log_error("recommended_price").alias("model_error"),
        mean_abs_log_error("median").alias("baseline_error"),
    )


def price_recommendation_model(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recommend a price from a product's category, attributes and review scores.

    A ridge regression predicts the deviation of log price from the category mean. Holdout errors
    are written to ``audit.price_model_quality``.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    products = materialize_result(
        partial(_build_product_features, open_tables(spark, source))
    )
    centered = _center_by_category(with_holdout_flag(products, "product_id", lit(True)))
    price = exp(
        col("usual_log_price") + _fit_deviation(centered.filter("NOT held_out"))
    )
    recommendations = centered.select(
        "product_id",
        "category",
        "actual_price",
        "held_out",
        greatest(F.round(price, 2), lit(MIN_PRICE)).alias("recommended_price"),
    )
    output_table = warehouse.replace("marts.price_recommendations", recommendations)
    warehouse.replace("audit.price_model_quality", _evaluate_holdout(output_table))
    return output_table
