"""Predict missing product categories with linear discriminant analysis (LDA).

LDA needs only the per-category means and a pooled covariance, which take two aggregations instead
of many passes. It can also score a product with missing features using the available ones.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    log,
    pandas_udf,
    struct,
)

from tillwise.functions.parsing import number
from tillwise.operators.joins import lookup_join
from tillwise.operators.lineage import materialize
from tillwise.operators.rows import COPIES, count_copies, top_by_measure
from tillwise.operators.sampling import sample_by_hash
from tillwise.plans.models.training import (
    PREDICTION_DECIMALS,
    build_product_attributes,
    with_holdout_flag,
)
from tillwise.sources.schemas import PRODUCT_MEASURE_COLUMNS
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

FEATURES = (*PRODUCT_MEASURE_COLUMNS, "log_price", "log_freight")

# Maximum training set size. It also bounds the size of the model, which is sent to every executor.
MAX_TRAINING_ROWS = 500_000

# Floor on the covariance eigenvalues, so that a constant feature cannot dominate the prediction.
_MIN_VARIANCE = 1e-3
_MAX_SCORES_PER_BATCH = 2_000_000


def _build_product_features(raw: Tables) -> DataFrame:
    price_features = (
        raw["order_items"]
        .groupBy("product_id")
        .agg(
            avg(log(number("price"))).alias("log_price"),
            avg(log(number("freight_value"))).alias("log_freight"),
        )
    )
    products = build_product_attributes(raw).join(price_features, "product_id", "left")
    return products.select("product_id", "category", *FEATURES)


def _pooled_covariance(training_df: DataFrame, class_stats: DataFrame) -> np.ndarray:
    """Compute the pooled within-category covariance matrix of the features."""
    deviations = lookup_join(training_df, class_stats, "category").selectExpr(
        *(f"{name} - mean_{name} AS {name}" for name in FEATURES)
    )
    covariances = deviations.selectExpr(
        *(f"ifnull(avg({x} * {y}), 0)" for x in FEATURES for y in FEATURES)
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(covariances, (len(FEATURES), -1))
    )
    return eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE) @ eigenvectors.T


def _build_classifier(
    class_stats: pd.DataFrame, covariance: np.ndarray
) -> Callable[[Column], Column]:
    """Build a pandas UDF mapping a feature struct to the most likely category and its probability."""
    categories = class_stats["category"].to_numpy()
    log_priors = np.log(class_stats["members"].to_numpy(float))
    observed_means = class_stats[[f"mean_{name}" for name in FEATURES]].astype(float)
    means = observed_means.fillna(observed_means.mean()).fillna(0).to_numpy()
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(categories))

    @pandas_udf("category string, confidence double")
    def classify(features: pd.DataFrame) -> pd.DataFrame:
        values = features.to_numpy(float)
        best_class = np.zeros(len(values), int)
        confidence = np.zeros(len(values))
        feature_masks, row_mask_ids = np.unique(
            ~np.isnan(values), axis=0, return_inverse=True
        )
        for mask_id, mask in enumerate(feature_masks):
            weights = np.linalg.solve(covariance[np.ix_(mask, mask)], means[:, mask].T)
            intercepts = log_priors - (means[:, mask] * weights.T).sum(axis=1) / 2
            row_indices = np.flatnonzero(row_mask_ids == mask_id)
            for batch in np.split(
                row_indices, range(batch_size, len(row_indices), batch_size)
            ):
                scores = values[batch][:, mask] @ weights + intercepts
                best_class[batch] = scores.argmax(axis=1)
                confidence[batch] = 1 / np.exp(
                    scores - scores.max(axis=1)[:, None]
                ).sum(axis=1)
        return pd.DataFrame(
            {"category": categories[best_class], "confidence": confidence}
        )

    return classify


def _fit(labelled_df: DataFrame, training_rows: int) -> Column:
    """Fit the model and return its prediction as a struct of ``category`` and ``confidence``.

    The prediction is null if there are no training rows.
    """
    sample_df = materialize(
        sample_by_hash(labelled_df.select("product_id", "category"), training_rows)
    )
    training_df = materialize(
        lookup_join(labelled_df, sample_df.drop("category"), "product_id", "semi")
    )
    class_stats = materialize(
        training_df.groupBy("category").agg(
            count("*").alias("members"),
            *(avg(name).alias(f"mean_{name}") for name in FEATURES),
        )
    )
    rows = class_stats.collect()
    if not rows:
        return lit(None).cast("struct<category string, confidence double>")
    class_stats_pdf = pd.DataFrame(sorted(rows), columns=class_stats.columns)
    return _build_classifier(
        class_stats_pdf, _pooled_covariance(training_df, class_stats)
    )(struct(*FEATURES))


def _evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute the holdout accuracy of the model and of a majority-class baseline."""
    class_counts = count_copies(predictions.where("NOT held_out"), "known_category")
    majority_class = class_counts.agg(
        top_by_measure("known_category", COPIES)["known_category"]
    ).scalar()

    def accuracy(prediction_column: str) -> Column:
        return avg((col(prediction_column) == col("known_category")).cast("int"))

    return (
        predictions.where("held_out")
        .withColumn("commonest", majority_class)
        .agg(
            count("*").alias("held_out_products"),
            accuracy("predicted_category").alias("model_accuracy"),
            accuracy("commonest").alias("baseline_accuracy"),
        )
    )


def product_recategorization(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict every product's category from its weight, dimensions, prices and freight.

    The model is trained on a random sample of up to ``training_rows`` labelled products.
    Predictions for uncategorized products are written to ``marts.category_suggestions``, and the
    holdout accuracy to ``audit.category_model_quality``.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    is_labelled = isnotnull("category")
    product_features = materialize(_build_product_features(open_tables(spark, source)))
    products = with_holdout_flag(product_features, "product_id", is_labelled)
    prediction = _fit(products.where(is_labelled & ~col("held_out")), training_rows)
    predictions = warehouse.replace(
        "marts.category_predictions",
        products.withColumn("guess", prediction).select(
            "product_id",
            col("category").alias("known_category"),
            "held_out",
            col("guess.category").alias("predicted_category"),
            F.round("guess.confidence", PREDICTION_DECIMALS).alias("confidence"),
        ),
    )
    suggestions = predictions.where(isnull("known_category")).drop(
        "known_category", "held_out"
    )
    warehouse.replace_all(
        {
            "marts.category_suggestions": lambda: suggestions,
            "audit.category_model_quality": lambda: _evaluate_holdout(predictions),
        }
    )
    return predictions
