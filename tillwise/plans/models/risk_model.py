"""Logistic regression model for the risk that an order gets a one-star review."""

from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    when,
)

from tillwise.functions.exact import ratio
from tillwise.functions.parsing import timestamp_ntz_literal, timestamp
from tillwise.functions.statistics import clamp
from tillwise.operators.lineage import materialize, temporary_table
from tillwise.operators.rows import COPIES, count_copies
from tillwise.plans.models.training import PREDICTION_DECIMALS, linear_score
from tillwise.plans.sold_items import (
    filter_delivered_orders,
    get_one_star_flags,
    compute_order_totals,
)
from tillwise.plans.thresholds import HOLDOUT_START
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Warehouse, get_or_create_warehouse

RIDGE_PENALTY = 0.001

# Linear spline knots in days. Risk is nonlinear in delivery time, so each segment has its own slope.
WAIT_KNOTS = (0, 7, 14, 21, 28, 45)
DELAY_KNOTS = (-10, -4, 0, 4, 14)

# Delivery dates more than this many days after the purchase are treated as placeholders.
_MAX_WAIT_DAYS = 365

# These are rounded and clamped, so the number of distinct profiles is bounded at any data volume.
_PROFILE_COLUMNS = ("wait_days", "delay_days", "log_revenue", "freight_share")


def _build_labelled_orders(raw: Tables, holdout_start: datetime) -> DataFrame:
    """Return the label, holdout flag and profile columns for reviewed orders with sold items."""
    orders = (
        filter_delivered_orders(raw)
        .groupBy("order_id")
        .agg(
            F.max(timestamp("order_purchase_timestamp")).alias("purchased_at"),
            F.max(timestamp("order_delivered_customer_date")).alias("delivered_at"),
            F.max(timestamp("order_estimated_delivery_date")).alias("promised_for"),
        )
    )
    wait = datediff("delivered_at", "purchased_at")
    delay = datediff("delivered_at", "promised_for")
    valid_wait = wait.between(0, _MAX_WAIT_DAYS)
    freight_share = ratio("freight", col("revenue") + col("freight"))
    return (
        orders.filter(isnotnull("purchased_at"))
        .join(compute_order_totals(raw), "order_id")
        .join(get_one_star_flags(raw), "order_id")
        .select(
            "order_id",
            col("one_star").alias("is_low"),
            (col("purchased_at") >= timestamp_ntz_literal(holdout_start)).alias(
                "held_out"
            ),
            when(valid_wait, clamp(wait, WAIT_KNOTS[0], WAIT_KNOTS[-1])).alias(
                "wait_days"
            ),
            when(valid_wait, clamp(delay, DELAY_KNOTS[0], DELAY_KNOTS[-1])).alias(
                "delay_days"
            ),
            (F.round(log("revenue") * 2) / 2).alias("log_revenue"),
            F.round(freight_share, 1).alias("freight_share"),
        )
    )


def _feature_expressions() -> dict[str, Column]:
    features = {name: col(name) for name in ("log_revenue", "freight_share")}
    for days_col, knots in (("wait_days", WAIT_KNOTS), ("delay_days", DELAY_KNOTS)):
        features[f"{days_col}_unknown"] = isnull(days_col).cast("double")
        for i, (low, high) in enumerate(pairwise(knots)):
            features[f"{days_col}_{i}"] = expr(
                f"least(greatest({days_col}, {low}), {high})"
            )
    return features


def _fit(training: DataFrame, features: dict[str, Column]) -> Column:
    """Fit the model and return the probability of ``is_low`` as a column expression.

    The solver iterates over distinct profiles weighted by order count, not individual orders.
    """
    profiles = materialize(
        count_copies(
            training, col("is_low").cast("double").alias("label"), *_PROFILE_COLUMNS
        )
    )
    label_counts = dict(profiles.groupBy("label").sum(COPIES).collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(weightCol=COPIES, regParam=RIDGE_PENALTY).fit(
        assembler.transform(profiles.withColumns(features))
    )
    return 1 / (
        1 + exp(-linear_score(list(features), model.coefficients, model.intercept))
    )


def _evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute holdout ROC AUC and calibration metrics from at most 10,001 risk bins."""
    risk_bins = (
        predictions.filter("held_out")
        .groupBy(F.round("risk", 4).alias("level"))
        .agg(
            count_if("is_low").alias("low"),
            count_if(~col("is_low")).alias("other"),
            F.sum("risk").alias("risk"),
        )
    )
    negatives_below = F.sum("other").over(Window.orderBy("level")) - col("other") / 2
    positives = F.sum("low")
    negatives = F.sum("other")
    return risk_bins.withColumn("wins", col("low") * negatives_below).agg(
        coalesce(positives + negatives, lit(0)).alias("held_out_orders"),
        ratio(positives, positives + negatives).alias("low_share"),
        ratio(F.sum("risk"), positives + negatives).alias("mean_risk"),
        ratio(ratio(F.sum("wins"), positives), negatives).alias("area_under_roc"),
    )


def low_score_risk_model(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Predict each order's probability of a one-star review from price, freight and delivery times.

    A logistic regression is trained on orders purchased before ``holdout_start``. Evaluation
    metrics for the remaining orders are written to ``audit.risk_model_quality``.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    features = _feature_expressions()
    with temporary_table(
        _build_labelled_orders(open_tables(spark, source), holdout_start)
    ) as orders:
        risk = F.round(
            _fit(orders.filter("NOT held_out"), features), PREDICTION_DECIMALS
        )
        scored = orders.withColumns(features).withColumn("risk", risk)
        predictions = warehouse.replace(
            "marts.low_score_risk",
            scored.select("order_id", "is_low", "held_out", "risk"),
        )
    warehouse.replace("audit.risk_model_quality", _evaluate_holdout(predictions))
    return predictions
