"""Test that the models outperform their baselines on held-out data and handle edge cases."""

import random
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, regexp_replace, when

from tests.support import assert_same_rows, run_sql, write_tables
from tillwise.operators import kmeans
from tillwise.plain_sql import prepend_definitions
from tillwise.plans.models.category_model import product_recategorization
from tillwise.plans.models.clusters import customer_rfm_clusters
from tillwise.plans.models.demand import category_demand_forecast, forecast_demand
from tillwise.plans.models.price_model import price_recommendation_model
from tillwise.plans.models.price_plan import dynamic_price_plan
from tillwise.plans.models.risk_model import low_score_risk_model
from tillwise.session import run_concurrently
from tillwise.sources.tables import open_tables

# Per model: a query for the non-predicted columns, and a constraint every prediction must satisfy.
MODEL_INPUTS_AND_LIMITS = {
    customer_rfm_clusters: (
        """SELECT customer_unique_id, recency_days, frequency, spent::DOUBLE AS monetary
        FROM scored_people""",
        "cluster BETWEEN 1 AND 4",
    ),
    price_recommendation_model: (
        """SELECT product_id, category, median(price)::DOUBLE AS actual_price
        FROM sold SEMI JOIN raw_products USING (product_id) GROUP BY ALL""",
        "recommended_price > 0 AND recommended_price < 1e9 AND held_out IS NOT NULL",
    ),
    product_recategorization: (
        "SELECT product_id, known_category FROM categories WHERE product_id IS NOT NULL",
        "confidence BETWEEN 0 AND 1 AND predicted_category IS NOT NULL AND held_out IS NOT NULL",
    ),
    low_score_risk_model: (
        """SELECT order_id, bool_or(review_score = '1') AS is_low, month >= '2024-10-01' AS held_out
        FROM sold JOIN valid_reviews USING (order_id) WHERE month IS NOT NULL GROUP BY ALL""",
        "risk BETWEEN 0 AND 1",
    ),
    category_demand_forecast: (
        """SELECT
            category,
            make_date(2024, ahead, 1) AS month,
            count(*) FILTER (bought = make_date(2024, ahead, 1)) AS actual_items,
            count(*) FILTER (bought BETWEEN '2023-10-01' AND '2024-09-01') / 12 AS baseline_items
        FROM (SELECT category, month AS bought, unnest([10, 11, 12]) AS ahead FROM sold)
        GROUP BY category, ahead HAVING min(bought) < '2024-10-01'""",
        "forecast_items BETWEEN 0 AND 1e9",
    ),
    dynamic_price_plan: (
        """SELECT DISTINCT product_id, category, make_date(2025, unnest(range(1, 13)), 1) AS month
        FROM sold WHERE product_id IS NOT NULL AND purchased_at < '2025-01-01'""",
        "planned_price > 0 AND abs(planned_price - base_price) <= 0.15 * base_price + 0.01",
    ),
}


def run_all_models(spark, source):
    jobs = {
        model.__name__: partial(model, spark, source)
        for model in MODEL_INPUTS_AND_LIMITS
    }
    return run_concurrently(spark, jobs)


@pytest.fixture(scope="module")
def odd_results(spark, awkward_folder):
    return run_all_models(spark, awkward_folder)


@pytest.mark.parametrize("model", MODEL_INPUTS_AND_LIMITS)
def test_edge_case_rows_get_valid_predictions(odd_results, awkward_folder, model):
    query, constraint = MODEL_INPUTS_AND_LIMITS[model]
    expected = run_sql(awkward_folder, prepend_definitions(query))
    result_df = odd_results[model.__name__]
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
    assert result_df.where(constraint).count() == len(expected) > 0


def test_predictions_are_independent_of_partitioning(
    spark, odd_results, awkward_folder
):
    tables = open_tables(spark, awkward_folder)
    repartitioned = {name: df.repartition(3) for name, df in tables.items()}
    for name, result_df in run_all_models(spark, repartitioned).items():
        assert_same_rows(result_df.toArrow(), odd_results[name].toArrow())


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert all(df.isEmpty() for df in run_all_models(spark, empty_folder).values())


@pytest.mark.parametrize("size", ["small", "large"])
def test_clusters_are_compact_converged_and_ordered_by_spend(
    spark, request, warehouse, size
):
    folder = request.getfixturevalue(f"{size}_folder")
    customers = customer_rfm_clusters(spark, folder, warehouse).toPandas()

    points = np.c_[
        customers.recency_days, np.log(customers.frequency), np.log(customers.monetary)
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centers = np.array(
        [points[customers.cluster == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    nearest_cluster = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest_cluster == customers.cluster).mean() >= 0.99
    assert ((points - centers[customers.cluster - 1]) ** 2).sum() <= 0.4 * (
        points**2
    ).sum()
    assert customers.groupby("cluster").monetary.mean().is_monotonic_increasing
    stored = (
        warehouse.read("marts.customer_cluster_centers").orderBy("cluster").toPandas()
    )
    assert stored[
        ["recency_z", "frequency_z", "monetary_z"]
    ].to_numpy() == pytest.approx(centers)


@pytest.mark.parametrize("prices", [["10"], ["10", "90", "10"]])
def test_fewer_distinct_points_than_k_get_one_cluster_each(spark, tmp_path, prices):
    rows = [
        {
            **dict.fromkeys(("order_id", "customer_id", "customer_unique_id"), str(i)),
            "order_status": "delivered",
            "order_purchase_timestamp": "2024-05-01 12:00:00",
            "price": price,
            "freight_value": "0",
        }
        for i, price in enumerate(prices)
    ]
    source = write_tables(tmp_path, orders=rows, order_items=rows, customers=rows)
    customers = customer_rfm_clusters(spark, source).collect()
    expected = [(float(price), 1 if price == "10" else 2) for price in prices]
    assert [
        (customer.monetary, customer.cluster) for customer in sorted(customers)
    ] == expected


def test_price_model_beats_category_median_baseline(spark, large_folder, warehouse):
    products = price_recommendation_model(spark, large_folder, warehouse).toPandas()

    training = products[~products.held_out]
    held_out = products[products.held_out]
    medians = training.groupby("category").actual_price.median()
    baseline = held_out.category.map(medians).fillna(training.actual_price.median())
    model_error, baseline_error = (
        np.log(prices / held_out.actual_price).abs().mean()
        for prices in (held_out.recommended_price, baseline)
    )
    assert 0.15 <= products.held_out.mean() <= 0.25
    assert model_error <= 0.95 * baseline_error
    metrics = tuple(warehouse.read("audit.price_model_quality").first())
    assert metrics == pytest.approx((len(held_out), model_error, baseline_error))


def test_held_out_prices_do_not_leak_into_price_model(spark, small_folder):
    raw_tables = open_tables(spark, small_folder)
    before_df = price_recommendation_model(spark, raw_tables).drop("actual_price")
    is_held_out = col("product_id").isin(
        [p.product_id for p in before_df.collect() if p.held_out]
    )
    inflated_price = when(is_held_out, regexp_replace("price", "^([1-9])", "99$1"))
    items_df = raw_tables["order_items"].withColumn(
        "price", coalesce(inflated_price, "price")
    )

    after_df = price_recommendation_model(
        spark, {**raw_tables, "order_items": items_df}
    )

    assert_same_rows(after_df.drop("actual_price").toArrow(), before_df.toArrow())


def test_category_model_beats_majority_class_baseline(spark, medium_folder, warehouse):
    products = product_recategorization(spark, medium_folder, warehouse).toPandas()

    labeled = products.dropna(subset="known_category")
    training = labeled[~labeled.held_out]
    held_out = labeled[labeled.held_out]
    accuracy = (held_out.predicted_category == held_out.known_category).mean()
    baseline = (held_out.known_category == training.known_category.mode()[0]).mean()
    assert 0.15 <= labeled.held_out.mean() <= 0.25
    assert accuracy >= 2 * baseline
    assert held_out.confidence.mean() == pytest.approx(accuracy, abs=0.15)
    metrics = tuple(warehouse.read("audit.category_model_quality").first())
    assert metrics == pytest.approx((len(held_out), accuracy, baseline))
    assert (
        warehouse.read("marts.category_suggestions").count()
        == len(products) - len(labeled)
        > 0
    )


def test_risk_model_meets_held_out_auc_and_is_calibrated(
    spark, large_folder, warehouse
):
    orders = (
        low_score_risk_model(spark, large_folder, warehouse)
        .where("held_out")
        .toPandas()
    )

    n_pos = orders.is_low.sum()
    n_neg = (~orders.is_low).sum()
    auc = (orders.risk.rank()[orders.is_low].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.65
    assert orders.risk.mean() == pytest.approx(orders.is_low.mean(), abs=0.03)
    metrics = warehouse.read("audit.risk_model_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)


def test_forecast_beats_trailing_year_mean_baseline(spark, large_folder, warehouse):
    forecast = category_demand_forecast(spark, large_folder, warehouse).toPandas()

    errors = forecast[["forecast_items", "baseline_items"]].sub(
        forecast.actual_items, axis=0
    )
    forecast_error, baseline_error = errors.abs().sum()
    assert forecast_error < baseline_error
    metrics = warehouse.read("audit.demand_forecast_quality").first()
    assert metrics[1:] == pytest.approx((forecast_error, baseline_error))


def test_months_before_category_launch_do_not_affect_seasonality(spark):
    months = [date(2023 + i // 12, i % 12 + 1, 1) for i in range(21)]
    rows = [("old", month, 100_000) for month in months]
    rows += [("new", month, 1000) for month in months[-3:]]
    monthly_df = spark.createDataFrame(rows, "category string, month date, items long")

    forecast = (
        forecast_demand(monthly_df, date(2024, 10, 1), 12)
        .where("category = 'new'")
        .collect()
    )

    assert [row.expected_items for row in forecast] == pytest.approx(
        [1000] * 12, rel=0.02
    )


def test_future_sales_do_not_leak_into_forecast(spark, awkward_folder):
    raw_tables = open_tables(spark, awkward_folder)
    future_sql = prepend_definitions(
        "SELECT order_id FROM delivered WHERE month >= '2024-10-01'"
    )
    future_ids = run_sql(awkward_folder, future_sql)["order_id"].to_pylist()
    past_tables = {
        **raw_tables,
        "order_items": raw_tables["order_items"].where(
            ~col("order_id").isin(future_ids)
        ),
    }

    full_df, past_only_df = (
        category_demand_forecast(spark, tables) for tables in (raw_tables, past_tables)
    )

    assert past_only_df.where("actual_items > 0").isEmpty()
    assert_same_rows(
        *(df.drop("actual_items").toArrow() for df in (full_df, past_only_df))
    )


def test_price_plan_adjusts_for_seasonality_freight_and_reviews(spark, tmp_path):
    freight_and_score = {
        "plain": ("5", "5"),
        "bulky": ("50", "5"),
        "disliked": ("50", "1"),
    }
    rng = random.Random(0)
    sales = [
        {
            "order_id": f"{rng.getrandbits(64):x}",
            "order_status": "delivered",
            "order_purchase_timestamp": f"2024-{month:02d}-15 12:00:00",
            "product_id": product,
            "price": "100",
            "freight_value": freight,
            "review_score": score,
        }
        for product, (freight, score) in freight_and_score.items()
        for month in range(1, 13)
        for _ in range(30 if month == 11 else 10)
    ]
    source = write_tables(
        tmp_path, orders=sales, order_items=sales, order_reviews=sales
    )

    plan = dynamic_price_plan(spark, source).collect()

    planned_prices = {(row.product_id, row.month): row.planned_price for row in plan}
    june = date(2025, 6, 1)
    november = date(2025, 11, 1)
    assert {row.base_price for row in plan} == {100}
    assert planned_prices["plain", june] < 100 < planned_prices["plain", november]
    assert planned_prices["bulky", june] > planned_prices["plain", june]
    assert planned_prices["disliked", november] < 100


def get_category_forecast(spark, rows):
    monthly_df = spark.createDataFrame(rows, "category string, month date, items long")
    forecast_df = forecast_demand(monthly_df, date(2024, 10, 1), 1)
    return dict(forecast_df.select("category", "expected_items").collect())


def test_forecast_uses_full_history_but_downweights_placeholder_dates(spark):
    recent_months = [date(2023 + i // 12, i % 12 + 1, 1) for i in range(21)]
    trend_rows = [
        ("a", month, round(100 * 1.05**i)) for i, month in enumerate(recent_months)
    ]
    baseline = get_category_forecast(spark, trend_rows)["a"]

    old_rows = [("a", date(2021, 6, 1), 900), ("b", date(2020, 1, 1), 600)]
    full_history_forecast = get_category_forecast(spark, trend_rows + old_rows)
    assert full_history_forecast["a"] != pytest.approx(baseline)
    assert full_history_forecast["b"] > 0
    placeholders = [("a", date(1970, 1, 1), 500), ("a", date(1600, 1, 1), 5)]
    assert get_category_forecast(spark, trend_rows + placeholders)[
        "a"
    ] == pytest.approx(baseline)


def get_first_month_plan(spark, folder, monthly_sales):
    """Return each product's first-month plan, given (product, 2024 month, price, quantity) rows."""
    sales = [
        {
            "order_id": f"{product} {month} {i}",
            "order_status": "delivered",
            "order_purchase_timestamp": f"2024-{month:02d}-15 12:00:00",
            "product_id": product,
            "product_category_name": product.split()[0],
            "price": str(price),
            "freight_value": "0",
        }
        for product, month, price, quantity in monthly_sales
        for i in range(quantity)
    ]
    source = write_tables(folder, orders=sales, order_items=sales, products=sales)
    return {
        row.product_id: row
        for row in dynamic_price_plan(spark, source, months=1).collect()
    }


def test_price_plan_lowers_elastic_and_raises_inelastic_category_prices(
    spark, tmp_path
):
    monthly_sales = [
        (f"{category} {i}", month, price, round(20 * (price / 100) ** elasticity))
        for category, elasticity in {"elastic": -2.0, "inelastic": -0.3}.items()
        for i in range(6)
        for month in range(1, 13)
        for price in [(80, 125)[(month + i) % 2]]
    ]
    plan = get_first_month_plan(spark, tmp_path, monthly_sales)
    elastic = plan["elastic 0"]
    inelastic = plan["inelastic 0"]
    assert elastic.response_change == pytest.approx(-inelastic.response_change)
    assert elastic.planned_price < elastic.base_price
    assert inelastic.planned_price > inelastic.base_price


def test_base_price_uses_all_months_weighted_by_recency(spark, tmp_path):
    prices = {
        "cheap": [10] * 7 + [30, 31, 32, 33, 34],
        "dear": [90] * 7 + [30, 31, 32, 33, 34],
    }
    monthly_sales = [
        (name, month, price, 1)
        for name in prices
        for month, price in enumerate(prices[name], 1)
    ]
    plan = get_first_month_plan(spark, tmp_path, monthly_sales)
    assert (plan["cheap"].base_price, plan["dear"].base_price) == (31, 34)


def test_all_products_get_predictions_with_small_training_set(spark, small_folder):
    products = product_recategorization(spark, small_folder, training_rows=3).collect()
    predicted_categories = {product.predicted_category for product in products}
    assert None not in predicted_categories
    assert (
        len(predicted_categories)
        <= 3
        < len({product.known_category for product in products})
    )


def test_kmeans_non_convergence_is_logged(spark, small_folder, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    customer_rfm_clusters(spark, small_folder)
    assert "have not settled" in caplog.text
