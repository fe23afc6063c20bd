"""Test that approximate aggregates and samples are within tolerance of the exact results."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from tests.support import run_sql
from tillwise.plain_sql import load_job_sql, prepend_definitions
from tillwise.plans.exploration.satisfaction import (
    price_score_rows,
    price_score_sample,
    price_score_sample_trend,
)
from tillwise.plans.pricing.outliers import approx_category_fences
from tillwise.plans.profiling.estimates import (
    SKEW_PRONE_COLUMNS,
    approx_distinct_profile,
    approx_frequent_keys,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_cardinalities_are_within_five_percent(spark, folder):
    exact_sql = prepend_definitions(
        """SELECT table_name, column_name, count(value) AS filled, count(DISTINCT value) AS n
        FROM raw_columns LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL"""
    )
    stats = {
        (c["table_name"], c["column_name"]): c
        for c in run_sql(folder, exact_sql).to_pylist()
    }

    estimates = approx_distinct_profile(spark, folder).collect()

    assert len(estimates) == len(stats) == 52
    for table, column, non_null_count, estimate in estimates:
        assert non_null_count == stats[table, column]["filled"]
        assert estimate == pytest.approx(stats[table, column]["n"], rel=0.05)


def test_frequent_keys_match_exact_one_percent_threshold(spark, folder):
    expected = set()
    for column, table in SKEW_PRONE_COLUMNS.items():
        counts = Counter(
            run_sql(folder, f"FROM raw_{table}")[column].drop_null().to_pylist()
        )
        non_null_count = counts.total()
        expected |= {
            (column, key, non_null_count, n)
            for key, n in counts.items()
            if 100 * n >= non_null_count
        }
    assert set(approx_frequent_keys(spark, folder).collect()) == expected


def test_approx_quartiles_have_bounded_rank_error_and_exact_outlier_counts(
    spark, folder
):
    exact_sql = prepend_definitions(
        """SELECT coalesce(known_category, 'uncategorized') AS name, list(price::DOUBLE) AS prices
        FROM items LEFT JOIN categories USING (product_id) WHERE price IS NOT NULL GROUP BY ALL"""
    )
    category_prices = {
        c["name"]: np.array(c["prices"]) for c in run_sql(folder, exact_sql).to_pylist()
    }

    fences = approx_category_fences(spark, folder).collect()

    assert sorted(row.category for row in fences) == sorted(category_prices)
    for row in fences:
        prices = category_prices[row.category]
        assert row["items"] == len(prices)
        for quantile, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (prices < estimate).sum() <= (quantile + 0.001) * len(prices) + 1
            assert (prices <= estimate).sum() >= (quantile - 0.001) * len(prices) - 1
        q1 = Decimal(str(row.q1))
        q3 = Decimal(str(row.q3))
        assert row.upper_fence == float(q3 + Decimal("1.5") * (q3 - q1))
        assert row.outliers_below == (prices < row.lower_fence).sum()
        assert row.outliers_above == (prices > row.upper_fence).sum()


def test_sample_is_representative_of_population(spark, folder):
    population = run_sql(folder, load_job_sql(price_score_rows)).to_pylist()

    sample = price_score_sample(spark, folder).collect()

    assert len(sample) == min(5000, len(population))
    assert Counter(row[:-1] for row in sample) <= Counter(
        tuple(r.values()) for r in population
    )
    for column in ("review_score", "product_category_name"):
        sample_counts = Counter(row[column] for row in sample)
        for value, count in Counter(row[column] for row in population).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(population), abs=0.035
            )
    prices = [row.price for row in sample if row.price is not None]
    for p95 in {row.price_p95 for row in sample}:
        assert p95 == pytest.approx(np.quantile(prices, 0.95))


def test_sample_trend_matches_least_squares_fit(spark, awkward_folder):
    sample = (
        price_score_sample(spark, awkward_folder, size=60)
        .dropna(subset="price")
        .toPandas()
    )
    coeffs = np.polyfit(sample.price, sample.review_score, 1)
    prices = np.linspace(sample.price.min(), sample.price.max(), 100)

    points = sorted(price_score_sample_trend(spark, awkward_folder, size=60).collect())

    assert [point.price for point in points] == pytest.approx(prices)
    assert [point.fitted_score for point in points] == pytest.approx(
        np.polyval(coeffs, prices)
    )
