"""Test column expressions against reference results from plain Python and NumPy."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from tillwise.functions import exact, labels, parsing, statistics
from tillwise.functions.geo import haversine_km


def apply(spark, expression, data_type, values):
    """Evaluate an expression on a column ``x`` holding ``values`` and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_number_parses_only_plain_decimals_of_any_length(spark):
    valid = [
        "129.90",
        "129.9",
        "130",
        "-0.5",
        "007",
        "9" * 16,
        "9" * 60,
        "-0.00000000001",
    ]
    invalid = ["", " 1", "1\n", "1e3", "NaN", "+1", ".5", "5.", "12,90", "١٢", None]
    expected = [*map(float, valid), *[None] * len(invalid)]
    assert apply(spark, parsing.number("x"), "string", valid + invalid) == expected


def test_exact_sum_preserves_precision_and_extreme_values(spark):
    amounts = [
        Decimal(cents) / 100 for cents in random.Random(0).sample(range(10**9), 5000)
    ]
    assert apply(spark, exact.exact_sum("x"), "double", map(float, amounts)) == [
        float(sum(amounts))
    ]
    for values, total in [
        ([0.1, 0.2], 0.3),
        ([1e30, 1.0], 1e30),
        ([1e-11], 1e-11),
        ([None], None),
    ]:
        assert apply(spark, exact.exact_sum("x"), "double", values) == [total]


def test_integer_parses_only_one_to_nine_digits(spark):
    texts = ["1", "007", "999999999", "1234567890", "-1", "1.0", ""]
    assert apply(spark, parsing.integer("x"), "string", texts) == [
        1,
        7,
        999999999,
        *[None] * 4,
    ]


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark):
    dst_gap_time = "2024-03-10 02:30:00"
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-1-1 1:00:00",
    ]
    timestamps = apply(
        spark, parsing.timestamp("x"), "string", [dst_gap_time, *invalid]
    )
    assert timestamps == [datetime(2024, 3, 10, 2, 30), *[None] * len(invalid)]


def test_rounded_ratio_rounds_ties_away_from_zero(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 8)) for _ in range(500)
    ]
    pairs += [(Decimal("4999999999.99"), 10**12), (Decimal(10**20), 3)]
    df = spark.createDataFrame(pairs, "total decimal(35,10), n long")
    for total, n, mean in df.withColumn(
        "mean", exact.rounded_ratio("total", "n")
    ).collect():
        assert mean == float((total / n).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("divide", [exact.ratio, exact.percent, exact.rounded_percent])
def test_division_by_zero_is_null(spark, divide):
    assert apply(spark, divide(lit(1), "x"), "long", [0]) == [None]


def test_weighted_statistics_match_numpy_on_repeated_rows(spark):
    rng = np.random.default_rng(0)
    x = 1e6 + rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    weights = rng.integers(1, 50, size=200)
    rows = zip(x.tolist(), y.tolist(), weights.tolist(), strict=True)
    stats_df = spark.createDataFrame(list(rows), "x double, y double, w long").select(
        statistics.weighted_mean("x", "w"),
        statistics.weighted_stddev("x", "w"),
        statistics.weighted_correlation("x", "y", "w"),
        statistics.weighted_slope("y", "x", "w"),
    )
    x, y = x.repeat(weights), y.repeat(weights)
    expected = (
        x.mean(),
        x.std(ddof=1),
        np.corrcoef(x, y)[0, 1],
        np.polyfit(x - 1e6, y, 1)[0],
    )
    assert tuple(stats_df.first()) == pytest.approx(expected, rel=1e-7)


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.createDataFrame(
        [(0.1, 1.0, 3), (0.1, 2.0, 7)], "x double, y double, w long"
    )
    stats_df = df.select(
        statistics.weighted_stddev("x", "w"),
        statistics.weighted_correlation("x", "y", "w"),
        statistics.correlation("x", "y"),
    )
    assert tuple(stats_df.first()) == (0.0, None, None)


def test_title_case_capitalizes_after_any_non_letter(spark):
    cities = [
        "vila d'ouro",
        "PORTO-NOVO",
        "são joão d'água",
        "são",
        "3lagos  do sul",
        "",
    ]
    assert apply(spark, labels.title_case("x"), "string", cities) == list(
        map(str.title, cities)
    )


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        (labels.price_label, {1234.5: "R$ 1,234.50", -0.25: "R$ -0.25"}),
        (
            labels.whole_money_label,
            {1234566.5: "R$ 1.234.566", 3.5: "R$ 4", -0.2: "R$ -0"},
        ),
        (
            labels.millions_label,
            {12_450_000.0: "R$ 12.4M", 2e9: "R$ 2000.0M", -5.0: "R$ -0.0M"},
        ),
        (labels.count_label, {1234567.0: "1,234,567"}),
        (labels.percent_label, {12.54: "12.5%"}),
    ],
)
def test_number_labels(spark, label, expected):
    actual = apply(spark, label(col("x")), "double", [*expected, None])
    assert actual == [*expected.values(), None]


def test_great_circle_distance(spark):
    origin = struct(lit(0.0).alias("lat"), lit(0.0).alias("lng"))
    distance = haversine_km(origin, col("x"))
    coordinates = [(0.0, 0.0), (90.0, 0.0), (45.0, 90.0), (0.0, -1.0), None]
    quarter_circle = 6371 * np.pi / 2
    actual = apply(spark, distance, "struct<lat double, lng double>", coordinates)
    assert actual == pytest.approx(
        [0, quarter_circle, quarter_circle, quarter_circle / 90, None]
    )
