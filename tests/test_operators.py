"""Tests for the quantile, ranking, sampling, clustering and row selection operators."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from tillwise.operators.kmeans import fit_kmeans
from tillwise.operators.lineage import materialize, materialize_result, temporary_table
from tillwise.operators.quantiles import compute_quantiles
from tillwise.operators.ranking import (
    with_range_blocks,
    rank_within_groups,
    with_running_totals,
)
from tillwise.operators.rows import deduplicate_by_key, top_by_measure
from tillwise.operators.sampling import deterministic_sample


def test_weighted_quantiles_match_numpy_on_expanded_values(spark):
    rng = random.Random(0)
    rows = [
        (group, Decimal(rng.randint(-bound, bound)) / 100, rng.randint(1, 9))
        for group, size, bound in [
            ("wide", 300, 10**8),
            ("tied", 300, 3),
            (None, 20, 500),
        ]
        for _ in range(size)
    ]
    rows += [("alone", Decimal(5), 1), ("wide", None, 1000), ("no values", None, 2)]
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p95": 0.95, "greatest": 1}
    weighted_df = spark.createDataFrame(rows, "g string, v decimal(25,10), copies long")

    actual = {
        group: rest
        for group, *rest in compute_quantiles(
            weighted_df, ["g"], "v", probabilities
        ).collect()
    }

    assert set(actual) == {"wide", "tied", None, "alone"}
    for group, values in actual.items():
        expanded = [
            float(v)
            for g, v, n in rows
            if g == group and v is not None
            for _ in range(n)
        ]
        expected = np.quantile(expanded, list(probabilities.values()))
        assert list(map(float, values)) == pytest.approx(expected, rel=1e-12)


def test_running_totals_continue_across_blocks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("id", "id % 7 AS amount")
    order_by = [desc("amount"), asc("id")]
    blocks_df = with_range_blocks(df, order_by)
    assert blocks_df.select("block").distinct().count() > 1

    actual = (
        with_running_totals(blocks_df, [], order_by, ["amount"])
        .orderBy(order_by)
        .collect()
    )

    assert [row.amount_running for row in actual] == list(
        accumulate(row.amount for row in actual)
    )
    assert {row.amount_total for row in actual} == {actual[-1].amount_running}


@pytest.mark.parametrize("hot", [{}, {"a": 2, None: 2}])
def test_ranks_are_unaffected_by_hot_key_splitting(spark, hot):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "b", None]), rng.randint(-20, 2000) // 7) for _ in range(300)
    ]

    actual = rank_within_groups(
        spark.createDataFrame(rows, "g string, v int"), "g", "v", hot
    ).collect()

    assert Counter((row.g, row.v) for row in actual) == Counter(rows)
    for row in actual:
        group_values = [value for group, value in rows if group == row.g]
        expected = (
            1 + sum(value < row.v for value in group_values),
            len(group_values),
            min(group_values),
        )
        assert (row.rank, row.group_size, row.group_min) == expected


def test_deduplicate_by_key_keeps_greatest_row_with_nulls_lowest(spark):
    rows = [("k", "z", None), ("k", "a", "1"), ("k", None, "1"), (None, "z", "9")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    assert deduplicate_by_key(df, "id").collect() == [("k", "z", None, 3)]
    assert deduplicate_by_key(df, "id", first=["b"]).collect() == [("k", "a", "1", 3)]


def test_top_by_measure_skips_nulls_and_breaks_ties_by_smallest_name(spark):
    df = spark.createDataFrame(
        [("c", 5), ("b", 5), ("a", None), (None, 9)], "name string, n int"
    )
    assert df.agg(top_by_measure("name", "n")["name"]).first()[0] == "b"


def count_sampled_kinds(weighted_df, size, seed=42):
    return Counter(
        row.kind for row in deterministic_sample(weighted_df, size, seed).collect()
    )


def test_sample_returns_all_rows_when_size_exceeds_input(spark):
    weighted_df = spark.createDataFrame(
        [("a", 3), (None, 2), ("a", 1)], "kind string, copies long"
    )
    assert count_sampled_kinds(weighted_df, 10) == {"a": 4, None: 2}


def test_sample_weights_rows_by_copies(spark):
    unit_weight_df = spark.range(30_000).selectExpr(
        "'single' AS kind", "id", "1L AS copies"
    )
    weighted_df = spark.createDataFrame(
        [("heavy", 0, 60_000), ("light", 0, 10_000)], unit_weight_df.schema
    )
    shares = {
        kind: count / 5000
        for kind, count in count_sampled_kinds(
            unit_weight_df.union(weighted_df), 5000
        ).items()
    }
    assert shares == pytest.approx(
        {"single": 0.3, "heavy": 0.6, "light": 0.1}, abs=0.025
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    weighted_df = spark.range(2000).selectExpr("id AS kind", "id % 3 + 1 AS copies")
    sample = count_sampled_kinds(weighted_df, 100)
    assert sample.total() == 100
    assert all(count <= kind % 3 + 1 for kind, count in sample.items())
    assert (
        count_sampled_kinds(weighted_df.orderBy(desc("kind")).repartition(5), 100)
        == sample
    )
    assert count_sampled_kinds(weighted_df, 100, seed=1) != sample


def test_kmeans_finds_dense_clusters_despite_outliers(spark):
    rng = np.random.default_rng(0)
    centers = np.array([(-1, -1), (-1, 1), (1, -1), (1, 1)])
    inliers = centers.repeat(5000, axis=0) + rng.normal(scale=0.1, size=(20_000, 2))
    rows = np.vstack([inliers, rng.uniform(-6, 6, size=(400, 2))])
    points_df = spark.createDataFrame(rows, ["x", "y"])

    labels = (
        points_df.select(fit_kmeans(points_df, ["x", "y"], 4)).toArrow()[0].to_numpy()
    )

    labels_by_center = labels[:20_000].reshape(4, 5000)
    assert sorted(map(set, labels_by_center), key=min) == [{1}, {2}, {3}, {4}]


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with temporary_table(spark.range(3)) as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert temp_df.count() == 3
    assert not file.parent.exists()


def test_materialized_result_is_readable_after_intermediates_are_deleted(spark):
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(5)))
        return intermediates[0].agg(F.sum("id"))

    assert materialize_result(build).collect() == [(10,)]
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediates[0].inputFiles()
    )
