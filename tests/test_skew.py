"""Tests that hot keys are detected and distributed across tasks without changing results."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import length, spark_partition_id

from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, get_query_plan, run_sql, write_tables
from tillwise.jobs import discover_jobs
from tillwise.operators import skew
from tillwise.operators.joins import lookup_join, salted_join
from tillwise.operators.lineage import materialize
from tillwise.operators.skew import skew_aware_distinct, find_hot_keys, is_small
from tillwise.plain_sql import load_job_sql
from tillwise.plans.exploration.satisfaction import price_score_rows

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Simulate large tables by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(skew, "SMALL_BYTES", 0)
    settings(LARGE_TABLE_SETTINGS)


@pytest.fixture
def lopsided(spark, monkeypatch):
    """Return skewed data: a third of the rows share one key and another third have a null key."""
    monkeypatch.setattr(skew, "SMALL_ROWS", 30_000)
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    return spark.range(0, 60_000, numPartitions=32).selectExpr(
        key_expr, "id % 2 AS value"
    )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def test_find_hot_keys_returns_keys_above_average_partition_size(lopsided):
    assert find_hot_keys(lopsided, "key") == pytest.approx(
        {"hot": 8 / 3, None: 8 / 3}, rel=0.2
    )
    assert find_hot_keys(lopsided.filter("key != 'hot'"), "key") == {}
    assert find_hot_keys(lopsided.limit(0), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(lopsided, as_if_large, how):
    lookup_df = lopsided.select("key", length("key").alias("width")).distinct()
    unsalted_df = lopsided.join(lookup_df, "key", how)
    salted_df = salted_join(
        lopsided, lookup_df, "key", find_hot_keys(lopsided, "key"), how
    )

    assert_same_rows(salted_df.toArrow(), unsalted_df.toArrow())
    assert (
        largest_task_share(salted_df) < 0.25 < 1 / 3 < largest_task_share(unsalted_df)
    )


@pytest.mark.parametrize("hot", [{}, {"hot": 2}])
def test_skew_aware_distinct_matches_distinct(lopsided, hot):
    assert_same_rows(
        skew_aware_distinct(lopsided, "key", hot).toArrow(),
        lopsided.distinct().toArrow(),
    )


def test_skew_aware_distinct_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id"
    )
    assert largest_task_share(skew_aware_distinct(df, "key")) < 0.15


def test_lookup_is_broadcast_only_if_its_files_are_small(
    lopsided, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = materialize(lopsided.groupBy("key").count())
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(lopsided, lookup_df, "key")
    )

    monkeypatch.setattr(skew, "SMALL_BYTES", 1000)
    plan = get_query_plan(lookup_join(lopsided, lookup_df, "key"))
    assert "Broadcast" not in plan
    assert "salt" in plan


def test_table_of_unknown_size_is_not_small(spark, tmp_path):
    path = str(tmp_path / "with space and 100%")
    spark.range(10).write.parquet(path)
    assert is_small(spark.read.parquet(path))
    assert not is_small(spark.createDataFrame([(1,)], "id long"))


def test_hot_key_is_split_even_when_compressed_input_is_small(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_expr = "if(id % 100 = 0, string(id), 'hot') AS key"
    df = materialize(spark.range(3_000_000).selectExpr(key_expr, "id div 50 AS value"))

    assert skew.estimate_input_bytes(df) < skew.SMALL_BYTES
    assert set(find_hot_keys(df, "key")) == {"hot"}
    assert largest_task_share(skew_aware_distinct(df, "key")) < 0.15


def test_find_hot_keys_does_not_truncate_results(spark, settings, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    settings({"spark.sql.shuffle.partitions": "2000"})
    df = spark.range(300_000).selectExpr("id % 1500 AS key")
    assert len(find_hot_keys(df, "key")) == 1500


@pytest.fixture(scope="module")
def lopsided_folder(tmp_path_factory):
    """Write edge-case tables where a third of foreign keys share a value and a fifth are null."""
    rng = random.Random(0)
    tables = generate_edge_case_tables(seed=2, scale=2)
    foreign_keys = {
        "order_items": ["order_id", "product_id", "seller_id"],
        "order_payments": ["order_id"],
        "order_reviews": ["order_id"],
        "orders": ["customer_id"],
    }
    for table, columns in foreign_keys.items():
        for row in tables[table]:
            for name in columns:
                row[name] = rng.choices([f"{name[0]}1", None, row[name]], [5, 3, 7])[0]
    tables["orders"] += [{"order_id": "o1", "order_status": "delivered"}] * 200
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables)


def test_output_is_balanced_when_order_is_hot_only_in_reviews(spark, tmp_path):
    def make_rows(*order_ids):
        return [
            {"order_id": order_id, "product_id": "p", "review_score": "5"}
            for order_id in order_ids
        ]

    source = write_tables(
        tmp_path,
        order_items=make_rows("hot", *map(str, range(100))),
        order_reviews=make_rows(*["hot"] * 80_500, *map(str, range(100))),
        products=[{"product_id": "p", "product_category_name": "kites"}] * 2,
    )
    pairs_df = price_score_rows(spark, source)
    assert pairs_df.count() == 2 * 80_600
    assert largest_task_share(pairs_df) < 0.15


@pytest.fixture(scope="module")
def results_as_if_large(spark, request, lopsided_folder):
    """Run the selected jobs concurrently in a separate session that simulates large tables."""
    tests = (
        test
        for test in request.session.items
        if "results_as_if_large" in test.fixturenames
    )
    session = spark.newSession()
    for name, value in LARGE_TABLE_SETTINGS.items():
        session.conf.set(name, value)

    def run_job(name):
        return discover_jobs()[name](session, lopsided_folder).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(skew, "SMALL_BYTES", 0)
        patch.setattr(skew, "SAMPLE_SHARE", 1.0)
        job_names = (test.callspec.params["name"] for test in tests)
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", discover_jobs())
def test_salting_does_not_change_job_results(
    spark, results_as_if_large, lopsided_folder, name
):
    job = discover_jobs()[name]
    if query := load_job_sql(job):
        expected = run_sql(lopsided_folder, query)
    else:
        expected = job(spark, lopsided_folder).toArrow()
    assert_same_rows(results_as_if_large[name].result(), expected)
