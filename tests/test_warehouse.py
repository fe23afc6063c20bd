"""Tests for warehouse tables, catalog registration and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tillwise.session import LOCAL_SCRATCH_ENV_VAR, get_scratch_root
from tillwise.sources import catalog
from tillwise.sources.warehouse import Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_does_not_affect_existing_readers(spark, warehouse):
    original_df = warehouse.replace("marts.numbers", spark.range(2))
    warehouse.replace("marts.numbers", original_df.selectExpr("id + 10 AS id"))
    assert ids(original_df) == [0, 1]
    assert ids(Warehouse(spark, warehouse.root).read("marts.numbers")) == [10, 11]


def test_failed_write_leaves_table_readable_and_writable(spark, warehouse):
    warehouse.replace("marts.numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "marts.numbers", spark.range(99).filter("assert_true(id < 98) IS NULL")
        )
    assert ids(warehouse.read("marts.numbers")) == [0, 1]
    assert ids(warehouse.replace("marts.numbers", spark.range(1))) == [0]


def test_append_is_idempotent_per_label(spark, warehouse):
    for label, start in [("a", 0), ("b", 1), ("a", 2)]:
        warehouse.append("raw.numbers", spark.range(start, start + 1), label)
    assert ids(warehouse.read("raw.numbers")) == [0, 1]

    warehouse.replace("raw.numbers", spark.range(5, 6))
    assert ids(warehouse.read("raw.numbers")) == [5]
    assert "a" not in warehouse.labels("raw.numbers")


@pytest.mark.parametrize("table", ["numbers", "gold.numbers", "raw.../elsewhere"])
def test_replace_rejects_invalid_table_names(spark, warehouse, table):
    with pytest.raises(ValueError, match="<layer>.<table>"):
        warehouse.replace(table, spark.range(1))


def test_append_rejects_path_traversal_in_label(spark, warehouse):
    with pytest.raises(ValueError, match="label"):
        warehouse.append("raw.numbers", spark.range(1), "../elsewhere")


def test_unrelated_files_are_ignored(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("raw.numbers", spark.range(1))
    (tmp_path / "raw" / "numbers" / "notes.txt").touch()
    (tmp_path / "raw" / "notes.txt").touch()
    warehouse.append("raw.numbers", spark.range(1, 2), "more")
    assert ids(warehouse.layer("raw")["numbers"]) == [0, 1]


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="marts.numbers"):
        warehouse.read("marts.numbers")


def test_sql_reads_last_published_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, "published")
    warehouse.replace("raw.numbers", spark.range(1))
    catalog.publish_tables(warehouse)
    warehouse.append("raw.numbers", spark.range(1, 3), "more")
    assert ids(spark.table("published_raw.numbers")) == [0]

    catalog.publish_tables(warehouse)

    spark.catalog.setCurrentDatabase("default")
    assert ids(catalog.run_query(warehouse, "SELECT id AS ID FROM numbers")) == [
        0,
        1,
        2,
    ]
    assert spark.catalog.currentDatabase() == "default"
    assert catalog.list_tables(warehouse) == {
        "published_raw": ["numbers"],
        "published_staging": [],
        "published_marts": [],
        "published_audit": [],
    }


def test_relative_root_is_resolved_to_absolute_uri(spark):
    assert Warehouse(spark, "here/").root.startswith("file:/")


def test_publishing_never_drops_a_managed_table(spark, tmp_path):
    spark.sql("CREATE NAMESPACE taken_raw")
    spark.range(1).write.saveAsTable("taken_raw.numbers")
    warehouse = Warehouse(spark, tmp_path, "taken")
    warehouse.replace("raw.numbers", spark.range(2))
    with pytest.raises(ValueError, match="does not belong"):
        catalog.publish_tables(warehouse)
    assert ids(spark.table("taken_raw.numbers")) == [0]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_env_var_overrides_default_scratch_root_in_local_mode(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/tables"}, sparkContext=context
    )
    monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR, raising=False)
    assert get_scratch_root(session) == "/tables/tillwise-scratch"
    monkeypatch.setenv(LOCAL_SCRATCH_ENV_VAR, "/named")
    assert get_scratch_root(session) == "/named"
