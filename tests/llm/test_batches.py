"""Tests that Python workers can import the package with or without artifact isolation."""

from tillwise.llm.simhash import compute_fingerprints


def test_workers_import_package_with_artifact_isolation(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.artifact.isolation.enabled", "true")

    def collect_fingerprints(session):
        documents_df = session.range(0, 3, 1, 1).selectExpr(
            "id AS doc_id", "string(id) AS text"
        )
        return compute_fingerprints(documents_df).collect()

    assert collect_fingerprints(spark) == collect_fingerprints(isolated_session)
