"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwise.llm.corpus import read_table, materialize_with_cleanup
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.line_dedup import drop_duplicate_lines
from tillwise.llm.packing import plan_document_packing
from tillwise.llm.quality import drop_low_quality, train_quality_model
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.tokenizer import Tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the quality model."""
    training_dfs = [read_table(spark, sf_dir, name) for name in ("documents", "labels")]
    return drop_low_quality(docs, train_quality_model(*training_dfs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first, and drop documents left empty."""
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens to 1,024-token sequences, returning one row per document piece."""
    return plan_document_packing(docs, Tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus.

    Each stage's output is materialized as Parquet and deleted once the next stage completes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
