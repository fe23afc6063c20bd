"""Reports that run each operator over a whole corpus with its default settings.

A corpus is a directory with ``documents.parquet`` and, where needed, ``labels.parquet`` and
``benchmark.parquet``. Long lists and IDs are also reported as digests, so runs are easy to compare.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillwise.llm import secret_scan
from tillwise.llm.corpus import Folder, read_table
from tillwise.llm.decontamination import detect_contamination
from tillwise.llm.line_dedup import remove_lines, find_duplicate_lines
from tillwise.llm.packing import plan_document_packing
from tillwise.llm.pseudonyms import pseudonymise
from tillwise.llm.quality import score_quality, train_quality_model
from tillwise.llm.resampling import fit_log_ratios, importance_sample
from tillwise.llm.secret_examples import generate_synthetic_examples
from tillwise.llm.secret_patterns import PATTERNS
from tillwise.llm.shards import ShardFolder, read_sequences, write_shards
from tillwise.llm.simhash import near_duplicate_groups
from tillwise.llm.tokenizer import Tokenizer
from tillwise.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from tillwise.session import new_scratch_path
from tillwise.sources.paths import StoragePath

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tillwise.pseudonyms.secret"
DEMO_KEY = "a public key for trials"

# Documents are split into this many folds, and one fold is held out of training.
FOLDS = 5

# DuckDB reference implementation of ``contamination_report``. Not designed to scale.
CONTAMINATION_SQL = (files(__package__) / "contamination_report.sql").read_text(
    encoding="utf-8"
)


def _read_texts(spark: SparkSession, corpus: Folder) -> DataFrame:
    return read_table(spark, corpus, "documents").select("doc_id", "text")


def contamination_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Report how many words in each document are covered by 13-grams from benchmark items."""
    contamination = detect_contamination(
        _read_texts(spark, corpus), read_table(spark, corpus, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return near_duplicate_groups(_read_texts(spark, corpus)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def line_dedup_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Report each document with duplicate lines removed, and where those lines first occur."""
    documents = _read_texts(spark, corpus)
    near_duplicates = F.filter("removed", lambda line: ~line["exact"])
    return remove_lines(documents, find_duplicate_lines(documents)).withColumns(
        {
            "n_removed": size("removed").cast("long"),
            "n_near": size(near_duplicates).cast("long"),
        }
    )


def training_order_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Write shuffled token shards to a scratch directory, then read back and list each sequence."""
    shard_dir = StoragePath(spark, new_scratch_path(spark, "shards"))
    placements = write_shards(
        _read_texts(spark, corpus), shard_dir.absolute(), Tokenizer()
    )
    shard_dir.remove_on_exit()
    layout = ShardFolder(shard_dir.absolute()).layout()
    slot_contents = placements.groupBy("slot").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id")))["doc_id"].alias("doc_ids"),
    )
    sequences = read_sequences(spark, shard_dir.absolute()).selectExpr(
        "slot",
        "sequence_id",
        f"slot div {layout.sequences_per_shard} AS shard",
        f"slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
        "crc32(ids) AS ids_crc32",
    )
    return sequences.join(slot_contents, "slot")


def packing_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Report where each document chunk is placed when packed into 1,024-token sequences."""
    return plan_document_packing(_read_texts(spark, corpus), Tokenizer())


def quality_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Report each document's word and repetition counts, quality probability and filter result."""
    documents = _read_texts(spark, corpus)
    model = train_quality_model(documents, read_table(spark, corpus, "labels"))
    return score_quality(documents, model).drop("text")


def toxicity_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Report each document's toxicity score and flagged sentences, holding out 20% of labels."""
    documents = _read_texts(spark, corpus)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    model = train_toxicity_model(
        documents, read_table(spark, corpus, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def secret_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Report the spans of credentials found in each document, with counts by kind."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return size(filter_findings(kind)).cast("long").alias(f"n_{kind}")

    def format_findings(findings: Column | str) -> Column:
        entries = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(entries, ",")

    documents = _read_texts(spark, corpus)
    tagger = secret_scan.train_secret_tagger(
        generate_synthetic_examples(documents, secret_scan.DEFAULT_SAMPLE_BOUND.rows)
    )
    return secret_scan.find_secrets(documents, tagger).select(
        "doc_id",
        *map(count_findings, PATTERNS),
        sha2(format_findings(filter_findings(*PATTERNS)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
        count_findings(secret_scan.TAGGED_KIND),
    )


def pseudonym_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Report each document with its PII replaced by pseudonyms.

    The key is read from the ``spark.tillwise.pseudonyms.secret`` config. If unset, a public demo
    key is used, which provides no protection and is only suitable for testing.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    pseudonymised = pseudonymise(_read_texts(spark, corpus), key)
    return pseudonymised.withColumn("n_replaced", size("pseudonyms").cast("long"))


def resampling_report(spark: SparkSession, corpus: Folder) -> DataFrame:
    """Sample documents similar to those labelled high quality, at the positive label rate."""
    documents = _read_texts(spark, corpus)
    labels = read_table(spark, corpus, "labels")
    is_positive = col("quality") > 0
    (positive_rate,) = labels.agg(
        coalesce(avg(is_positive.cast("int")), lit(1.0))
    ).first()
    log_ratios = fit_log_ratios(documents, labels.filter(is_positive))
    return importance_sample(documents, log_ratios, positive_rate).drop("doc_key")
