"""Benchmark decontamination: detect and remove documents that contain benchmark passages.

Edge cases: null text in a document or benchmark item has no words. Every row gets a result, and
rows with the same id and text get the same one. Duplicate items count once. An item with a null id
contributes matched words but is not listed in ``items``. Other columns are ignored, and
``drop_contaminated`` passes them through unchanged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from tillwise.llm.corpus import join_on_doc_key, store, stored_for_now
from tillwise.llm.phrase_index import build_index, find_phrases, get_indexed_documents
from tillwise.operators.joins import lookup_join

WINDOW_WORDS = 13

# A document is contaminated if at least this percentage of its words are matched.
CONTAMINATION_THRESHOLD_PERCENT = 5


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Return the number of words covered by any match and the matched item ids, per document."""
    spans = matches.select("doc_key", "item_id", "start", "end").distinct()
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    return (
        spans.withColumn("fresh", newly_covered)
        .groupBy("doc_key")
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )


def detect_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Detect contaminated documents in a materialized index, which is reusable across benchmarks.

    A word is a hit if it is part of a match of ``window`` consecutive words of a benchmark item.
    Returns ``doc_key``, ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids of the matched
    items) and ``contaminated`` for every document.
    """
    hits = store(_compute_coverage(find_phrases(index, benchmark, window, slop)))
    n_hit = coalesce("n_hit", lit(0))
    return lookup_join(
        get_indexed_documents(index), hits, "doc_key", "left"
    ).withColumns(
        {
            "n_hit": n_hit,
            "items": coalesce("items", array()),
            "contaminated": (n_hit > 0) & (100 * n_hit >= percent * col("n_words")),
        }
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run ``detect_contamination_in_index`` on a temporary index of the documents."""
    with stored_for_now(build_index(documents)) as index:
        return store(detect_contamination_in_index(index, benchmark, **options))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the documents that are not contaminated."""
    contaminated = detect_contamination(documents, benchmark, **options).filter(
        "contaminated"
    )
    return join_on_doc_key(
        documents, store(contaminated.select("doc_key").distinct()), "anti"
    )
