"""Tests for phrase and proximity search against a full scan, and the report against reference SQL."""

import random
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_same_rows
from tillwise.llm.corpus import store
from tillwise.llm.decontamination import detect_contamination, drop_contaminated
from tillwise.llm.phrase_index import build_index, find_phrases
from tillwise.llm.reports import CONTAMINATION_SQL, contamination_report

ITEMS_SCHEMA = "item_id long, text string"


def test_contamination_report_matches_reference_sql(spark, medium_folder):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(medium_folder / f"{name}.parquet")).create_view(
                name
            )
        expected = connection.sql(CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(contamination_report(spark, medium_folder).toArrow(), expected)


def find_minimal_spans(words, phrase, slop):
    def contains_phrase(start, end):
        remaining_words = iter(words[start:end])
        return all(word in remaining_words for word in phrase)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, min(start + len(phrase) + slop, len(words)) + 1)
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    ]


@pytest.mark.parametrize(("window", "slop"), [(None, 0), (3, 0), (None, 2), (4, 1)])
def test_phrase_search_matches_full_scan_across_segments_and_blocks(
    spark, window, slop
):
    rng = random.Random(slop)

    def generate_word_lists(count, max_length):
        lengths = (rng.randint(0, max_length) for _ in range(count))
        return [rng.choices("abcdé", [9, 4, 2, 1, 1], k=length) for length in lengths]

    documents = generate_word_lists(40, 30)
    items = generate_word_lists(25, 7)
    expected = Counter(
        (doc_id, str(item_id), item_start, *span)
        for item_id, item in enumerate(items)
        if item
        for width in [min(len(item), window or len(item))]
        for item_start in range(len(item) - width + 1)
        for doc_id, words in enumerate(documents)
        for span in find_minimal_spans(
            words, item[item_start : item_start + width], slop
        )
    )
    index_df = store(
        build_index(table(spark, list(enumerate(map(" ".join, documents)))), 200)
    )
    queries_df = table(spark, list(enumerate(map(", ".join, items))), ITEMS_SCHEMA)
    matches_df = find_phrases(index_df, queries_df, window, slop, block_bytes=150)
    assert (
        collect_multiset(matches_df, "doc_id", "item_id", "item_start", "start", "end")
        == expected
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    documents = [
        (1, passage.upper() + " x" * 266),
        (2, passage + " x" * 267),
        (3, passage.replace("w1 ", "w1 x ")),
        (4, "Short-item; short item short"),
    ]
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "short item"),
        (8, None),
        (7, "..."),
    ]
    result_df = detect_contamination(
        table(spark, documents), table(spark, items, ITEMS_SCHEMA)
    ).drop("doc_key")
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 280, 14, ["10", "9"], True),
        (2, 281, 14, ["10", "9"], False),
        (3, 15, 0, [], False),
        (4, 5, 4, [], True),
    ]


def test_edge_case_rows_are_filtered_by_text_not_id(spark, odd_documents):
    leaked_texts = [generate_text(70, 70), generate_text(8, 60), generate_text(6, 80)]
    clean_df = drop_contaminated(
        odd_documents, table(spark, list(enumerate(leaked_texts)), ITEMS_SCHEMA)
    )
    assert collect_multiset(clean_df) <= collect_multiset(odd_documents)
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in make_edge_case_rows() if row[1] not in leaked_texts
    )


def test_empty_tables_and_segments_without_words_have_no_matches(
    spark, odd_documents, no_documents
):
    items_df = table(spark, [(1, "word")], ITEMS_SCHEMA)
    no_words_df = table(spark, [(1, None), (2, "?")])
    assert drop_contaminated(no_documents, items_df).collect() == []
    assert drop_contaminated(no_words_df, items_df).count() == 2
    assert drop_contaminated(odd_documents, items_df.filter("false")).count() == len(
        make_edge_case_rows()
    )
