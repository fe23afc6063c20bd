"""Tests that CLI commands write the output of their operators."""

from collections import Counter

import numpy as np

from tests.llm.corpora import library_ids, read_sample_column
from tillwise.llm.__main__ import main
from tillwise.llm.shards import ShardFolder


def run_and_collect(spark, command, corpus_dir, tmp_path, *extra_args):
    main([command, str(corpus_dir), str(tmp_path / "result"), *map(str, extra_args)])
    return spark.read.parquet(str(tmp_path / "result")).collect()


def test_quality_report_has_one_row_per_document(spark, small_folder, tmp_path):
    rows = run_and_collect(spark, "quality_report", small_folder, tmp_path)
    assert (
        len(rows) == spark.read.parquet(str(small_folder / "documents.parquet")).count()
    )


def test_shards_are_written_to_requested_directory(spark, small_folder, tmp_path):
    placements = run_and_collect(
        spark, "shards", small_folder, tmp_path, tmp_path / "ids", "--key", "two"
    )
    layout = ShardFolder(str(tmp_path / "ids")).layout()
    assert (layout.key, layout.n_tokens) == (
        "two",
        sum(placement.length for placement in placements),
    )


def test_instruction_sequences_respect_limits(spark, small_folder, tmp_path):
    limit_args = ["--segments", 4, "--loss-tokens", 600]
    rows = run_and_collect(
        spark, "instruction_sequences", small_folder, tmp_path, *limit_args
    )
    assert all(len(row.ids) == 4 * len(row.loss_mask) <= 4096 for row in rows)
    assert max(row.loss_mask.count(b"1") for row in rows) == 600
    assert max(len(row.segment_lengths) for row in rows) <= 4


def test_document_sequences_preserve_all_pieces(spark, small_folder, tmp_path):
    rows = run_and_collect(
        spark, "document_sequences", small_folder, tmp_path, "--tokens", 512
    )
    texts = read_sample_column(small_folder, "documents", "text").values()
    segments = Counter(
        tuple(segment)
        for row in rows
        for segment in np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.segment_lengths)[:-1]
        )
    )
    assert all(sum(row.segment_lengths) <= 512 for row in rows)
    assert segments == Counter(
        ids[start : start + 512]
        for ids in map(library_ids, texts)
        for start in range(0, len(ids), 512)
    )
