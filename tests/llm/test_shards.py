"""Tests that the permutation is bijective and every document round-trips through the shards."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import library_ids, make_edge_case_rows, read_sample_column
from tillwise.llm.permutation import FeistelPermutation
from tillwise.llm.reports import training_order_report
from tillwise.llm.shards import ShardFolder, read_sequences, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_different_keys_give_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    ]
    assert (
        np.abs(
            np.corrcoef([indices, *permutations, np.roll(permutations[0], 1)])
            - np.eye(4)
        ).max()
        < 0.05
    )


@pytest.fixture(scope="module")
def written(odd_documents, tokenizer, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("order") / "with space"
    options = {"sequence_length": 64, "sequences_per_shard": 500}
    return (
        output_dir,
        write_shards(odd_documents, str(output_dir), tokenizer, **options).collect(),
    )


def test_shards_contain_every_row_exactly_once(written):
    output_dir, segments = written
    shards = ShardFolder(str(output_dir))
    layout = shards.layout()
    sequences = np.concatenate(list(shards.read()))
    sequence_ids = layout.order.backward(np.arange(layout.n_sequences))
    documents = []
    for segment in sorted(
        segments, key=lambda segment: (sequence_ids[segment.slot], segment.offset)
    ):
        if segment.start == 0:
            documents.append((segment.doc_id, []))
        assert (segment.doc_id, segment.start) == (
            documents[-1][0],
            len(documents[-1][1]),
        )
        documents[-1][1].extend(
            sequences[segment.slot, segment.offset :][: segment.length].tolist()
        )
    expected = Counter(
        (doc_id, library_ids(text)) for doc_id, text in make_edge_case_rows()
    )
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in documents) == expected
    assert 0 <= sequences.size - layout.n_tokens < 64


def test_shards_have_fixed_stride_and_reads_resume_at_any_slot(written):
    output_dir, _ = written
    shards = ShardFolder(str(output_dir))
    *full_shards, last_shard = sorted(output_dir.glob("*.bin"))
    assert {file.stat().st_size for file in full_shards} == {500 * 64 * 2}
    all_bytes = b"".join(file.read_bytes() for file in [*full_shards, last_shard])
    for slot in (0, 499, 500, 1234, shards.layout().n_sequences):
        assert (
            b"".join(ids.tobytes() for ids in shards.read(slot))
            == all_bytes[slot * 128 :]
        )


def test_write_fails_if_output_already_exists(written, odd_documents, tokenizer):
    with pytest.raises(FileExistsError):
        write_shards(odd_documents, str(written[0]), tokenizer)


def test_empty_input_writes_only_manifest(spark, no_documents, tokenizer, tmp_path):
    assert write_shards(no_documents, str(tmp_path), tokenizer).collect() == []
    assert [file.name for file in tmp_path.iterdir()] == ["manifest.json"]
    assert read_sequences(spark, str(tmp_path)).collect() == []


def test_report_sequences_match_token_stream(spark, small_folder):
    texts = read_sample_column(small_folder, "documents", "text")
    token_stream = np.concatenate([library_ids(text) for text in texts.values()])
    sequences = (
        np.pad(token_stream, (0, -len(token_stream) % 1024))
        .astype("<u2")
        .reshape(-1, 1024)
    )
    rows = training_order_report(spark, small_folder).orderBy("sequence_id").collect()
    assert [row.ids_crc32 for row in rows] == list(map(zlib.crc32, sequences))
    assert sorted(row.slot for row in rows) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in rows) == len(token_stream)
