"""Tests that packing respects all three sequence limits, needs little padding, and is lossless."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_multiset,
    library_ids,
    make_edge_case_rows,
    generate_text,
    read_sample_column,
    table,
)
from tillwise.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    build_conversation_examples,
    split_examples,
    pack_pieces,
    place,
    plan_document_packing,
)
from tillwise.llm.reports import packing_report


def validate_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        assert sum(piece.length for piece in sequence_pieces) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence_pieces) <= limits.loss_tokens
        assert len(sequence_pieces) <= limits.segments
    return sequences


def reference_pieces(rows):
    return Counter(
        (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
        for doc_id, text in rows
        for ids in [np.array(library_ids(text), "<u4")]
        for start in range(0, len(ids), 1024)
        for piece in [ids[start : start + 1024]]
    )


def test_packing_report_assigns_each_token_once_with_low_padding(spark, medium_folder):
    pieces = packing_report(spark, medium_folder).collect()
    texts = read_sample_column(medium_folder, "documents", "text")
    assert Counter(piece[:5] for piece in pieces) == reference_pieces(texts.items())
    capacity = 1024 * len(validate_sequences(pieces, SequenceLimits()))
    assert sum(piece.length for piece in pieces) > 0.995 * capacity


def test_packs_all_edge_case_rows(odd_documents, no_documents, tokenizer):
    pieces = plan_document_packing(odd_documents, tokenizer).collect()
    assert Counter(piece[:5] for piece in pieces) == reference_pieces(
        make_edge_case_rows()
    )
    validate_sequences(pieces, SequenceLimits())
    assert plan_document_packing(no_documents, tokenizer).collect() == []


def test_pairs_equal_length_pieces_with_complementary_loss_token_counts():
    demands = np.array([[50, 1, 45]] * 4 + [[50, 1, 5]] * 4)
    sequence_ids, offsets = place(
        demands, SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    assert sequence_ids.tolist() == [0, 1, 2, 3] * 2
    assert offsets.tolist() == [0] * 4 + [50] * 4


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(500, 99, 500),
        SequenceLimits(500, 3, 500),
        SequenceLimits(500, 99, 200),
    ],
)
def test_binding_limit_has_high_utilization(limits):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 200, 1500)
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), rng.integers(0, lengths + 1)]
    )
    sequence_ids, _ = place(demands, limits)
    usage = np.array([np.bincount(sequence_ids, column) for column in demands.T]).T
    assert (usage <= limits).all()
    assert len(usage) <= 1.08 * (demands.sum(axis=0) / limits).max()


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="cut the examples"):
        place(np.array([[2000, 1, 0]]), SequenceLimits())


def test_packing_plan_is_independent_of_partitioning(spark):
    pieces_df = spark.range(900).selectExpr(
        "id", "id * 7 % 900 + 1 AS length", "0 AS loss_tokens"
    )
    assert collect_multiset(
        pack_pieces(pieces_df, pool_pieces=200)
    ) == collect_multiset(pack_pieces(pieces_df.repartition(3), pool_pieces=200))


def test_loss_mask_includes_only_assistant_turns(spark, tokenizer):
    # The conversation turns are synthetic.
    conversations = {
        n: [generate_text(f"{n} {turn}", 1 + n * turn % 17) for turn in range(4)]
        for n in range(30)
    }
    turns = [
        (conv_id, turn, ["user", "assistant"][turn % 2], text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    turns += [turns[0], (None, None, None, None)]
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=48)
    turns_df = table(
        spark, turns[::-1], "conv_id long, turn long, role string, text string"
    )
    packed_df = pack_pieces(
        split_examples(build_conversation_examples(turns_df, tokenizer), limits), limits
    )

    pieces = packed_df.orderBy("start").collect()
    for conv_id, texts in [*conversations.items(), (None, [None])]:
        conv_pieces = [piece for piece in pieces if piece.conv_id == conv_id]
        ids = np.frombuffer(b"".join(piece.ids for piece in conv_pieces), "<u4")
        assert ids.tolist() == [
            token_id for text in texts for token_id in library_ids(text)
        ]
        expected_mask = "".join(
            "01"[turn % 2] * len(library_ids(text)) for turn, text in enumerate(texts)
        )
        assert (
            b"".join(piece.loss_mask for piece in conv_pieces).decode() == expected_mask
        )

    sequences = validate_sequences(pieces, limits)
    for row in assemble_sequences(packed_df).collect():
        sequence_pieces = sequences.pop(row.sequence_id)
        assert row.ids == b"".join(piece.ids for piece in sequence_pieces)
        assert row.loss_mask.count(b"1") == sum(
            piece.loss_tokens for piece in sequence_pieces
        )
        assert row.segment_lengths == [piece.length for piece in sequence_pieces]
    assert not sequences
