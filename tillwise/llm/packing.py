"""Sequence packing under simultaneous limits on tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic of Panigrahy et al. (2011). Each sequence
repeatedly takes the piece whose demand vector best aligns with its remaining capacity, until no
piece fits.

An example has ``ids``, encoded as little-endian 32-bit integers, and a ``loss_mask`` with one
character per token: 1 if it contributes to the loss and 0 otherwise. A null mask means all ones.

Edge cases: a null or empty text yields only the EOS token. Every document row is packed, including
duplicates and rows with a null id. Other input columns are ignored. Ties go to the larger piece.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    replace,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.batches import configure_workers
from tillwise.llm.corpus import store
from tillwise.llm.tokenizer import Tokenizer
from tillwise.operators.rows import unique_column_name
from tillwise.operators.skew import find_hot_keys, is_hot

ID_BYTES = 4

# Approximate number of pieces packed together. Only a pool's last sequences are underfilled.
PIECES_PER_POOL = 16_384

# Longer conversations are split into multiple examples.
TURNS_PER_EXAMPLE = 64


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024


DEFAULT_LIMITS = SequenceLimits()


def build_document_examples(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build one example per row, keeping its ``doc_id``. Every token contributes to the loss."""
    null_mask = lit(None).cast("binary").alias("loss_mask")
    return documents.select("doc_id", tokenizer.ids(documents).alias("ids"), null_mask)


def _concat_binary(parts: Column) -> Column:
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def build_conversation_examples(
    turns: DataFrame, tokenizer: Tokenizer, loss_role: str = "assistant"
) -> DataFrame:
    """Build one example per ``conv_id`` and ``part``, with loss only on ``loss_role`` turns.

    Turns are deduplicated, ordered by ``turn`` and each terminated with the EOS token. A turn with
    a null ``conv_id`` or ``turn`` becomes a separate example.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    has_null_key = isnull("conv_id") | isnull("turn")
    part = when(has_null_key, xxhash64(*turns.columns)).otherwise(
        floor(col("turn") / TURNS_PER_EXAMPLE)
    )
    loss_flag = when(col("role") == loss_role, "1").otherwise("0")
    mask = repeat(loss_flag, (F.length("ids") / ID_BYTES).cast("int")).cast("binary")
    sorted_turns = sort_array(collect_list(struct("turn", "ids", mask.alias("mask"))))
    return (
        turns.withColumns({"part": part, "ids": tokenizer.ids(turns)})
        .groupBy("conv_id", "part")
        .agg(
            _concat_binary(sorted_turns["ids"]).alias("ids"),
            _concat_binary(sorted_turns["mask"]).alias("loss_mask"),
        )
    )


def _count_loss_tokens(length: Column) -> Column:
    ones = replace(col("loss_mask").cast("string"), lit("0"))
    return coalesce(F.length(ones), length).cast("long")


def split_examples(
    examples: DataFrame, limits: SequenceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Split examples into pieces that each fit an empty sequence. Examples that fit are not split.

    Adds the ``start``, ``length``, ``loss_tokens`` and ``example_tokens`` columns.
    """
    num_tokens = floor(F.length("ids") / ID_BYTES)
    safe_step = min(limits.tokens, limits.loss_tokens)
    step = when(
        _count_loss_tokens(num_tokens) <= limits.loss_tokens, limits.tokens
    ).otherwise(safe_step)
    start = col("start").cast("int")
    length = col("length").cast("int")
    return (
        examples.withColumns(
            {"example_tokens": num_tokens, "length": step.cast("long")}
        )
        .withColumn("start", explode(F.sequence(lit(0), num_tokens - 1, col("length"))))
        .withColumn("length", least("length", col("example_tokens") - col("start")))
        .withColumn("ids", substring("ids", start * ID_BYTES + 1, length * ID_BYTES))
        .withColumn("loss_mask", substring("loss_mask", start + 1, length))
        .withColumn("loss_tokens", _count_loss_tokens(length))
    )


def _iter_packing_patterns(
    piece_types: np.ndarray, counts: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern (the piece types that fill one sequence) and its repeat count.

    Each limit is weighted by the number of sequences it alone requires, so the tightest dominates.
    """
    capacity = np.array(limits)
    remaining = counts.copy()
    demands = np.ascontiguousarray(piece_types.T)
    weighted_demands = piece_types / capacity**2 * (counts @ piece_types / capacity)
    while remaining.any():
        free_capacity, pattern = capacity.copy(), []
        while (
            fits := (remaining > 0) & (demands <= free_capacity[:, None]).all(axis=0)
        ).any():
            best = int(np.argmax(np.where(fits, weighted_demands @ free_capacity, -1)))
            pattern.append(best)
            free_capacity -= piece_types[best]
            remaining[best] -= 1
        used_types, used_counts = np.unique(pattern, return_counts=True)
        extra_repeats = (remaining[used_types] // used_counts).min()
        remaining[used_types] -= extra_repeats * used_counts
        yield pattern, extra_repeats + 1


def place(demands: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and token offset for each row of ``demands``.

    The columns of ``demands`` must follow the field order of ``limits``.
    """
    if (demands > limits).any():
        raise ValueError(f"a piece exceeds {limits}; cut the examples to fit first")
    negated_types, type_ids, counts = np.unique(
        -demands, axis=0, return_inverse=True, return_counts=True
    )
    slot_types, sizes = [], []
    for pattern, repeats in _iter_packing_patterns(-negated_types, counts, limits):
        slot_types += pattern * repeats
        sizes += [len(pattern)] * repeats

    # Pieces of the same type are interchangeable, so assign them to its slots in input order.
    slot_to_piece = np.empty(len(demands), np.int64)
    slot_to_piece[np.argsort(slot_types, kind="stable")] = np.argsort(
        type_ids.ravel(), kind="stable"
    )
    global_offsets = lengths_to_offsets(demands[slot_to_piece, 0])
    sequence, offset = np.empty((2, len(demands)), np.int64)
    sequence[slot_to_piece] = np.repeat(np.arange(len(sizes)), sizes)
    offset[slot_to_piece] = global_offsets[:-1] - np.repeat(
        global_offsets[lengths_to_offsets(sizes)[:-1]], sizes
    )
    return sequence, offset


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = DEFAULT_LIMITS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``length`` and ``loss_tokens``.

    Pieces are hash-partitioned into pools on all columns, so every pool has the same distribution
    regardless of input order. Drop ``ids`` first if only the packing plan is needed.
    """
    configure_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    hash_col = unique_column_name("draw", pieces)
    hashed = store(pieces.withColumn(hash_col, xxhash64(*pieces.columns)))
    num_pools = max(1, -(-hashed.count() // pool_pieces))
    salt = when(
        is_hot(hash_col, find_hot_keys(hashed, hash_col)), monotonically_increasing_id()
    )
    pooled = hashed.withColumn(
        "sequence_id", shiftleft(pmod(xxhash64(hash_col, salt), num_pools), 32)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(hash_col)
        lengths = pool["length"].to_numpy()
        demands = np.column_stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        sequence, offset = place(demands, limits)
        sequence += pool["sequence_id"].to_numpy()
        pool = pool.drop_columns([hash_col, "sequence_id"])
        return pool.append_column("sequence_id", [sequence]).append_column(
            "offset", [offset]
        )

    schema = pooled.drop(hash_col).withColumn("offset", col("sequence_id")).schema
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one unpadded row per sequence, with ``ids``, ``loss_mask`` and ``segment_lengths``."""
    all_ones = repeat(lit("1"), col("length").cast("int")).cast("binary")
    piece = struct(
        "offset", "length", "ids", coalesce("loss_mask", all_ones).alias("mask")
    )
    sorted_pieces = sort_array(collect_list(piece))
    return packed.groupBy("sequence_id").agg(
        _concat_binary(sorted_pieces["ids"]).alias("ids"),
        _concat_binary(sorted_pieces["mask"]).alias("loss_mask"),
        sorted_pieces["length"].alias("segment_lengths"),
    )


def plan_document_packing(
    documents: DataFrame, tokenizer: Tokenizer, limits: SequenceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Assign each document piece a sequence and offset. Only a checksum of its ids is shuffled."""
    pieces = split_examples(build_document_examples(documents, tokenizer), limits)
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    derived_cols = {"ids_crc32": crc32("ids"), "doc_tokens": col("example_tokens")}
    packed = pack_pieces(
        pieces.withColumns(derived_cols).select(*metadata_cols, "loss_tokens"), limits
    )
    return packed.select(*metadata_cols, "sequence_id", "offset", "loss_tokens")
