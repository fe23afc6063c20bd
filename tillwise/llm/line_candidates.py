"""Candidate generation for the partition join: find probes that may match a near-duplicate line.

A line has dozens of probes, and in a large corpus most short segments are shared by chance. To
reduce shuffle size, each probe carries a sketch of its line instead of the text, and the probes for
a group of buckets are packed into one row. The shuffle runs in passes, each at most about the size
of the text and released before the next. Groups and passes affect where and when lines are
compared, but never which pairs are compared.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc, expr, length, octet_length

from tillwise.llm.arrays import bounded_slices, mix64, parent_indices, concat_ranges
from tillwise.llm.batches import (
    Columns,
    find_group_starts,
    map_batches,
    iter_text_chunks,
    rebatch_by_group,
)
from tillwise.llm.corpus import store, stored_for_now
from tillwise.llm.line_sketches import SKETCH_DTYPE, SketchFilter, sketch_lines
from tillwise.operators.rows import union_by_name
from tillwise.operators.skew import SAMPLE_SHARE
from tillwise.session import get_shuffle_partitions

# Probe data up to this size is shuffled in a single pass, regardless of the input text size.
SMALL_PASS_BYTES = 2**26

# An entry stores the low 32 bits of the bucket hash. The high 32 bits determine its group.
_ENTRY_DTYPE = np.dtype(
    [("node", "<i8"), ("bucket", "<u4"), ("probe", "<u2"), ("sketch", SKETCH_DTYPE)],
    True,
)
_CANDIDATES_SCHEMA = (
    "bucket long, node long, span long, edits int, segment int, shift int"
)
_PROBE_COLUMNS = ("span", "edits", "segment", "shift")

_PROBES_PER_GROUP = 2**17
_GROUPS_PER_PARTITION = 8
_PAIR_BATCH_SIZE = 2**18
_SMALL_BUCKET_SIZE = 64
_MAX_BYTES_PER_CHAR = 4

# Only the most skewed buckets need to be salted across tasks, so their number is capped.
_SPREAD_BUCKETS = 2**16

_BASE = 0x9E3779B97F4A7C15


class LengthBand(NamedTuple):
    """Lines of ``span`` to ``reach`` characters, which share the same segment boundaries."""

    span: int
    edits: int
    reach: int


class _ProbePlan(NamedTuple):
    """Shuffle plan: the probe range of each pass, the group count, and the buckets to salt."""

    passes: list[slice]
    groups: int
    spread: np.ndarray

    def is_spread(self, buckets: np.ndarray) -> np.ndarray:
        return pc.is_in(pa.array(buckets), pa.array(self.spread)).to_numpy(
            zero_copy_only=False
        )


def segment_shifts(edits: int) -> list[tuple[int, int]]:
    """Return the (segment, shift) pair for each of a line's probes in one band."""
    return [
        (segment, shift)
        for segment in range(edits + 1)
        for shift in range(segment // 2 + 1)
    ]


class _SubstringHashes:
    """Position-independent polynomial hashes of substrings."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.empty(0, np.uint64)

    def __call__(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        if len(code_points) >= len(self._powers):
            capacity = len(code_points) * 5 // 4 + 1
            self._powers = np.full(capacity, _BASE, np.uint64).cumprod()
            self._inverses = np.full(
                capacity, pow(_BASE, -1, 2**64), np.uint64
            ).cumprod()
            self._sums = np.zeros(capacity, np.uint64)
        prefix_sums = self._sums[: len(code_points) + 1]
        np.multiply(code_points, self._powers[: len(code_points)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return (prefix_sums[starts + lengths] - prefix_sums[starts]) * self._inverses[
            starts
        ]


class _Probes:
    """A contiguous range of the probes of all bands, ordered by band, segment and shift."""

    def __init__(
        self, bands: Sequence[LengthBand], probe_range: slice = slice(None)
    ) -> None:
        specs = [
            (*band, *probe) for band in bands for probe in segment_shifts(band.edits)
        ]
        columns = np.array(specs[probe_range], np.int64).T.copy()
        self.span, self.edits, self.reach, self.segment, self.shift = columns
        outer, inner = (
            (self.span - self.edits // 2)
            * (self.segment // 2 + end)
            // (self.edits + 1)
            for end in (0, 1)
        )
        self._from_end = self.segment % 2
        self._length = inner - outer
        self._offset = np.where(
            self._from_end, -1 - inner - self.shift, outer + self.shift
        )
        self._salt = mix64(self.span << 8 | self.segment)
        self._hashes = _SubstringHashes()

    def _of_chunk(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        joined = b"\n".join([*texts.to_numpy(zero_copy_only=False), b""]).decode(
            errors="replace"
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        line_offsets = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
        lengths = np.diff(line_offsets) - 1
        first_probe = np.searchsorted(self.reach, lengths)
        counts = np.searchsorted(self.span, lengths, "right") - first_probe
        probe_ids = concat_ranges(first_probe, counts)
        starts = (
            line_offsets[parent_indices(counts) + self._from_end[probe_ids]]
            + self._offset[probe_ids]
        )
        hashes = mix64(
            self._hashes(code_points, starts, self._length[probe_ids])
            + self._salt[probe_ids]
        )
        return (
            sketch_lines(code_points, line_offsets[:-1], lengths),
            counts,
            probe_ids.astype(np.uint16),
            hashes,
        )

    def of(self, lines: pa.Array) -> Iterator[np.ndarray]:
        """Return the sketch and probe count per line, then the index and hash per probe."""
        texts = lines.cast(pa.large_binary())
        chunks = (self._of_chunk(texts[chunk]) for chunk in iter_text_chunks(texts))
        return map(np.concatenate, zip(*chunks, strict=True))


def _emit_probe_rows(
    probes: _Probes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        _, counts, probe_ids, hashes = probes.of(batch["line"])
        nodes = batch["node"].to_numpy().repeat(counts)
        yield {"bucket": hashes.astype(np.uint32), "node": nodes, "probe": probe_ids}


def _plan(sample: DataFrame, bands: Sequence[LengthBand], crowd: int) -> _ProbePlan:
    """Size the shuffle from a materialized sample. All shifts of a segment share one pass."""
    probes = _Probes(bands)
    text_bytes = (
        sample.selectExpr("sum(octet_length(line))").first()[0] or 0
    ) / SAMPLE_SHARE
    rows = map_batches(
        sample, partial(_emit_probe_rows, probes), "bucket long, node long, probe int"
    )
    with stored_for_now(rows) as probe_rows:
        probe_counts = dict(probe_rows.groupBy("probe").count().collect())
        bucket_sizes = probe_rows.groupBy("bucket").agg(
            count_distinct("node").alias("lines")
        )
        skewed_buckets = bucket_sizes.filter(
            col("lines") > max(1, crowd * SAMPLE_SHARE)
        )
        largest = (
            skewed_buckets.orderBy(desc("lines"), "bucket")
            .limit(_SPREAD_BUCKETS)
            .collect()
        )
    cum_counts = (
        np.cumsum([probe_counts.get(probe, 0) for probe in range(len(probes.shift))])
        / SAMPLE_SHARE
    )
    num_passes = max(
        1,
        math.ceil(
            cum_counts[-1] * _ENTRY_DTYPE.itemsize / max(text_bytes, SMALL_PASS_BYTES)
        ),
    )
    split_points = np.searchsorted(
        cum_counts, cum_counts[-1] * np.arange(num_passes) / num_passes
    )
    boundaries = [
        *np.unique(split_points - probes.shift[split_points]),
        len(cum_counts),
    ]
    min_groups = _GROUPS_PER_PARTITION * get_shuffle_partitions(sample.sparkSession)
    return _ProbePlan(
        [slice(*bounds) for bounds in pairwise(boundaries)],
        max(min_groups, math.ceil(cum_counts[-1] / num_passes / _PROBES_PER_GROUP)),
        np.array([row.bucket for row in largest], np.uint32),
    )


def _pack_entries(
    probes: _Probes, plan: _ProbePlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack the entries of each batch's distinct lines into one row per ``group``."""
    for batch in batches:
        nodes, distinct_idx = np.unique(batch["node"].to_numpy(), return_index=True)
        sketches, counts, probe_ids, hashes = probes.of(
            batch["line"].take(distinct_idx)
        )
        line_idx = parent_indices(counts)
        buckets = hashes.astype(np.uint32)
        group_hashes = hashes >> 32
        salted_idx = np.flatnonzero(plan.is_spread(buckets))
        group_hashes[salted_idx] = nodes[line_idx[salted_idx]].astype(np.uint32)
        groups = (group_hashes * plan.groups >> 32).astype(
            np.min_scalar_type(plan.groups)
        )
        order = np.argsort(groups, kind="stable")
        line_entries = np.zeros(len(nodes), _ENTRY_DTYPE)
        line_entries["node"], line_entries["sketch"] = nodes, sketches
        entries = line_entries.take(line_idx[order])
        groups = groups[order]
        entries["bucket"], entries["probe"] = buckets[order], probe_ids[order]
        starts, _ = _find_runs(groups)
        offsets = np.append(starts, len(order)) * _ENTRY_DTYPE.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.view(np.uint8))]
        packed = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        for chunk in iter_text_chunks(packed):
            yield {"group": groups[starts[chunk]], "entries": packed[chunk]}


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))


def _filter_shared_buckets(probes: _Probes, entries: np.ndarray) -> np.ndarray:
    """Keep a group's entries that share a bucket with another line.

    The result is sorted by bucket, with residents (unshifted probes) first.
    """
    keys = entries["bucket"].astype(np.uint64) << 32
    keys |= (probes.shift > 0).astype(np.uint64).take(entries["probe"]) << 31
    keys |= np.arange(len(entries), dtype=np.uint64)
    keys.sort()
    buckets = keys >> 32
    order = (keys & 2**31 - 1).view(np.int64)
    repeat_idx = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    nodes, (starts, sizes) = entries["node"], _find_runs(buckets[repeat_idx])
    is_shared = np.logical_or.reduceat(
        nodes[order[repeat_idx]] != nodes[order[repeat_idx - 1]], starts
    )
    return entries.take(
        order[concat_ranges(repeat_idx[starts[is_shared]] - 1, sizes[is_shared] + 1)]
    )


def _deduplicate_entries(buckets: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the row indices to keep after deduplication.

    Small buckets are skipped, because keeping their duplicates is cheaper than finding them.
    """
    _, sizes = _find_runs(buckets)
    rows = np.flatnonzero(np.repeat(sizes > _SMALL_BUCKET_SIZE, sizes))
    keys = (entries["node"][rows], entries["probe"][rows], buckets[rows])
    order = np.lexsort(keys)
    is_duplicate = np.all([np.diff(key[order]) == 0 for key in keys], axis=0)
    return np.delete(np.arange(len(entries)), rows[order[1:][is_duplicate]])


def _has_candidate_match(
    probes: _Probes, buckets: np.ndarray, entries: np.ndarray, compare_mask: np.ndarray
) -> np.ndarray:
    """Flag the entries in ``compare_mask`` that may have a near duplicate in their bucket."""
    starts, sizes = _find_runs(buckets)
    rows = np.arange(len(entries))
    nodes = entries["node"]
    has_match = np.zeros(len(entries), bool)
    is_resident = probes.shift[entries["probe"]] == 0
    pair_counts = (np.repeat(starts + sizes, sizes) - rows - 1) * (
        is_resident & compare_mask
    )
    sketch_filter = SketchFilter(entries["sketch"], probes.edits[entries["probe"]])
    for chunk in bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
        left, right = sketch_filter.by_counts(left, right)
        needs_check = ~(has_match[left] & has_match[right]) & (
            nodes[left] != nodes[right]
        )
        left, right = sketch_filter.by_outlines(left[needs_check], right[needs_check])
        has_match[left] = has_match[right] = True
    return has_match


def _rekey_buckets_by_members(buckets: np.ndarray, nodes: np.ndarray) -> Columns:
    """Rekey each bucket by its minimum and maximum node to reduce repeated comparisons.

    Near duplicates share many segments and would be compared in each segment's bucket. Nodes are
    hashes, so buckets with mostly the same lines tend to have the same minimum and maximum.
    Keying on those two merges such buckets without losing any pair.
    """
    starts, sizes = _find_runs(buckets)
    min_nodes, max_nodes = (
        ufunc.reduceat(nodes, starts) for ufunc in (np.minimum, np.maximum)
    )
    bucket_keys = np.repeat(mix64(min_nodes).view(np.int64) ^ max_nodes, sizes)
    return {"bucket": bucket_keys, "node": nodes} | dict.fromkeys(
        _PROBE_COLUMNS, pa.nulls(len(nodes))
    )


def _to_candidate_columns(
    probes: _Probes, buckets: np.ndarray, entries: np.ndarray
) -> Columns:
    probe_columns = {
        name: getattr(probes, name)[entries["probe"]] for name in _PROBE_COLUMNS
    }
    return {"bucket": buckets, "node": entries["node"]} | probe_columns


def _filter_candidates(
    probes: _Probes, plan: _ProbePlan, crowd: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, ["group"]):
        starts = find_group_starts(batch, ["group"])
        shared_entries = []
        for start, end in pairwise([*starts, len(batch)]):
            entries = np.frombuffer(
                b"".join(batch["entries"][start:end].to_numpy()), _ENTRY_DTYPE
            )
            if (is_salted := plan.is_spread(entries["bucket"])).any():
                yield _to_candidate_columns(
                    probes, entries["bucket"][is_salted], entries.compress(is_salted)
                )
                entries = entries.compress(~is_salted)
            shared_entries.append(_filter_shared_buckets(probes, entries))
        entries = np.frombuffer(b"".join(shared_entries), _ENTRY_DTYPE)
        groups = np.repeat(
            batch["group"].to_numpy()[starts], list(map(len, shared_entries))
        )
        buckets = groups << 32 | entries["bucket"]
        rows = _deduplicate_entries(buckets, entries)
        buckets = buckets[rows]
        entries = entries.take(rows)
        _, sizes = _find_runs(buckets)
        is_skewed = np.repeat(sizes > crowd, sizes)
        has_match = _has_candidate_match(probes, buckets, entries, ~is_skewed)
        yield _to_candidate_columns(
            probes, buckets[is_skewed], entries.compress(is_skewed)
        )
        yield _rekey_buckets_by_members(buckets[has_match], entries["node"][has_match])


def _may_have_length(min_length: int, max_length: int) -> Column:
    """Match all lines in the character length range, plus some shorter ones that get no probes.

    Counting characters requires scanning the line, so the byte length is used where possible.
    """
    num_bytes = octet_length("line")
    within_max = (num_bytes <= max_length) | (length("line") <= max_length)
    return num_bytes.between(min_length, _MAX_BYTES_PER_CHAR * max_length) & within_max


def build_candidate_entries(
    lines: DataFrame, sample: DataFrame, bands: Sequence[LengthBand], crowd: int
) -> DataFrame:
    """Build and materialize buckets of candidate nodes.

    Any two near-duplicate lines share a bucket in which at least one is a ``resident``.

    ``lines`` has ``node`` and ``line`` columns, and ``sample`` is a ``SAMPLE_SHARE`` fraction of it.
    A bucket with more than ``crowd`` lines has too many pairs for one task and is returned
    unfiltered. Only its rows have the probe's ``span``, ``edits``, ``segment`` and ``shift`` set.
    """
    with stored_for_now(sample) as stored_sample:
        plan = _plan(stored_sample, bands, crowd)

    def run_pass(probe_range: slice) -> DataFrame:
        probes = _Probes(bands, probe_range)
        pass_lines = lines.filter(
            _may_have_length(int(probes.span[0]), int(probes.reach[-1]))
        )
        packed = map_batches(
            pass_lines,
            partial(_pack_entries, probes, plan),
            "group long, entries binary",
        )
        grouped = packed.repartition("group").sortWithinPartitions("group")
        return store(
            map_batches(
                grouped,
                partial(_filter_candidates, probes, plan, crowd),
                _CANDIDATES_SCHEMA,
            )
        )

    candidates = union_by_name(map(run_pass, plan.passes)).distinct()
    return store(candidates.withColumn("resident", expr("ifnull(shift, 0) = 0")))
