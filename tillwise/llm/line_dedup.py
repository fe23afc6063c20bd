"""Corpus-wide removal of exact and near-duplicate lines.

Near duplicates are found with the partition join of Li et al., "Pass-Join" (2011). For a limit of k
edits, a line is split into k + 1 segments, so any near duplicate contains one of them unchanged at
a nearby position. Longer lines may differ by more edits. Lines in a length band share the same
segment boundaries, measured from the nearer end, so each line needs few index probes: 4 for two
edits and 36 for ten. A line slightly longer than a band is also included in that band. Lines that
share a segment are compared by compact sketches first, and by full text only if the sketches cannot
rule out a match.

Edge cases: blank lines are always kept, and null and empty texts are unchanged. Rows with the same
id and text count as one document and get the same result. Null ids sort last. Other columns pass
through unchanged unless their names collide with an output column.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    ltrim,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.buckets import TileSize, find_skewed_buckets, link_within_buckets
from tillwise.llm.components import connected_components
from tillwise.llm.corpus import (
    join_on_doc_key,
    select_keyed_texts,
    evaluate_once,
    document_sort_key,
    store,
    stored_for_now,
)
from tillwise.llm.edit_distance import MAX_SUPPORTED_EDITS, EditDistanceMatcher
from tillwise.llm.line_candidates import (
    LengthBand,
    build_candidate_entries,
    segment_shifts,
)
from tillwise.operators.joins import lookup_join
from tillwise.operators.rows import unique_column_name
from tillwise.operators.skew import SAMPLE_SHARE

# A single edit limit for all lines, or a mapping from minimum line length to edit limit.
EditLimits = int | Mapping[int, int]

# Replacing a word takes up to about ten edits, allowed once that is at most 1/8 of the line length.
MAX_EDITS = {0: 2, 40: 5, 60: 7, 80: 10}

# Two edits can turn a short line into an unrelated one, so shorter lines must match exactly.
MIN_NEAR_CHARS = 20

LINE_TILE = TileSize(residents=1024, members=4096)

_WHITESPACE = " \t\n\v\f\r"

_UNBOUNDED_LENGTH = 2**31


def _normalize_edit_limits(
    max_edits: EditLimits, min_near_chars: int
) -> dict[int, int]:
    """Return validated edit limits keyed by minimum length, ascending from ``min_near_chars``."""
    limits = (
        sorted(max_edits.items())
        if isinstance(max_edits, Mapping)
        else [(0, max_edits)]
    )
    steps = {min_near_chars: 0} | {
        max(length, min_near_chars): edits for length, edits in limits
    }
    if any(
        not 0 <= edits <= MAX_SUPPORTED_EDITS or length <= 2 * edits
        for length, edits in steps.items()
    ):
        raise ValueError(
            f"max_edits must be 0 to {MAX_SUPPORTED_EDITS} and under half a line's length"
        )
    if any(previous > current for previous, current in pairwise(steps.values())):
        raise ValueError("max_edits must not fall as lines get longer")
    return steps


class _SegmentScheme:
    """Defines which substrings of the ``rest`` column are indexed or probed.

    A band covers lines of at least ``span`` characters and has ``edits + 1`` segments. Even segments
    are offset from the start of the line and odd ones from the end. In any near-duplicate pair, one
    line has some segment unshifted and the other has it shifted inwards by at most one character
    per segment further out. A gap in the middle stops one edit from changing a segment on each side.
    """

    # SQL for the number of probes per line in one band.
    PROBES = "(edits + 2) * (edits + 2) div 4"

    def __init__(self, steps: dict[int, int]) -> None:
        self.steps = steps

    def bands(self) -> Iterator[LengthBand]:
        """Yield the length bands. ``reach`` bounds the length of a band's near duplicates."""
        for span, end in pairwise([*self.steps, _UNBOUNDED_LENGTH]):
            edits = self.steps[span]
            while span < end:
                next_span = min(end, span + max(span // 4, 2 * edits, 1))
                yield LengthBand(span, edits, next_span - 1 + edits)
                span = next_span

    def _probes(self) -> Iterator[str]:
        """Yield a SQL array of (segment, shift) structs for each edit limit, starting at 0."""
        for edits in range(max(self.steps.values()) + 1):
            probes = (
                f"struct({segment} AS segment, {shift} AS shift)"
                for segment, shift in segment_shifts(edits)
            )
            yield f"array({', '.join(probes)})"

    def _place(self) -> tuple[str, str]:
        """Return SQL for the 1-based start position and the length of a probe's substring."""

        def boundary_sql(index: str) -> str:
            return f"((span - edits div 2) * ({index}) div (edits + 1))"

        outer = boundary_sql("segment div 2")
        inner = boundary_sql("segment div 2 + 1")
        start = f"if(segment % 2 = 0, {outer} + shift, size - {inner} - shift)"
        return f"int({start} + 1)", f"int({inner} - {outer})"

    def remainders(self, members: DataFrame) -> DataFrame:
        """Add a ``rest`` column holding each entry's ``line`` with the probed substring removed."""
        start, length = self._place()
        return members.withColumn("size", F.length("line")).withColumns(
            {
                "rest": expr(f"overlay(line, '', {start}, {length})"),
                "size": expr(f"size - {length}"),
                "span": expr(f"span - {length}"),
            }
        )

    def entries(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per probe, with unshifted probes marked ``resident`` in their bucket."""
        start, length = self._place()
        probe_rows = rows.selectExpr(
            "*", f"inline_outer(array({', '.join(self._probes())})[edits])"
        )
        bucket = (
            f"xxhash64(span, segment, substring(rest, {start}, {length})) AS bucket"
        )
        return probe_rows.selectExpr(*passthrough_cols, bucket, "shift = 0 AS resident")


def _is_non_blank(text: str) -> Column:
    return ltrim(text, lit(_WHITESPACE)) != ""


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the 64-bit hash of its text as ``node``."""
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = select_keyed_texts(documents).select("doc_key", "doc_id", exploded)
    return lines.filter(_is_non_blank("line")).withColumn("node", xxhash64("line"))


def _split_skewed_buckets(
    members: DataFrame, scheme: _SegmentScheme, tile: TileSize
) -> DataFrame:
    """Split skewed buckets by segmenting their lines again with the shared segment removed.

    Removing a shared segment preserves the edit distance between near duplicates. Lines that share
    only boilerplate land in different buckets and are never compared. A bucket is left unsplit if
    tiling it replicates fewer rows.
    """
    columns = ["bucket", "node", "resident", "line"]
    skewed_buckets = find_skewed_buckets(members, tile).select("bucket", "height")
    if skewed_buckets.isEmpty():
        return members.select(columns)
    with_height = lookup_join(members, skewed_buckets, "bucket", "left")
    should_split = expr(f"ifnull(height > {scheme.PROBES}, false)")
    remainders = scheme.remainders(with_height.filter(should_split)).drop(
        "segment", "shift"
    )
    sub_buckets = scheme.entries(remainders, "node", "line", "bucket AS parent")
    sub_buckets = sub_buckets.withColumn("bucket", xxhash64("parent", "bucket"))
    return (
        with_height.filter(~should_split)
        .select(columns)
        .union(sub_buckets.select(columns))
    )


def _make_edit_distance_predicate(steps: dict[int, int], members: pa.Table) -> Callable:
    lines = members["line"].cast(pa.large_binary()).combine_chunks().dictionary_encode()
    distinct_lines = [
        line.decode(errors="replace") for line in lines.dictionary.to_pylist()
    ]
    step_idx = np.searchsorted(list(steps), list(map(len, distinct_lines)), "right") - 1
    limits = np.array(list(steps.values())).take(step_idx, mode="clip")
    matcher = EditDistanceMatcher(distinct_lines, limits)
    line_idx = lines.indices.to_numpy()
    return lambda left, right: matcher(line_idx[left], line_idx[right])


def _cluster_near_duplicates(
    documents: DataFrame, scheme: _SegmentScheme, tile: TileSize
) -> DataFrame:
    """Return each near-duplicate line's cluster ``root``. Text is fetched only for candidates."""
    sampled_docs = documents.sample(SAMPLE_SHARE, seed=0)
    lines, sample = (
        _explode_lines(df).select("node", "line") for df in (documents, sampled_docs)
    )
    candidates = build_candidate_entries(
        lines, sample, list(scheme.bands()), tile.members
    )
    candidate_nodes = store(candidates.select("node").distinct())
    texts = lookup_join(lines, candidate_nodes, "node", "semi").distinct()
    with stored_for_now(candidates.join(texts, "node")) as members:
        make_predicate = partial(_make_edit_distance_predicate, scheme.steps)
        edges = link_within_buckets(
            _split_skewed_buckets(members, scheme, tile), make_predicate, tile
        )
    return connected_components(edges)


def find_duplicate_lines(
    documents: DataFrame,
    max_edits: EditLimits = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    tile: TileSize = LINE_TILE,
) -> DataFrame:
    """Return all lines except the first of each cluster, ranked by document id and line number.

    Two lines match if they are equal, or if both have at least ``min_near_chars`` characters and
    their Levenshtein distance is within the ``max_edits`` limit for the shorter one. A cluster is a
    connected component of matching lines. The output has ``doc_key``, ``doc_id``, ``line_no``
    (0-based), ``class_id`` (the cluster), ``first_doc_id``, ``first_line_no`` and ``exact``
    (whether the line equals the first line of its cluster).
    """
    scheme = _SegmentScheme(_normalize_edit_limits(max_edits, min_near_chars))
    lines = _explode_lines(documents)
    clusters = _cluster_near_duplicates(documents, scheme, tile)
    with stored_for_now(lines.drop("line")) as line_index:
        clustered = lookup_join(line_index, clusters, "node", "left").select(
            coalesce("root", "node").alias("class_id"),
            document_sort_key("line_no", "node").alias("own"),
        )
        first_lines = clustered.groupBy("class_id").agg(
            F.min("own").alias("first"), count("*").alias("n")
        )
        duplicates = lookup_join(
            clustered, store(first_lines.filter("n > 1")), "class_id"
        ).filter("own != first")
        return store(
            duplicates.selectExpr(
                "own.doc_key",
                "own.doc_id",
                "own.line_no",
                "class_id",
                "first.doc_id AS first_doc_id",
                "first.line_no AS first_line_no",
                "own.node = first.node AS exact",
            )
        )


def _text_without_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_idx = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining_idx, lambda i: lines[i]), "\n")

    return evaluate_once(split("text", "\n"), join_remaining)


def remove_lines(
    documents: DataFrame, duplicates: DataFrame, report: str = "removed"
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines``, keeping every document row.

    The removed lines are listed in a new column named by ``report``.
    """
    details = struct("line_no", "class_id", "first_doc_id", "first_line_no", "exact")
    by_document = duplicates.groupBy("doc_key").agg(
        sort_array(collect_set(details)).alias(report)
    )
    removed = col(report)
    text = when(removed.isNull(), col("text")).otherwise(
        _text_without_lines(removed["line_no"])
    )
    joined = join_on_doc_key(documents.drop(report), store(by_document), "left")
    return joined.withColumns({"text": text, report: coalesce(removed, array())})


def drop_duplicate_lines(
    documents: DataFrame,
    max_edits: EditLimits = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
) -> DataFrame:
    """Remove duplicate lines and drop any document that becomes blank as a result."""
    report = unique_column_name("removed", documents)
    cleaned = remove_lines(
        documents, find_duplicate_lines(documents, max_edits, min_near_chars), report
    )
    return cleaned.filter((size(report) == 0) | _is_non_blank("text")).drop(report)
