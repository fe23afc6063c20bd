"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each segment holds a few megabytes of text with consecutive
word positions, and each term has one posting list per segment. Frequent terms therefore cause no
skew, and a match never crosses a segment boundary.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillwise.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from tillwise.llm.batches import (
    Columns,
    parse_arrow_schema,
    to_record_batch,
    map_batches,
    configure_workers,
    iter_text_chunks,
)
from tillwise.llm.corpus import select_keyed_texts, store
from tillwise.llm.texts import (
    LETTER_OR_DIGIT,
    TextBuffer,
    to_binary_array,
    flatten_bytes,
)
from tillwise.operators.rows import union_by_name

# A row with a term is a posting list: ``n`` positions, stored as 32-bit deltas in ``gaps``.
# A row with a null term is a document of ``n`` words, and ``gaps`` holds its start position.
INDEX_SCHEMA = (
    "segment long, term binary, n long, gaps binary, doc_key string, doc_id long"
)

# Word positions are zero-based within the document, and ``end`` is exclusive.
MATCHES_SCHEMA = (
    "doc_key string, doc_id long, item_id string, item_start long, start long, end long"
)

SEGMENT_BYTES = 3 * 2**20

# Maximum text size of a broadcast block of phrases. A larger item gets its own block.
PHRASE_BLOCK_BYTES = 8 * 2**20

_CANDIDATE_BATCH_SIZE = 2**19
_POSITION_BITS = 32


def _index_segment(segment_id: int, documents: pa.RecordBatch) -> Iterator[Columns]:
    texts = TextBuffer(documents["text"], lower=True)
    words = texts.runs(LETTER_OR_DIGIT)
    n_words = texts.count(words.starts)
    yield {
        "segment": np.full(len(texts), segment_id),
        "term": pa.nulls(len(texts)),
        "n": n_words,
        "gaps": to_binary_array(
            lengths_to_offsets(n_words).astype("<u4"), np.arange(len(texts) + 1)
        ),
        "doc_key": documents["doc_key"],
        "doc_id": documents["doc_id"],
    }

    encoded = texts.cut(words).dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        "<u4"
    )
    lengths = np.bincount(term_ids)
    offsets = lengths_to_offsets(lengths)
    gaps = positions - np.roll(positions, 1)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    yield {
        "segment": np.full(len(lengths), segment_id),
        "term": encoded.dictionary,
        "n": lengths,
        "gaps": to_binary_array(gaps, offsets),
        "doc_key": pa.nulls(len(lengths)),
        "doc_id": pa.nulls(len(lengths)),
    }


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], segment_bytes):
            yield from _index_segment(next(segment_ids), batch[chunk])


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word as ``INDEX_SCHEMA`` rows, without a shuffle. Write the index before use."""
    return map_batches(
        select_keyed_texts(documents),
        partial(_index_partition, segment_bytes),
        INDEX_SCHEMA,
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_key``, ``doc_id`` and ``n_words`` for every indexed document."""
    return index.filter("term IS NULL").select(
        "doc_key", "doc_id", col("n").alias("n_words")
    )


class _Postings:
    """A segment's posting lists, stored as one sorted array of packed (term ID, position) pairs."""

    def __init__(self, posting_lists: pa.Table, vocabulary_size: int) -> None:
        posting_lists = posting_lists.sort_by("number")
        term_ids = posting_lists["number"].to_numpy()
        lengths = posting_lists["n"].to_numpy()
        self.lengths = np.zeros(vocabulary_size, np.int64)
        self.lengths[term_ids] = lengths
        self._offsets = lengths_to_offsets(self.lengths)
        cumulative_gaps = lengths_to_offsets(
            flatten_bytes(posting_lists["gaps"])[0].view("<u4")
        )
        term_bases = (term_ids << _POSITION_BITS) - cumulative_gaps[
            self._offsets[term_ids]
        ]
        entries = cumulative_gaps[1:] + np.repeat(term_bases, lengths)
        self._entries = np.concatenate([[-(2**62)], entries, [2**62]])

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        entries = self._entries[
            concat_ranges(self._offsets[term_ids] + 1, self.lengths[term_ids])
        ]
        return entries & 2**_POSITION_BITS - 1

    def next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position; past the segment if none."""
        term_bases = term_ids << _POSITION_BITS
        indices = np.searchsorted(self._entries, term_bases + positions)
        return self._entries.take(indices, mode="clip") - term_bases

    def previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before a position; negative if none."""
        term_bases = term_ids << _POSITION_BITS
        indices = np.searchsorted(self._entries, term_bases + positions) - 1
        return self._entries.take(indices, mode="clip") - term_bases


def _intersect_postings(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrase indices and starts where every term is within ``slop`` of its expected position.

    Each posting list is shifted back by its term's offset in the phrase. The shortest list supplies
    the candidates and the others filter them, rarest term first, so long lists are binary-searched
    rather than scanned.
    """
    frequency_order = np.argsort(postings.lengths[phrases], axis=1)
    all_phrase_idx = np.arange(len(phrases))
    rarest_terms = phrases[all_phrase_idx, frequency_order[:, 0]]
    for chunk in bounded_slices(
        postings.lengths[rarest_terms], _CANDIDATE_BATCH_SIZE // (slop + 1)
    ):
        phrase_idx = np.repeat(
            all_phrase_idx[chunk], postings.lengths[rarest_terms[chunk]]
        )
        start = postings.positions(rarest_terms[chunk]) - frequency_order[phrase_idx, 0]
        for rank in range(1, phrases.shape[1]):
            if not len(phrase_idx):
                break
            offset = frequency_order[phrase_idx, rank]
            expected_pos = start + offset
            is_match = (
                postings.next(phrases[phrase_idx, offset], expected_pos - slop)
                <= expected_pos + slop
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
        yield phrase_idx, start


def _find_minimal_spans(
    postings: _Postings,
    phrases: np.ndarray,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimal spans near the candidates that contain the phrase's terms in order."""
    candidate_starts = (start[:, None] - np.arange(slop + 1)).ravel()
    phrase_idx, start = np.unique(
        [np.repeat(phrase_idx, slop + 1), candidate_starts], axis=1
    )
    end = start
    for term_ids in phrases.T:
        end = postings.next(term_ids[phrase_idx], end) + 1
    within_slop = end - start <= phrases.shape[1] + slop
    phrase_idx = phrase_idx[within_slop]
    start = start[within_slop]
    end = end[within_slop]
    latest_start = end
    for term_ids in phrases.T[::-1]:
        latest_start = postings.previous(term_ids[phrase_idx], latest_start)
    is_minimal = latest_start == start
    return phrase_idx[is_minimal], start[is_minimal], end[is_minimal]


class _PhraseBlock(NamedTuple):
    """Query items encoded as one flat array of term IDs, with each phrase a slice of that array."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    item_offsets: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, items: list[tuple], window: int | None) -> "_PhraseBlock":
        texts = TextBuffer(
            pa.array([text for _, text in items], pa.large_string()), lower=True
        )
        words = texts.runs(LETTER_OR_DIGIT)
        encoded = texts.cut(words).dictionary_encode()
        n_words = texts.count(words.starts)
        widths = np.minimum(n_words, window or n_words)
        n_phrases = np.where(n_words > 0, n_words - widths + 1, 0)
        offsets = lengths_to_offsets(n_words)
        return cls(
            pa.array([item_id for item_id, _ in items], pa.string()),
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy().astype(np.int64),
            offsets,
            concat_ranges(offsets[:-1], n_phrases),
            np.repeat(widths, n_phrases),
        )

    def occurrences(
        self, postings: _Postings, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each match's phrase offset in the block and its span in the segment."""
        cumulative_missing = lengths_to_offsets(postings.lengths[self.terms] == 0)
        has_all_terms = (
            cumulative_missing[self.firsts + self.widths]
            == cumulative_missing[self.firsts]
        )
        for width in np.unique(self.widths[has_all_terms]):
            phrase_offsets = self.firsts[has_all_terms & (self.widths == width)]
            for chunk in bounded_slices(
                np.full(len(phrase_offsets), width), _CANDIDATE_BATCH_SIZE
            ):
                phrases = self.terms[phrase_offsets[chunk, None] + np.arange(width)]
                for phrase_idx, start in _intersect_postings(postings, phrases, slop):
                    end = start + width
                    if slop:
                        phrase_idx, start, end = _find_minimal_spans(
                            postings, phrases, phrase_idx, start, slop
                        )
                    yield phrase_offsets[chunk][phrase_idx], start, end


def _iter_phrase_blocks(
    items: DataFrame, window: int | None, max_bytes: int
) -> Iterator[_PhraseBlock]:
    buffer, buffer_bytes = [], 0
    sized_items = items.selectExpr(
        "string(item_id)", "string(text)", "ifnull(octet_length(text), 0) + 1"
    )
    for item_id, text, item_bytes in sized_items.toLocalIterator():
        if buffer and buffer_bytes + item_bytes > max_bytes:
            yield _PhraseBlock.of(buffer, window)
            buffer, buffer_bytes = [], 0
        buffer.append((item_id, text))
        buffer_bytes += item_bytes
    yield _PhraseBlock.of(buffer, window)


def _search_segment(
    block: _PhraseBlock, slop: int, segment: pa.Table
) -> Iterator[Columns]:
    documents = segment.filter(segment["number"].is_null())
    doc_starts = flatten_bytes(documents["gaps"])[0].view("<u4").astype(np.int64)
    order = np.argsort(doc_starts)
    documents = documents.take(order)
    doc_starts = doc_starts[order]
    doc_ends = doc_starts + documents["n"].to_numpy()
    postings = _Postings(
        segment.filter(segment["number"].is_valid()), len(block.vocabulary)
    )

    for phrase_offset, start, end in block.occurrences(postings, slop):
        doc_idx = np.searchsorted(doc_starts, start, "right") - 1
        in_doc = end <= doc_ends[doc_idx]
        phrase_offset = phrase_offset[in_doc]
        start = start[in_doc]
        end = end[in_doc]
        doc_idx = doc_idx[in_doc]
        item_idx = np.searchsorted(block.item_offsets, phrase_offset, "right") - 1
        yield {
            "doc_key": documents["doc_key"].take(doc_idx),
            "doc_id": documents["doc_id"].take(doc_idx),
            "item_id": block.item_ids.take(item_idx),
            "item_start": phrase_offset - block.item_offsets[item_idx],
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
        }


def _search_index(index: DataFrame, broadcast_block: Broadcast, slop: int) -> DataFrame:
    """Search each segment independently, shuffling only the posting lists the block needs."""
    vocabulary = broadcast_block.value.vocabulary
    schema = parse_arrow_schema(MATCHES_SCHEMA)
    term_lookup = pa.table({"term": vocabulary, "number": np.arange(len(vocabulary))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in _search_segment(
            broadcast_block.value, slop, pa.Table.from_batches(batches)
        ):
            yield to_record_batch(matches, schema)

    return (
        index.join(
            broadcast(index.sparkSession.createDataFrame(term_lookup)), "term", "left"
        )
        .filter("number IS NOT NULL OR (term IS NULL AND n > 0)")
        .drop("term")
        .groupBy("segment")
        .applyInArrow(search, MATCHES_SCHEMA)
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = PHRASE_BLOCK_BYTES,
) -> DataFrame:
    """Search a stored index for items (``item_id``, ``text``) and return ``MATCHES_SCHEMA`` rows.

    By default each item is one phrase. With ``window``, every n-gram of that many words is a
    phrase, and a shorter item is a single phrase. Items without words are skipped. ``slop`` is the
    total number of extra words allowed within a match, and only minimal spans are returned. There
    is no limit on the number of items, but the index is read once per block of items.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError(
            "slop must not be negative, and a window needs at least one word"
        )
    spark = index.sparkSession
    configure_workers(spark)
    block_matches = []
    for block in _iter_phrase_blocks(items, window, block_bytes):
        broadcast_block = spark.sparkContext.broadcast(block)
        block_matches.append(store(_search_index(index, broadcast_block, slop)))
        broadcast_block.destroy()
    return union_by_name(block_matches)
