"""Read and write token ids as binary shards in training order.

Token ids are concatenated into one stream and split into fixed-length sequences. A keyed permutation
assigns each sequence a slot, and each shard stores a range of slots at a fixed stride. A trainer
reads the files sequentially and needs only the next slot index to resume.

Edge cases: null or empty text yields only the end id. Every row is written, including duplicates
and rows with a null id. Other columns are ignored. Empty input produces a manifest and no shards.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from tillwise.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tillwise.llm.batches import (
    Columns,
    find_group_starts,
    map_batches,
    iter_text_chunks,
)
from tillwise.llm.corpus import select_keyed_texts, store, stored_for_now
from tillwise.llm.permutation import FeistelPermutation
from tillwise.llm.texts import to_binary_array, flatten_bytes
from tillwise.llm.tokenizer import Tokenizer
from tillwise.operators.rows import union_by_name
from tillwise.session import get_shuffle_partitions
from tillwise.sources.paths import StoragePath

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_SHARD = 8192
ORDER_KEY = "epoch-0"

# Number of write passes, so that each shuffle holds only a fraction of the token ids.
WAVES = 3

PLACEMENT_SCHEMA = "doc_id long, start long, length long, slot long, offset long"

_MANIFEST = "manifest.json"
_SEQUENCES_PER_READ = 1024


@dataclass(frozen=True)
class ShardLayout:
    """Metadata for locating any sequence. The stream's last sequence is padded with ``pad_id``."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    pad_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation whose ``forward`` maps a sequence's stream index to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots(self, shard: int) -> range:
        start = shard * self.sequences_per_shard
        return range(start, min(start + self.sequences_per_shard, self.n_sequences))


class ShardFolder:
    """The shard files for one training order, on any Arrow file system. Does not require Spark."""

    def __init__(self, uri: str) -> None:
        is_local_path = uri.startswith("/")
        self._files, self._path = FileSystem.from_uri(
            uri if is_local_path else quote(uri, ":/@")
        )

    def layout(self) -> ShardLayout:
        """Read the manifest. It is written last, so its presence marks the folder as complete."""
        with self._files.open_input_stream(f"{self._path}/{_MANIFEST}") as file:
            return ShardLayout(**json.loads(file.read()))

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the sequences in slots ``[start, stop)`` as 2-D arrays with one sequence per row."""
        layout = self.layout()
        stop = layout.n_sequences if stop is None else min(stop, layout.n_sequences)
        while start < stop:
            shard, slot_offset = divmod(start, layout.sequences_per_shard)
            end = min(stop, layout.slots(shard).stop)
            with self._files.open_input_file(
                f"{self._path}/{self._name(shard)}"
            ) as file:
                file.seek(slot_offset * layout.stride)
                for batch_start in range(start, end, _SEQUENCES_PER_READ):
                    count = min(_SEQUENCES_PER_READ, end - batch_start)
                    ids = np.frombuffer(
                        file.read(count * layout.stride), layout.id_type
                    )
                    yield ids.reshape(count, layout.sequence_length)
            start = end

    def put_shard(self, shard: int, ids: np.ndarray) -> None:
        self._put(self._name(shard), ids.data)

    def put_layout(self, layout: ShardLayout) -> None:
        self._put(_MANIFEST, json.dumps(asdict(layout)).encode())

    @staticmethod
    def _name(shard: int) -> str:
        return f"shard-{shard:08d}.bin"

    def _put(self, name: str, content: bytes | memoryview) -> None:
        """Write a file atomically. Retries are idempotent: every task attempt writes the same bytes."""
        self._files.create_dir(self._path)
        temp_path = f"{self._path}/.{name}.{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path) as file:
            file.write(content)
        self._files.move(temp_path, f"{self._path}/{name}")


def _tokenize_partition(
    tokenizer: Tokenizer, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each document's token ids and its token offset within the partition."""
    token_offset = 0
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            ids = tokenizer.encode(batch["text"][chunk], id_type)
            offsets = flatten_bytes(ids)[1] // np.dtype(id_type).itemsize
            yield {
                "part": batch["part"][chunk],
                "doc_id": batch["doc_id"][chunk],
                "before": token_offset + offsets[:-1],
                "n": np.diff(offsets),
                "ids": ids,
            }
            token_offset += offsets[-1]


def _split_into_fragments(
    tokens_df: DataFrame, partition_offsets: list[int], layout: ShardLayout
) -> DataFrame:
    """Split documents at sequence boundaries and assign each fragment a ``slot`` and ``offset``."""
    seq_length = layout.sequence_length
    permutation = layout.order
    base_offsets = np.array(partition_offsets)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_starts = (
                base_offsets[batch["part"].to_numpy()] + batch["before"].to_numpy()
            )
            doc_ends = doc_starts + batch["n"].to_numpy()
            counts = (doc_ends - 1) // seq_length - doc_starts // seq_length + 1
            sequence_ids = concat_ranges(doc_starts // seq_length, counts)
            doc_indices = parent_indices(counts)
            starts = np.maximum(doc_starts[doc_indices], sequence_ids * seq_length)
            lengths = (
                np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * seq_length)
                - starts
            )
            ids = flatten_bytes(batch["ids"])[0].view(layout.id_type)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts - doc_starts[doc_indices],
                "length": lengths,
                "slot": permutation.forward(sequence_ids),
                "offset": starts % seq_length,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }

    fragments = map_batches(tokens_df, split_batches, f"{PLACEMENT_SCHEMA}, ids binary")
    return fragments.withColumn("shard", expr(f"slot div {layout.sequences_per_shard}"))


def _write_partition(
    uri: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assemble and write one shard at a time. Fragments must be sorted by shard."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise([*find_group_starts(batch, ["shard"]), len(batch)])
    )
    for shard, chunks in groupby(runs, key=lambda run: run["shard"][0].as_py()):
        slots = layout.slots(shard)
        buffer = np.full(
            len(slots) * layout.sequence_length, layout.pad_id, layout.id_type
        )
        for chunk in chunks:
            rows = chunk["slot"].to_numpy() - slots.start
            positions = rows * layout.sequence_length + chunk["offset"].to_numpy()
            for position, ids in zip(positions, chunk["ids"].to_pylist(), strict=True):
                ids = np.frombuffer(ids, layout.id_type)
                buffer[position : position + len(ids)] = ids
            yield chunk
        ShardFolder(uri).put_shard(shard, buffer)


def _write_wave(
    fragments: DataFrame, shards: range, uri: str, layout: ShardLayout
) -> DataFrame:
    """Write a range of shards. Slots are evenly distributed, so range partitioning needs no sampling."""
    n_partitions = min(len(shards), get_shuffle_partitions(fragments.sparkSession))
    partition_id = expr(
        f"int((shard - {shards.start}) * {n_partitions} div {len(shards)})"
    )
    sorted_df = (
        fragments.filter(col("shard").between(shards.start, shards.stop - 1))
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("shard")
    )
    return store(
        map_batches(sorted_df, partial(_write_partition, uri, layout), PLACEMENT_SCHEMA)
    )


def write_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: str = ORDER_KEY,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    n_waves: int = WAVES,
) -> DataFrame:
    """Write tokenized documents to a new folder, permuted by ``key``, and return their placements.

    The token stream follows the input's partition and row order. Each result row maps ``length``
    tokens of ``doc_id``, beginning at ``start``, to ``offset`` within ``slot``.
    """
    target = StoragePath(documents.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.absolute()
    id_type = tokenizer.narrowest_type()
    texts = select_keyed_texts(documents).select(
        spark_partition_id().alias("part"), "doc_id", "text"
    )
    schema = "part int, doc_id long, before long, n long, ids binary"
    encoded_df = map_batches(
        texts, partial(_tokenize_partition, tokenizer, id_type), schema
    )

    with stored_for_now(encoded_df) as tokens_df:
        token_counts = dict(tokens_df.groupBy("part").sum("n").collect())
        partitions = range(max(token_counts, default=0) + 1)
        *offsets, n_tokens = accumulate(
            (token_counts.get(partition, 0) for partition in partitions), initial=0
        )
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            id_type,
            tokenizer.end_id,
            key,
        )
        fragments = _split_into_fragments(tokens_df, offsets, layout)
        boundaries = sorted(
            {layout.n_shards * wave // n_waves for wave in range(n_waves + 1)}
        )
        placements = [
            _write_wave(fragments, range(*bounds), uri, layout)
            for bounds in pairwise(boundaries)
        ]
    ShardFolder(uri).put_layout(layout)
    return union_by_name(
        placements or [documents.sparkSession.createDataFrame([], PLACEMENT_SCHEMA)]
    )


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read every sequence in a folder as ``slot``, ``sequence_id`` (its stream index) and ``ids``."""
    uri = StoragePath(spark, folder).absolute()
    layout = ShardFolder(uri).layout()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            slot = layout.slots(shard).start
            for ids in ShardFolder(uri).read(slot, layout.slots(shard).stop):
                slots = np.arange(slot, slot + len(ids))
                offsets = np.arange(len(ids) + 1) * layout.sequence_length
                yield {
                    "slot": slots,
                    "sequence_id": layout.order.backward(slots),
                    "ids": to_binary_array(ids.ravel(), offsets),
                }
                slot += len(ids)

    # Without the merge hint, Spark would size the result from the small shard list and broadcast it.
    shards = spark.range(layout.n_shards)
    return map_batches(
        shards, read_partition, "slot long, sequence_id long, ids binary"
    ).hint("merge")
