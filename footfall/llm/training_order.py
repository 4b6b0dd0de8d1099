"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot without a lookup table or sort. Each range of slots is one
fixed-stride file, so a trainer can read sequentially and resume from any slot with a single seek.
"""

import hashlib
import json
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.folders import Folder
from footfall.llm import arrays, tokens
from footfall.llm.frames import (
    compact_writes,
    map_in_chunks,
    iter_chunks,
    configure_workers,
    store,
    text_bytes,
)

_FEISTEL_ROUNDS = 8
_MAX_PARTITIONS = 2**17
_MANIFEST_FILENAME = "manifest.json"
_PIECES_SCHEMA = "slot long, sequence_id long, offset long, doc_id long, ids binary"
_INDEX_SCHEMA = (
    "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, crc32 long, "
    "doc_ids array<long>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, stored in that folder as its manifest."""

    dtype: str
    sequence_length: int
    sequences_per_shard: int
    total_tokens: int
    pad_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.total_tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def permute(values: np.ndarray, size: int, key: str) -> np.ndarray:
    """Apply a keyed permutation of `range(size)` to `values`.

    A Feistel network permutes the range up to the next power of four. Cycle walking then re-applies
    it to out-of-range results until they are below `size` (Black and Rogaway, "Ciphers with
    arbitrary finite domains", 2002).
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    permuted = values.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left, right = np.divmod(permuted[pending], np.uint64(2**half_bits))
        for round_key in round_keys:
            left, right = (
                right,
                left ^ arrays.mix64(right + round_key) >> 64 - half_bits,
            )
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def write_shards(
    docs: DataFrame,
    vocabulary: tokens.Vocabulary,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 2,
) -> DataFrame:
    """Tokenize all documents, write them as shards to a new `folder`, and return the index.

    The stream is ordered by `doc_id` (nulls first), then by text hash. Only the last sequence is
    padded, using the end-of-document id. The index has one row per sequence: its `slot` in training
    order, `sequence_id` in the stream, `shard`, `byte_offset`, unpadded `n_tokens`, the `crc32` of
    its bytes, and its `doc_ids`. The same documents and `key` give identical bytes on any cluster.
    Shards are written in at least `waves` passes, so each shuffle holds only part of the tokens.
    The folder is published atomically and must be accessible to PyArrow from every executor.

    A null or empty text encodes to just the end-of-document id. Rows are not deduplicated. Other
    columns are ignored, and empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    tokenized_df = store(_tokenize_in_order(docs, vocabulary), "ids")
    partition_sizes = dict(tokenized_df.groupBy("run").sum("length").collect())
    partition_offsets = arrays.sizes_to_offsets(
        np.array(
            [
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ]
        )
    )
    dimensions = (sequence_length, sequences_per_shard, int(partition_offsets[-1]))
    layout = ShardLayout(vocabulary.dtype.str, *dimensions, vocabulary.end_id, key)

    parent, _, name = target.uri.rpartition("/")
    with Folder(spark, parent).publish(name) as staging, compact_writes(spark):
        index_path = (staging / "index").path
        spark.createDataFrame([], _INDEX_SCHEMA).limit(0).write.parquet(index_path)
        shards_per_wave = min(max(-(-layout.shards // waves), 1), _MAX_PARTITIONS)
        for first_shard in range(0, layout.shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.shards)
            )
            assign_slots = partial(
                _assign_slots, begins=partition_offsets, layout=layout, shards=shards
            )
            partition_id = F.expr(
                f"int(slot div {sequences_per_shard} - {first_shard})"
            )
            pieces_df = map_in_chunks(
                tokenized_df, assign_slots, _PIECES_SCHEMA, "ids"
            ).repartitionById(len(shards), partition_id)
            write_shard = partial(
                _write_shard, uri=quote(staging.uri, safe="/:@"), layout=layout
            )
            pieces_df.mapInArrow(write_shard, _INDEX_SCHEMA).write.mode(
                "append"
            ).parquet(index_path)
        staging.write_note(_MANIFEST_FILENAME, json.dumps(asdict(layout)))
    return spark.read.schema(_INDEX_SCHEMA).parquet((target / "index").path)


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `start_slot`."""
    fs, path = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{path}/{_MANIFEST_FILENAME}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, start_row = divmod(
        min(start_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as source:
            source.seek(start_row * layout.stride if shard == first_shard else 0)
            while record := source.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def _tokenize_in_order(docs: DataFrame, vocabulary: tokens.Vocabulary) -> DataFrame:
    """Return each document's token `ids`, range partition (`run`), and `position` within it."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids = vocabulary.encode(batch["text"][chunk].to_pylist())
                lengths = pc.binary_length(ids).to_numpy() // vocabulary.dtype.itemsize
                *positions, token_offset = token_offset + arrays.sizes_to_offsets(
                    lengths
                )
                columns = {
                    "position": np.array(positions, np.int64),
                    "length": lengths,
                    "ids": ids,
                }
                yield pa.record_batch(
                    {n: batch[n][chunk] for n in ("run", "doc_id")} | columns
                )

    configure_workers(docs.sparkSession)
    keyed_df = docs.select(
        "doc_id", text_bytes(), F.xxhash64(text_bytes()).alias("tie")
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    return sorted_df.withColumn("run", F.spark_partition_id()).mapInArrow(
        encode_partition, "run int, doc_id long, position long, length int, ids binary"
    )


def _assign_slots(
    batch: pa.RecordBatch, begins: np.ndarray, layout: ShardLayout, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split documents into pieces, assign each a slot, and keep those in the given shards.

    `begins` holds the start offset of each range partition in the token stream.
    """
    ids, offsets = arrays.unpack_segments(batch["ids"], layout.dtype)
    positions = begins[batch["run"].to_numpy()] + batch["position"].to_numpy()
    pieces = tokens.cut(positions, np.diff(offsets), layout.sequence_length)
    slots = permute(pieces.sequence, layout.sequences, layout.key)
    columns = {
        "slot": slots,
        "sequence_id": pieces.sequence,
        "offset": pieces.offset,
        "doc_id": batch["doc_id"].take(pieces.document),
        "ids": arrays.pack_segments(ids, arrays.sizes_to_offsets(pieces.length)),
    }
    shard = slots // layout.sequences_per_shard
    yield pa.record_batch(columns).filter(
        pa.array((shard >= shards.start) & (shard < shards.stop))
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its index rows.

    Task retries are idempotent: each attempt writes the same bytes and renames them into place.
    """
    shape = (layout.sequences_per_shard, layout.sequence_length)
    records = np.full(shape, layout.pad_id, layout.dtype)
    pieces_by_row = defaultdict(list)
    sequence_ids = {}
    for batch in batches:
        for piece in batch.to_pylist():
            ids = np.frombuffer(piece["ids"], layout.dtype)
            offset = piece["offset"]
            shard, row = divmod(piece["slot"], layout.sequences_per_shard)
            records[row, offset : offset + len(ids)] = ids
            pieces_by_row[row].append((offset + len(ids), piece["doc_id"]))
            sequence_ids[row] = piece["sequence_id"]
    if not pieces_by_row:
        return
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink:
        sink.write(records[: len(pieces_by_row)].tobytes())
    fs.move(temp_path, f"{path}/{shard_name(shard)}")

    rows = np.arange(len(pieces_by_row))
    ends, doc_ids = zip(
        *(zip(*sorted(pieces_by_row[row]), strict=True) for row in rows), strict=True
    )
    yield pa.record_batch(
        {
            "slot": shard * layout.sequences_per_shard + rows,
            "sequence_id": [sequence_ids[row] for row in rows],
            "shard": np.full(len(rows), shard),
            "byte_offset": rows * layout.stride,
            "n_tokens": [row_ends[-1] for row_ends in ends],
            "crc32": [zlib.crc32(records[row]) for row in rows],
            "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
        }
    )
