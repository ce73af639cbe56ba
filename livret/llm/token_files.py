"""Token-id files: patched frame-of-reference blocks, written and read by Spark.

A table of segments in ascending ``doc_id`` order, stored as Parquet so that any
store Spark writes to will do.  A segment holds the ids of some neighbouring
documents, their lengths, and its place in the sequence of all ids.  Its payload:

* header: number of ids, number of blocks (both uint32);
* index: where each block starts in the payload (uint32 each);
* blocks of 256 ids: minimum (uint32), bit width (uint8), number of exceptions
  (uint16), then every id less the minimum in its low ``width`` bits, then the
  exceptions' places (uint8) and whole values less the minimum (uint32).

The width is the least that holds the given share of a block's ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.llm.word_tokens import default_tokenizer, word_encoder
from livret.session import scratch_path
from livret.sources.tables import read_table

BLOCK = 256
#: Share of a block's ids that must fit its width.
COVERED = 0.9
SEGMENT_DOCUMENTS = 1024

SEGMENTS = ("shard int, start_in_shard bigint, n_ids bigint, doc_ids array<bigint>, "
            "lengths array<bigint>, payload binary")


def pack_ids(ids: np.ndarray, covered: float = COVERED) -> bytes:
    """The payload of a segment."""
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        return struct.pack("<II", 0, 0)
    # The last block is filled up with its own last id.
    padded = np.concatenate([ids, np.repeat(ids[-1:], n_blocks * BLOCK - len(ids))]).astype(np.uint32)
    blocks = padded.reshape(n_blocks, BLOCK)
    lows = blocks.min(axis=1)
    rest = blocks - lows[:, None]
    rank = int(np.ceil(covered * BLOCK)) - 1
    fitting = np.partition(rest, rank, axis=1)[:, rank]
    widths = np.frexp(fitting.astype(np.float64))[1]
    packed = {}
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        whole = rest[rows].astype("<u2" if width <= 16 else "<u4")
        bits = np.unpackbits(whole.view(np.uint8), bitorder="little").reshape(len(rows), BLOCK, -1)[:, :, :width]
        packed |= zip(rows, np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little"))
    outliers = rest >> widths[:, None].astype(np.uint32) != 0 if widths.max() < 32 else \
        rest.astype(np.uint64) >> widths[:, None].astype(np.uint64) != 0
    parts, starts, at = [], [], 8 + 4 * n_blocks
    for i, (low, width, odd) in enumerate(zip(lows.tolist(), widths.tolist(), outliers)):
        places = np.flatnonzero(odd)
        part = b"".join((struct.pack("<IBH", low, width, len(places)), packed[i].tobytes(),
                         places.astype(np.uint8).tobytes(), rest[i, places].astype("<u4").tobytes()))
        parts.append(part)
        starts.append(at)
        at += len(part)
    return b"".join((struct.pack("<II", len(ids), n_blocks), np.array(starts, "<u4").tobytes(), *parts))


def unpack_ids(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; reads only the blocks that hold them."""
    n_ids, n_blocks = struct.unpack_from("<II", payload)
    stop = n_ids if stop is None else min(stop, n_ids)
    if start >= stop:
        return np.zeros(0, np.uint32)
    index = np.frombuffer(payload, "<u4", n_blocks, 8)
    first, last = start // BLOCK, (stop - 1) // BLOCK + 1
    heads = [struct.unpack_from("<IBH", payload, at) for at in index[first:last].tolist()]
    out = np.zeros((last - first, BLOCK), np.uint32)
    widths = np.array([h[1] for h in heads])
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        raw = b"".join(payload[at + 7:at + 7 + width * BLOCK // 8] for at in index[first + rows].tolist())
        bits = np.unpackbits(np.frombuffer(raw, np.uint8), bitorder="little").reshape(len(rows), BLOCK, width)
        whole = np.zeros((len(rows), BLOCK, 16 if width <= 16 else 32), np.uint8)
        whole[:, :, :width] = bits
        out[rows] = np.packbits(whole, axis=2, bitorder="little").view("<u2" if width <= 16 else "<u4")[:, :, 0]
    for row, (at, (low, width, n_odd)) in enumerate(zip(index[first:last].tolist(), heads)):
        if n_odd:
            at += 7 + width * BLOCK // 8
            out[row, np.frombuffer(payload, np.uint8, n_odd, at)] = np.frombuffer(payload, "<u4", n_odd, at + n_odd)
        out[row] += np.uint32(low)
    return out.reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids in ascending
    ``doc_id`` order to ``path``, a new folder.

    A null text counts as empty.  Rows without ``doc_id`` come first; rows with equal
    ids are documents of their own, ordered by a hash of the text.  Other columns
    are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for whole in batches:
            for first in range(0, whole.num_rows, SEGMENT_DOCUMENTS):
                batch = whole.slice(first, SEGMENT_DOCUMENTS)
                ids, lengths = encoder.encode(batch["text"])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "start_in_shard": written, "n_ids": len(ids),
                    "doc_ids": batch["doc_id"].to_pylist(), "lengths": (lengths + 1).tolist(),
                    "payload": pack_ids(ids)}], schema)
                written += len(ids)

    schema = pa.schema([("shard", pa.int32()), ("start_in_shard", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("payload", pa.binary())])
    ordered = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(pack, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian uint32) of every document in the files."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per shard: as many as there were write tasks.
    starts, total = {}, 0
    for shard, n_ids in sorted(segments.groupBy("shard").agg(F.sum("n_ids")).collect()):
        starts[shard] = total
        total += n_ids

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch[name][row].as_py() for name in batch.schema.names}
                lengths = np.array(segment["lengths"], np.int64)
                ends = np.cumsum(lengths)
                raw = unpack_ids(segment["payload"]).astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment["doc_ids"], pa.int64()),
                    pa.array(starts[segment["shard"]] + segment["start_in_shard"] + ends - lengths),
                    pa.array(lengths),
                    pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return segments.mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of all documents and digest each document's ids as read back."""
    path = scratch_path(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path or default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
