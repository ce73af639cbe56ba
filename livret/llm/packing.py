"""Best-fit packing of token sequences, planned on the histogram of lengths.

Documents are cut only where they exceed the capacity.  How many pieces there
are of each length decides the whole plan: best-fit places counts, longest
first, not documents.  Every piece then takes the slot of its rank among the
pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livret.llm.staging import staged, with_fields
from livret.llm.word_tokens import default_tokenizer, word_encoder
from livret.llm.words import pieces as text_pieces
from livret.sources.tables import read_table

CAPACITY = 2048
#: Text encoded together, roughly.  It takes many times as much memory, which a worker then keeps.
PIECE_BYTES = 500_000


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every whole text, written to the shared folder.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian uint32), and ``shard`` and ``place``,
    which number the pieces of one length.  A null text counts as empty and gives
    one piece holding ``end_id``; rows with equal or null ids are packed
    separately; other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for part in text_pieces(whole["text"], PIECE_BYTES):
                batch = whole.slice(part.start, part.stop - part.start)
                ids, sizes = encoder.encode(batch["text"])
                raw = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4").tobytes()
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                at = 4 * ((np.cumsum(sizes) - sizes)[row] + start)
                place = seen[length] + pd.Series(length).groupby(length).cumcount().to_numpy()
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                    pa.array([raw[a:a + 4 * n] for a, n in zip(at.tolist(), length.tolist())], pa.binary()),
                    pa.array(np.full(len(row), shard), pa.int32()), pa.array(place),
                ], ["doc_id", "piece", "start", "length", "ids", "shard", "place"])

    pieces = documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary, shard int, place bigint")
    return staged(pieces, "token_pieces")


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit over counts: rows of (length, first rank, pieces per sequence, first
    sequence, offset), sorted.

    A row places the pieces of a length from ``first rank`` on, so many to each
    sequence.  Filling a run of sequences leaves each less than half the room it
    had, and a length splits at most two runs, so there are no more than about
    3 x capacity x log2(capacity) rows, whatever the number of pieces.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence, how many
    rooms: list[int] = []
    slots, opened = [], 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-left // (capacity // length))
                put(capacity, opened, new)
                opened += new
                continue
            room = rooms[at]
            first, n = runs[room].pop()
            if not runs[room]:
                del runs[room], rooms[at]
            each = min(room // length, left)
            used = min(n, left // each)
            slots.append((length, rank, each, first, capacity - room))
            put(room - each * length, first, used)
            put(room, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def take_slots(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` instead of ``shard`` and ``place``."""
    by_shard = pieces.groupBy("shard", "length").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count")
    counts = pieces.groupBy("length").count().collect()  # a row per length at most
    plan = plan_slots({r["length"]: r["count"] for r in counts}, capacity)
    # Pieces in order of length and rank have one number each; this is the first of every length.
    sizes = np.zeros(capacity + 2, np.int64)
    for r in counts:
        sizes[r["length"] + 1] = r["count"]
    first_of = np.cumsum(sizes)
    ranked = (pieces.join(by_shard.select("shard", "length", before.alias("before")), ["shard", "length"])
              .withColumn("rank", F.col("before") + F.col("place")).drop("shard", "place", "before"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = first_of[plan[:, 0]] + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first_rank, each, first, offset = plan[np.searchsorted(keys, first_of[length] + rank, "right") - 1].T
            nth = rank - first_rank
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in kept), pa.array(first + nth // each), pa.array(offset + nth % each * length)],
                [*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(look_up, with_fields(ranked.drop("rank").schema, "sequence_id bigint, offset bigint"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its ids, sequence and offset."""
    return take_slots(token_pieces(documents, tokenizer_path, capacity, end_id), capacity)


def packing_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a digest of its ids in their place."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_path or default_tokenizer())
    packed = take_slots(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
