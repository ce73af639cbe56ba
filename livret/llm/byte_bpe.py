"""Byte-level BPE encoding and decoding as a reduction over a tree of halves.

A text is halved until a part is short, the parts are encoded, and neighbours
are joined: the tokens around the seam are replaced by those of a window that is
encoded anew.  The window grows until each of its ends is a place where a token
must end whatever surrounds it, so the joined ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.llm.staging import with_fields
from livret.sources.tables import read_table

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096

# No match of the split pattern continues from a visible character into white space.
_EDGE = re.compile(r"\S(?=[ \t\n\r])")
# The pattern matcher overflows its stack on far longer runs than this.
_LONG_GAP = re.compile(r"\s{10000,}")


class ByteBpe:
    """Encoder and decoder for one rank table (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        import tiktoken
        self._codec = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = max(1, leaf_chars)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self._encode_part(text)
        half = len(text) // 2
        return self._join(text[:half], text[half:], self.encode(text[:half]), self.encode(text[half:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self._codec.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _join(self, left: str, right: str, left_ids: list[int], right_ids: list[int]) -> list[int]:
        start, reach = 0, 32
        while reach < len(left):
            edges = [m.end() for m in _EDGE.finditer(left, len(left) - reach)]
            if edges:
                start = edges[-1]
                break
            reach *= 2
        end, reach = len(right), 32
        while reach < len(right):
            edge = _EDGE.search(right, 0, reach)
            if edge:
                end = edge.end()
                break
            reach *= 2
        keep = len(left_ids) - len(self._encode_part(left[start:]))
        skip = len(self._encode_part(right[:end]))
        return left_ids[:keep] + self._encode_part(left[start:] + right[:end]) + right_ids[skip:]

    def _encode_part(self, text: str) -> list[int]:
        gap = _LONG_GAP.search(text) if len(text) >= 10000 else None
        if gap is None:
            return self._codec.encode_ordinary(text)
        # White space before a visible character leaves its last character to it.
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        return (self._codec.encode_ordinary(text[:gap.start()])
                + self._codec._encode_single_piece(text[gap.start():end])
                + self._encode_part(text[end:]))


def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _codec(path: str, leaf_chars: int) -> ByteBpe:
    return ByteBpe(load_ranks(path), leaf_chars)


def encode_texts(documents: DataFrame, ranks_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every whole text.

    ``ranks_path`` must exist on every executor.  A null text counts as empty and
    has no ids; rows with equal or null ids each keep a row of their own.  Other
    columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path, leaf_chars)
        for batch in _small(batches):
            ids = pa.array([codec.encode(t or "") for t in batch["text"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """The rows of ``encoded`` with ``decoded`` (binary), the bytes that ``ids`` stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_path, leaf_chars)
        for batch in _small(batches):
            texts = pa.array([codec.decode(ids or []) for ids in batch["ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, with_fields(encoded.schema, "decoded binary"))


def _small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which bounds the token lists in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def byte_bpe_job(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, folder, "documents"), ranks_path)
    return decode_ids(encoded, ranks_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
