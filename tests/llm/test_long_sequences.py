"""Packing into sequences far longer than usual."""

import random

import numpy as np
import pytest

from livret.llm import packing
from livret.llm.packing import take_slots


@pytest.mark.parametrize("capacity", [2048, 131_072])
def test_pieces_fill_sequences_without_gaps(spark, capacity):
    draw = random.Random(9)
    lengths = [draw.choice([capacity, capacity - 7, draw.randint(1, capacity), draw.randint(1, 40)]) for _ in range(400)]
    seen, rows = {}, []
    for length in lengths:
        shard = draw.randrange(3)
        rows.append((shard, length, seen.setdefault((shard, length), 0)))
        seen[shard, length] += 1
    found = take_slots(spark.createDataFrame(rows, "shard int, length bigint, place bigint"), capacity).collect()
    assert sorted(r.length for r in found) == sorted(lengths)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(lengths) // capacity) * 1.05 + 1


def test_a_batch_of_long_texts_is_encoded_in_pieces(spark, monkeypatch):
    """A worker keeps what memory its largest piece took."""
    class Encoder:
        def encode(self, texts):
            assert texts.nbytes < 1_000_000
            return np.zeros(len(texts), np.uint32), np.ones(len(texts), np.int64)

    monkeypatch.setattr(packing, "word_encoder", lambda path: Encoder())
    documents = spark.range(0, 900, 1, 1).selectExpr("id AS doc_id", "repeat('plain words ', 300) AS text")
    assert packing.token_pieces(documents, "").where("length = 2").count() == 900
