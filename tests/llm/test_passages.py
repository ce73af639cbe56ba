import random

import numpy as np
import pyarrow as pa
import pytest

from livret.llm.repeats import Passages, remove_repeats, run_hashes, same_words
from livret.llm.words import pieces
from tests.llm.test_text_jobs import removed_by_hand


@pytest.mark.parametrize("extra", range(0, 90, 7))
def test_every_window_of_a_passage_is_found_in_later_documents_only(extra):
    window = 50
    passage = [f"p{i}" for i in range(window + extra)]
    known = Passages(np.array([5]), pa.array([" ".join(passage)], pa.large_string()), window)
    for start in range(extra + 1):
        text = ["before", *passage[start:start + window], "after"]
        covered, counts = known.covered(np.array([4, 5, 6]), pa.array([" ".join(text)] * 3))
        assert counts.tolist() == [window + 2] * 3
        assert covered.tolist() == [False] * (2 * window + 4) + [False] + [True] * window + [False]


def test_equal_hashes_do_not_hide_different_words():
    codes = np.arange(30, dtype=np.uint64)
    other = codes.copy()
    other[12] = 99
    at = np.array([0, 1, 2, 3, 10, 20])
    assert same_words(codes, at, other, at, 10).tolist() == [True, True, True, False, False, True]
    assert same_words(codes, at + 5, codes, at, 5).tolist() == [False] * 6
    assert len(run_hashes(codes, 10)) == 21


def test_pieces_cover_all_texts():
    texts = pa.array(["a" * n for n in (5, 0, 30, 1, 1, 9, 9)] + [None])
    cut = pieces(texts, 10)
    assert [i for piece in cut for i in range(piece.start, piece.stop)] == list(range(8)) and len(cut) > 3
    assert pieces(texts[:0]) == []


@pytest.mark.parametrize("bucket_bytes", [40, 3000, 1 << 30])
def test_buckets_change_nothing(spark, bucket_bytes):
    """40 makes more than 256 buckets, most without documents; ids are large and stand beside a null."""
    draw = random.Random(8)
    shared = [" ".join(draw.choice("abcdefgh") * 2 for _ in range(30)) for _ in range(5)]
    texts = {(1 << 60) + 1 + i: " ".join(draw.choices(shared, k=draw.randint(0, 4)) + [f"own{i}"]) for i in range(60)}
    rows = [(i, t, i, 7 if i % 2 else None) for i, t in texts.items()] + [(None, shared[0], None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, bucket bigint, own_text int")
    assert bucket_bytes > 40 or sum(map(len, texts.values())) / bucket_bytes > 256
    found = remove_repeats(documents, 12, 5, bucket_bytes).collect()
    assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(rows, key=str)
    kept = {r.doc_id: r.kept for r in found}
    assert kept.pop(None) == shared[0]
    assert kept == removed_by_hand({i: t.split() for i, t in texts.items()}, 12)
