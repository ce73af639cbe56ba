"""Spelling variants, source mixes and whitening against brute force, on rows made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from livret.llm import mixing, spelling, whitening

SIZED = "doc_id bigint, source string, size bigint, place string, copies string"


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts, min_length, min_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= min_length)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("shard_words", [spelling.SHARD_WORDS, 7])
def test_variants_match_comparing_all_words(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)  # 7: halves shared by many words are split
    draw = random.Random(5)
    words = ["".join(draw.choice("abÉé") for _ in range(draw.randint(1, 6))) for _ in range(200)]
    texts = [" ".join(draw.choices(words, weights=range(1, 201), k=60)) for _ in range(40)]
    texts += [None, "", "12 ...", "long" * 5000, "long" * 5000 + "x", "Ab" * 3 + "×÷", texts[0], texts[0]]
    documents = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    for limits in ((1, 1, 2), (3, 2, 1.5)):
        assert set(map(tuple, spelling.spelling_variants(documents, *limits).collect())) == variants(texts, *limits)


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0


def filled(sizes, weights, most):
    """Targets by sharing the excess out again until no source is above its cap."""
    target, open_, left = {}, dict(enumerate(sizes)), sum(sizes)
    while open_:
        total = sum(weights[i % len(weights)] for i in open_)
        above = [i for i in open_ if left * weights[i % len(weights)] / total > most * sizes[i]]
        for i in above or list(open_):
            target[i] = most * sizes[i] if above else left * weights[i % len(weights)] / total
        left -= sum(target[i] for i in above)
        open_ = {i: s for i, s in open_.items() if above and i not in above}
    return [target[i] for i in range(len(sizes))]


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "a", "a", "b", "É", "c", None]), draw.choice([0, None, 5000, draw.randint(1, 300)]), "x", "x")
            for i in range(3000)] + [(9000 + i, "tiny", 3, None, None) for i in range(4)] + [(None, "none", 0, None, None)]
    sized = spark.createDataFrame(rows, SIZED)
    found = mixing.mix_sources(sized).collect()
    assert len(found) == len(rows) and found[0].place in ("x", None)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is None, (s or "").encode()))
    sizes = [sum(r[2] or 0 for r in rows if r[1] == s) for s in sources]
    for source, size, target in zip(sources, sizes, filled(sizes, mixing.WEIGHTS, mixing.MOST)):
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size} and own[0].target == pytest.approx(target)
        # Half of the longest row, the most that can be missing.
        assert abs(sum(r.size * r.copies for r in own) - target) <= min(2500, max(2, 0.02 * target))
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1 and max(r.copies for r in own) <= 3
    again = mixing.mix_sources(sized.repartition(7)).collect()
    assert Counter(map(str, again)) == Counter(map(str, found))


def test_mix_of_copies_and_of_nothing(spark):
    """Rows with one key cannot be told apart; a table without rows or words has an empty mix."""
    same = spark.createDataFrame([(1, s, 10, None, None) for s in "ab" for _ in range(50)], SIZED)
    assert {r.copies for r in mixing.mix_sources(same).where("source = 'a'").collect()} <= {1, 2}
    assert mixing.mix_sources(spark.createDataFrame([], SIZED)).count() == 0
    empty = spark.createDataFrame([(1, "a", None, None, None), (2, None, 0, None, None)], SIZED)
    assert [(r.target, r.copies) for r in mixing.mix_sources(empty).collect()] == [(0.0, 0)] * 2


VECTOR = "vec_id bigint, embedding array<float>, whitened string"


def test_product_sums_are_exact():
    draw = np.random.default_rng(1)
    for high in (2, 1000, 1 << 40):
        rows = draw.integers(-high, high, (133, 5))
        assert (whitening.product_sums(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_whitened_rows_have_unit_covariance(spark):
    draw = np.random.default_rng(2)
    rows = (draw.normal(size=(700, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    table = [(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(0, rows[0].tolist(), "x")]
    vectors = whitening.usable(spark.createDataFrame(table, VECTOR))
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).collect()
    assert sorted(r.vec_id for r in found) == [0, *range(700)] and model.n == 701
    white = np.array([r.whitened for r in found])
    assert abs(np.cov(white.T, bias=True) - np.eye(6)).max() < 1e-9 and model.identity_error < 1e-9
    assert (np.diff(model.explained) <= 0).all() and model.explained.sum() == pytest.approx(1)
    levels = {i: [int(np.floor(64 * float(x))) + 10 ** 6 for x in r] for i, r in enumerate(rows)}
    sums = [sum(levels[r.vec_id][d] for r in found) for d in range(6)]
    assert all(int(r.deviation) == sum((701 * x - s) ** 2 for x, s in zip(levels[r.vec_id], sums)) for r in found)


def test_whitening_of_equal_rows_and_of_none(spark):
    for rows in ([], [(1, [1.0, 2.0], None)] * 3):
        vectors = whitening.usable(spark.createDataFrame(rows, VECTOR))
        found = whitening.whiten(vectors, whitening.fit(vectors)).collect()
        assert [r.whitened for r in found] == [[]] * len(rows)


def test_flat_dimensions_have_no_component(spark):
    rows = [(i, [float(i), 1.0, 2.0 * i], None) for i in range(50)]
    vectors = whitening.usable(spark.createDataFrame(rows, VECTOR))
    assert whitening.fit(vectors).projection.shape == (3, 1)
    assert vectors.select(F.size("embedding")).distinct().count() == 1
