"""Spelling variants: words one letter apart, grouped under their most frequent form.

1. The words of all texts are counted, first within each task.
2. Two words that differ by one letter have equal first or last halves, measured on the
   shorter one.  Words are dealt to shards by these halves; a half that very many words
   share is split into cells in which every two of its words still meet.
3. A shard indexes its words by bit sets, one for each position and letter, with a bit for
   every word.  A word is looked up letter by letter in all others at once: one set follows
   those without an error so far, two more those with one, of which the set for an extra
   letter reads the index one position further on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livret.llm.staging import staged

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as its variant.
RATIO = 2
#: Words of a shard, roughly; the bit sets of a task take some 10 MB for this many.
SHARD_WORDS = 4096
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000


def word_counts(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, with A-Z in lower case; a null text has none."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def passed_on():
            rows = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              ["word", "n"])
            found.clear()
            return rows

        for batch in batches:
            for text in batch["text"]:
                # Bytes are lower-cased in A-Z only.
                found.update(w for w in WORD.findall((text.as_py() or "").encode().lower().decode()) if len(w) >= min_length)
                if len(found) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    return (documents.select("text").mapInArrow(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_words(short: list[str], long: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``short`` are one letter from which of ``short`` + ``long``, as two arrays of positions.

    All words in ``short`` have the same length, those in ``long`` one letter more.
    """
    words, length = short + long, len(short[0])
    points = [np.frombuffer("".join(own).encode("utf-32-le"), "<u4").reshape(len(own), -1) for own in (short, long) if own]
    letters, codes = np.unique(np.concatenate([p.ravel() for p in points]), return_inverse=True)
    queries, longer = codes[:len(short) * length].reshape(-1, length), codes[len(short) * length:].reshape(-1, length + 1)
    slots = -(-len(words) // 64) * 64

    def packed(flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags, axis=-1, bitorder="little").view("<u8")

    def index(position: int) -> np.ndarray:
        """For every letter, the words that have it there."""
        flags = np.zeros((len(letters), slots), bool)
        if position < length:
            flags[queries[:, position], np.arange(len(short))] = True
        flags[longer[:, position], np.arange(len(short), len(words))] = True
        return packed(flags)

    is_word = np.arange(slots) < len(words)
    is_long = packed(is_word & (np.arange(slots) >= len(short)))
    exact = np.repeat(packed(is_word)[None], len(short), axis=0)
    replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
    here = index(0)
    for position in range(length):
        letter, after = queries[:, position], index(position + 1)
        same = here[letter]
        inserted = (inserted | exact) & after[letter]
        replaced = replaced & same | exact & ~same
        exact &= same
        here = after
    near = replaced & ~is_long | (inserted | exact) & is_long
    row, column = np.nonzero(near)
    hit, bit = np.nonzero(np.unpackbits(near[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[hit], column[hit] * 64 + bit


def near_pairs(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for every two different words one inserted, deleted or replaced letter apart,
    both ways round.  ``words`` has each ``word`` once."""
    half = lambda shorter: F.floor(shorter / 2).cast("int")
    keys = []
    for shorter in (F.length("word"), F.length("word") - 1):
        keys += [F.struct(shorter.alias("length"), F.lit(side).alias("side"), text.alias("half")) for side, text in (
            ("first", F.left("word", half(shorter))), ("last", F.right("word", half(shorter))))]
    dealt = words.select("word", F.explode(F.array(*keys)).alias("key")).where("key.length > 0")
    shards = int(4 * words.count() // SHARD_WORDS) + 1
    parts = F.ceil(F.col("count") / SHARD_WORDS).cast("int")
    sizes = dealt.groupBy("key").count().select("key", parts.alias("parts"))
    own, other = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.col("other")
    cell = (dealt.join(sizes, "key").select("word", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
            .select("word", F.col("key.length").alias("length"), F.pmod(
                F.xxhash64("key", F.least("own", other), F.greatest("own", other)), F.lit(shards)).cast("int").alias("shard")))

    def search(shard: pa.Table) -> pa.Table:
        by_length: dict[int, set[str]] = {}
        for word, length in zip(shard["word"].to_pylist(), shard["length"].to_pylist()):
            by_length.setdefault(length, set()).add(word)
        found = [[], []]
        for length, own in by_length.items():
            short, long = ([w for w in own if len(w) == n] for n in (length, length + 1))
            if short:
                everyone = pa.array(short + long, pa.string())
                one, near = (everyone.take(pa.array(at)) for at in near_words(short, long))
                found[0] += [one, near]
                found[1] += [near, one]
        return pa.table([pa.chunked_array(c, pa.string()) for c in found], ["word", "near"])

    return cell.groupBy("shard").applyInArrow(search, "word string, near string").distinct()


def spelling_variants(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Every word of the texts with its form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are those of ``min_length`` letters or more that occur ``min_count`` times.  The form is
    the near word that occurs most (of equals the first in code-point order), if it occurs ``ratio``
    times as often, else null; the root is where the forms lead.  Only ``text`` is read; texts
    without words and an empty table give no rows.
    """
    words = staged(word_counts(documents, min_length, min_count), "words")
    frequent = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_pairs(words).join(frequent, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    wins = -F.col("best.n") >= ratio * F.col("n")
    formed = staged(words.join(near, "word", "left").select(
        "word", F.when(wins, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(wins, -F.col("best.n")).alias("form_n")), "forms")
    # Forms grow in frequency, so chains are short; each pass doubles the steps taken.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
