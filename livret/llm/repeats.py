"""Passages that recur across documents, found with Aho-Corasick automata and removed.

1. Every window of words picks the smallest hash among its phrases; equal windows pick the
   same one.  Phrases picked in two documents mark the windows worth comparing.
2. Those windows are hashed and grouped, which confirms the ones that start in several
   documents.  Neighbouring windows first seen in one document form a passage of it.
3. Documents are dealt to buckets, and each passage to the buckets where one of its phrases
   was picked.  A bucket compiles its passages into an automaton and streams its documents
   through it.  The windows around each hit are looked up by hash and compared word by word,
   however many passages share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.llm.staging import staged, with_fields
from livret.llm.words import mixed, pieces, word_codes
from livret.sources.tables import read_table

WINDOW_WORDS = 50
#: Long enough that texts with a phrase in common nearly always share a passage.
PHRASE_WORDS = 25
#: Text of one bucket, roughly; a worker holds one bucket at a time.
BUCKET_BYTES = 8_000_000
#: The filter of recurring phrases takes 32 MB at most.  Beyond some 30 million phrases it
#: lets more windows through to be compared; the result is the same.
MAX_FILTER_BITS = 28

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` codes."""
    size = max(1 << 16, 1 << int(len(codes)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(int(_BASE), size)[:len(codes)], dtype=np.uint64)])
    hashes = (sums[length:] - sums[:-length]) * _powers(int(_INVERSE), size)[:max(0, len(sums) - length)]
    return mixed(hashes)


def picked_phrases(codes: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """The smallest phrase hash within every window."""
    least, span, spans = run_hashes(codes, phrase), 1, window - phrase + 1
    while span * 2 <= spans:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    rest = spans - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Codes of all words, each text's number of words, and of each window its first word,
    its row and its place in the row."""
    codes, sizes = word_codes(texts)
    starts, counts = np.cumsum(sizes) - sizes, np.maximum(sizes - window + 1, 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return codes, sizes, starts[row] + place, row, place


def picked_in(documents: DataFrame, window: int, phrase: int) -> DataFrame:
    """``phrase``, ``doc_id`` and ``bucket`` of the phrases that the windows of each document pick."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for piece in pieces(whole["text"]):
                batch = whole.slice(piece.start, piece.stop - piece.start)
                codes, _, at, row, _ = _windows(batch["text"], window)
                picked = picked_phrases(codes, window, phrase)[at] if len(at) else np.zeros(0, np.uint64)
                new = np.ones(len(at), bool)
                new[1:] = (picked[1:] != picked[:-1]) | (row[1:] != row[:-1])
                rows = pa.array(row[new])
                yield pa.RecordBatch.from_arrays([pa.array(picked[new].view(np.int64)), batch["doc_id"].take(rows),
                                                  batch["bucket"].take(rows)], ["phrase", "doc_id", "bucket"])

    return documents.mapInArrow(phrases, "phrase bigint, doc_id bigint, bucket int")


def recurring_windows(documents: DataFrame, phrases: DataFrame, window: int, phrase: int) -> DataFrame:
    """Windows that start in several documents: ``doc_id`` and ``place`` of the first.

    ``phrases`` holds each ``phrase`` picked in several documents once.
    """
    bits = min(MAX_FILTER_BITS, max(16, (16 * phrases.count()).bit_length()))
    place = F.shiftrightunsigned("phrase", 64 - bits)
    filled = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(phrase, {64 - bits}) & 63 AS INT))")).alias("bits")).toArrow()
    known = np.zeros(1 << bits - 6, np.uint64)
    known[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    known = documents.sparkSession.sparkContext.broadcast(known)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for piece in pieces(whole["text"]):
                batch = whole.slice(piece.start, piece.stop - piece.start)
                codes, _, at, row, place = _windows(batch["text"], window)
                if not len(at):
                    continue
                picked = picked_phrases(codes, window, phrase)[at]
                bit = picked >> np.uint64(64 - bits)
                hit = (known.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                yield pa.RecordBatch.from_arrays([
                    pa.array(run_hashes(codes, window)[at[hit]].view(np.int64)), pa.array(picked[hit].astype(np.uint16).view(np.int16)),
                    batch["doc_id"].take(pa.array(row[hit])), pa.array(place[hit])], ["hash", "mark", "doc_id", "place"])

    # 80 bits tell windows apart.  A clash could only hide one, and its neighbours cover the same words.
    return (documents.mapInArrow(candidates, "hash bigint, mark smallint, doc_id bigint, place bigint").groupBy("hash", "mark")
            .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min_by("place", "doc_id").alias("place"))
            .where("first < last").select(F.col("first").alias("doc_id"), "place"))


def passages(documents: DataFrame, windows: DataFrame, window: int, phrase: int) -> DataFrame:
    """Neighbouring recurring windows of the document where they were first seen: its ``doc_id``, the first
    ``place``, their ``words`` and the ``phrases`` they pick."""
    by_document = windows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for piece in pieces(whole["text"]):
                rows, starts, texts = [], [], []
                for row in range(piece.start, piece.stop):
                    words, places = (whole["text"][row].as_py() or "").encode().split(), np.sort(whole["places"][row].values.to_numpy())
                    for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                        rows.append(row)
                        starts.append(run[0])
                        texts.append(b" ".join(words[run[0]:run[-1] + window]).decode())
                texts = pa.array(texts, pa.string())
                codes, _, at, row, _ = _windows(texts, window)
                picked = picked_phrases(codes, window, phrase)[at] if len(at) else np.zeros(0, np.uint64)
                ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    whole["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), texts,
                    pa.ListArray.from_arrays(ends, pa.array(picked.view(np.int64)))], ["doc_id", "place", "words", "phrases"])

    joined = by_document.join(documents.select("doc_id", "text"), "doc_id")
    return (joined.mapInArrow(cut, "doc_id bigint, place bigint, words string, phrases array<bigint>")
            .withColumn("phrases", F.array_distinct("phrases")))


def letters(codes: np.ndarray) -> str:
    """One of 64 letters for each word.

    Automata search the branches of a node one after the other, so few letters make them fast.
    """
    return ((codes >> np.uint64(58)).astype(np.uint8) + np.uint8(48)).tobytes().decode("ascii")


def _spread(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a stretch from one of ``starts`` to before its end."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def same_words(codes: np.ndarray, at: np.ndarray, others: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """Which windows, from ``at`` in ``codes`` and from ``places`` in ``others``, agree in every word.

    Neighbouring windows are compared as one stretch, so each word is looked at once.
    """
    if not len(at):
        return np.zeros(0, bool)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(places) != 1)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(at))) + window - 1
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    differ = codes[np.repeat(at[first], sizes) + step] != others[np.repeat(places[first], sizes) + step]
    before = np.concatenate([[0], np.cumsum(differ)])
    begin = np.arange(len(at)) + (np.cumsum(new) - 1) * (window - 1)
    return before[begin + window] == before[begin]


class Passages:
    """An automaton over phrases of known passages, and the windows that confirm its hits."""

    def __init__(self, first_ids: np.ndarray, words: pa.Array, window: int):
        import ahocorasick
        # A phrase of this many words starts often enough that every window holds a whole one.
        self.window, self.phrase = window, max(1, window // 4)
        self.automaton, total = ahocorasick.Automaton(), 0
        codes_of, hashes, places, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for piece in pieces(words):
            codes, counts, at, row, place = _windows(words[piece], window)
            codes_of.append(codes)
            hashes.append(run_hashes(codes, window)[at])
            places.append(total + at)
            ids.append(first_ids[piece][row])
            total += len(codes)
            spelled = letters(codes)
            step = window - self.phrase + 1
            chosen = place % step == 0
            starts, ends = at[chosen], np.cumsum(counts)[row[chosen]]
            # The last windows may hold only the phrase after that of the last chosen one.
            after = starts[starts + step + self.phrase <= ends] + step
            for start in np.concatenate([starts, after]).tolist():
                self.automaton.add_word(spelled[start:start + self.phrase], True)
        self.automaton.make_automaton()
        self.codes, hashes = np.concatenate(codes_of), np.concatenate(hashes)
        order = np.argsort(hashes)
        self.hashes, self.places, self.first_ids = hashes[order], np.concatenate(places)[order], np.concatenate(ids)[order]

    def covered(self, doc_ids: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which words of all texts, in a row, lie in a window of an earlier document's
        passage, and each text's number of words."""
        codes, counts, at, row, _ = _windows(texts, self.window)
        if not len(at) or not len(self.hashes):
            return np.zeros(len(codes), bool), counts
        # Stretches may reach into a neighbouring text; only windows inside one text are looked at.
        ends = np.fromiter((last for last, _ in self.automaton.iter(letters(codes))), np.int64) + 1
        near = _spread(np.maximum(ends - self.window, 0), ends - self.phrase + 1, len(codes))[at]
        at, row = at[near], row[near]
        hashes = run_hashes(codes, self.window)[at]
        order = np.argsort(hashes)  # sorted ones are found several times faster
        found = np.empty(len(at), np.int64)
        found[order] = np.minimum(np.searchsorted(self.hashes, hashes[order]), len(self.hashes) - 1)
        known = (self.hashes[found] == hashes) & (self.first_ids[found] < doc_ids[row])
        at, found = at[known], found[known]
        at = at[same_words(codes, at, self.codes, self.places[found], self.window)]
        return _spread(at, at + self.window, len(codes)), counts


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS,
                   bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``documents`` with ``kept`` (the words left, joined by spaces), ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` words that covers it also starts in a document
    with a smaller ``doc_id``.  A null text has no words; rows without ``doc_id`` keep all
    their words and take none from others; rows that share an id take none from each other.
    Columns named like the three added ones are replaced, and an empty table stays empty.
    """
    documents = documents.drop("kept", "n_words", "n_removed")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(int(size // bucket_bytes) + 1)).cast("int")
    named = documents.where("doc_id IS NOT NULL").select("doc_id", "text", bucket.alias("bucket"))
    picked = staged(picked_in(named, window, phrase), "picked_phrases")
    recurring = staged(picked.groupBy("phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                       .where("first < last").select("phrase"), "phrases")
    windows = staged(recurring_windows(named.drop("bucket"), recurring, window, phrase), "windows")
    found = staged(passages(named, windows, window, phrase), "passages")
    homes = picked.join(recurring, "phrase", "left_semi").select("phrase", "bucket").distinct()
    routes = found.select("doc_id", "place", F.explode("phrases").alias("phrase")).join(homes, "phrase").drop("phrase").distinct()
    dealt = found.join(routes, ["doc_id", "place"]).select("bucket", "doc_id", "words")
    fields = with_fields(documents.schema, "kept string, n_words bigint, n_removed bigint")

    names = documents.columns

    def clean(own: pa.Table, known: pa.Table) -> pa.Table:
        own = own.drop_columns("bucket").rename_columns(names)
        passages = Passages(known["doc_id"].to_numpy(), pa.array(known["words"].combine_chunks()), window)
        # Rows without an id come before all others, so they take nothing from them.
        ids = own["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        texts, kept, sizes, removed = own["text"].combine_chunks(), [], [], []
        for piece in pieces(texts):
            covered, counts = passages.covered(ids[piece], texts[piece])
            left = []
            for text, gone in zip(texts[piece], np.split(covered, np.cumsum(counts)[:-1])):
                words = (text.as_py() or "").encode().split()
                left.append(b" ".join(compress(words, (~gone).tolist()) if gone.any() else words))
                removed.append(int(gone.sum()))
            kept.append(pa.array(left, pa.binary()).cast(pa.string()))
            sizes += counts.tolist()
        added = [pa.chunked_array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
        return pa.table([*own.columns, *added], fields.names)

    # Prefixed, so that a column of the documents may be called like the bucket.
    own = documents.select(bucket.alias("bucket"), *[F.col(c).alias(f"own_{c}") for c in names])
    return own.groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInArrow(clean, fields)


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go, and a digest of those that stay."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
