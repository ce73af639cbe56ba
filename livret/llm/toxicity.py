"""Toxicity scores from a convolutional text classifier.

Each word is described by how often it occurs in toxic and in other texts.  Filters over
one, two and three neighbouring words slide over the whole text, and the strongest answer of
each filter decides.  All labelled documents count: Spark counts their words once, and the
filters are then learned in rounds, in which every task goes once through its share of the
documents and the changes are averaged.  What a task sends back is a few hundred numbers,
however many words there are.  The network then scores every document where it lies.  Only
the text is an input of a score; the language merely chooses the threshold from which a
document is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.llm.words import pieces
from livret.sources.tables import read_table

BUCKETS = 1 << 16
DIMENSIONS = 4
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Labelled documents that one task learns.
SHARE = 16_384
#: The filter of labelled documents takes 32 MB at most.  Beyond some 30 million labels it
#: lets more documents through to be joined; the result is the same.
MAX_FILTER_BITS = 28
#: Toxic documents of a language that set its threshold; with fewer it keeps the common one.
LEAST_POSITIVE = 20
THRESHOLD = 0.5
#: Labelled documents are dealt to so many parts; a text is learned with what the other parts say about its words.
PARTS = 4
#: Texts of average toxicity that are added to those of each word, so that rare words say little.
PRIOR_TEXTS = 3
GAP = max(WIDTHS) - 1
#: Text hashed together, roughly.  Its words take many times as much memory, which a worker then keeps.
PIECE_BYTES = 500_000


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts in a row, and where each text starts.

    Every text is followed by empty places, so no filter spans two texts.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN\pM]+", " ")
    words = pc.ascii_split_whitespace(plain)
    distinct = words.flatten().dictionary_encode()
    hashed = np.array([zlib.crc32(w.encode()) % BUCKETS if w else BUCKETS for w in distinct.dictionary.to_pylist()], np.int32)
    ends = words.offsets.to_numpy() - words.offsets[0].as_py()
    flat = np.insert(hashed[distinct.indices.to_numpy()], np.repeat(ends[1:], GAP), BUCKETS)
    return flat, ends[:-1] + GAP * np.arange(len(ends) - 1)


def describe_words(counts: np.ndarray) -> np.ndarray:
    """``DIMENSIONS`` numbers for each word, from the ``counts`` (2 x words) of other and of toxic texts with it.

    They say how the odds of a toxic text change with the word, how sure that is, and how
    common the word is.  The last word stands for empty places and gets zeros; every text has it.
    """
    clean, toxic = counts.astype(np.float64)
    n = clean + toxic
    share = np.clip(toxic[:-1].sum() / max(n[:-1].sum(), 1), 1e-3, 1 - 1e-3)
    odds = np.log((toxic + PRIOR_TEXTS * share) / (clean + PRIOR_TEXTS * (1 - share))) - np.log(share / (1 - share))
    sure = 2 * np.tanh((toxic - share * n) / np.sqrt(share * (1 - share) * n + 1) / 4)
    common = np.log((n + 1) / (n[-1] + 1)) / 4
    described = np.stack([odds, sure, common, np.ones_like(n)], axis=1).astype(np.float32)
    described[-1] = 0
    return described


@dataclass
class TextNetwork:
    """What is known of each word, and the learned weights in a row."""
    words: np.ndarray
    weights: np.ndarray

    @staticmethod
    def parts(weights: np.ndarray) -> list[np.ndarray]:
        """Views of the filters by width, their bias, the output weights and the prior."""
        n = FILTERS * len(WIDTHS)
        shapes = [*[(w, DIMENSIONS, FILTERS) for w in WIDTHS], (n,), (n,), (1,)]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), shapes)]

    @classmethod
    def start(cls, words: np.ndarray, share: float, seed: int = 0) -> TextNetwork:
        """Random filters; ``share`` of the texts are toxic."""
        rng = np.random.default_rng(seed)
        net = cls(words, np.zeros(FILTERS * (DIMENSIONS * sum(WIDTHS) + 2 * len(WIDTHS)) + 1, np.float32))
        *filters, _, output, prior = cls.parts(net.weights)
        for weights in filters:
            weights[:] = rng.normal(0, 1 / np.sqrt(DIMENSIONS * len(weights)), weights.shape)
        output[:] = 0.5
        share = np.clip(share, 1e-3, 1 - 1e-3)
        prior[:] = np.log(share / (1 - share))
        return net

    def answers(self, words: np.ndarray) -> list[np.ndarray]:
        """Each width's filters at each place."""
        *filters, _, _, _ = self.parts(self.weights)
        stacked = np.concatenate([weight for weights in filters for weight in weights], axis=1)
        parts = self.words[words] @ stacked  # every filter's part for each word, before they are shifted and added
        out, at = [], 0
        for width in WIDTHS:
            total = parts[:, at:at + FILTERS].copy()
            for i in range(1, width):
                total[:-i] += parts[i:, at + i * FILTERS:at + (i + 1) * FILTERS]
            out.append(total)
            at += width * FILTERS
        return out

    def scores(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0)
        strongest = np.concatenate([np.maximum.reduceat(a, starts) for a in self.answers(words)], axis=1)
        bias, output, prior = self.parts(self.weights)[-3:]
        return _sigmoid(np.maximum(strongest + bias, 0) @ output + prior)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -30, 30)))


def learn(net: TextNetwork, squares: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, seed: int,
          batch: int = 32, rate: float = 0.05) -> None:
    """Show hashed texts (with their empty places) once to the network, by AdaGrad on the log loss.

    ``squares`` are the sums of squared slopes.
    """
    *filters, bias, output, prior = net.parts(net.weights)
    order = np.random.default_rng(seed).permutation(len(texts))
    for chosen in np.array_split(order, -(-len(order) // batch)):
        words = np.concatenate([texts[i] for i in chosen])
        ends = np.cumsum([len(texts[i]) for i in chosen])
        starts = ends - [len(texts[i]) for i in chosen]
        answers = net.answers(words)
        place = [np.array([a[s:e].argmax(axis=0) + s for s, e in zip(starts, ends)]) for a in answers]
        strongest = np.concatenate([np.take_along_axis(a, p, 0) for a, p in zip(answers, place)], axis=1)
        active = strongest + bias
        hidden = np.maximum(active, 0)
        error = (_sigmoid(hidden @ output + prior) - labels[chosen]).astype(np.float32)
        back = error[:, None] * output * (active > 0)
        slopes = []
        for k, (weights, p) in enumerate(zip(filters, place)):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            seen = [net.words[words[np.minimum(p + i, len(words) - 1)]] for i in range(len(weights))]
            slopes.append(np.stack([np.einsum("bf,bfd->df", own, s) for s in seen]))
        slopes += [back.sum(axis=0), error @ hidden, error.sum(keepdims=True)]
        for weights, square, slope in zip([*filters, bias, output, prior], net.parts(squares), slopes):
            square += slope ** 2
            weights -= rate * slope / np.sqrt(square)


def _packed(words: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: the last ones are nearly all zero, so a shuffle compresses them away."""
    return words.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(w.as_py(), np.uint8).reshape(4, -1).T.copy().view("<i4")[:, 0] for w in batch["words"])


def count_words(rows: DataFrame) -> np.ndarray:
    """How many texts have each word, by part of the documents and label (``PARTS`` x 2 x words)."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                words = [np.unique(text) for text in _texts(batch)]
                kind = 2 * batch["part"].to_numpy() + (batch["toxic"].to_numpy() > 0)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(words), pa.int32()),
                                                  pa.array(np.repeat(kind, [len(w) for w in words]), pa.int32())], ["word", "kind"])

    found = (rows.select("words", "part", "toxic").mapInArrow(distinct, "word int, kind int")
             .groupBy("word", "kind").agg(F.count("word").alias("n")).toArrow())  # at most a few MB, whatever the corpus
    counts = np.zeros((2 * PARTS, BUCKETS + 1), np.int64)
    counts[found["kind"].to_numpy(), found["word"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(PARTS, 2, BUCKETS + 1)


def train(rows: DataFrame, counts: np.ndarray, parts: list[int], shown: int = 40_000) -> TextNetwork:
    """The network after 4 to 8 rounds over all ``rows`` (``words``, ``part``, ``toxic``) of these ``parts``, about ``shown`` texts or more.

    A round starts every task from the same weights, which then move by the mean change of
    all texts.  What a text itself adds to the ``counts`` of its words would give its label
    away, so while it is learned its words are described by the other parts alone.
    """
    own = counts[parts].sum(axis=0)
    total = own[:, BUCKETS].sum()
    net = TextNetwork.start(describe_words(own), own[1, BUCKETS] / total)
    others = np.concatenate([describe_words(own - counts[part] * (part in parts)) for part in range(PARTS)])
    others = rows.sparkSession.sparkContext.broadcast(others)  # a few MB, whatever the corpus
    state = np.stack([net.weights, np.full_like(net.weights, 1e-2)])
    for turn in range(min(8, max(4, shown // total))):
        def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, toxic = [], []
            for batch in batches:
                texts += [text + part * (BUCKETS + 1) for text, part in zip(_texts(batch), batch["part"].to_pylist())]
                toxic += batch["toxic"].to_pylist()
            if texts:
                after = state.copy()
                learn(TextNetwork(others.value, after[0]), after[1], texts, np.array(toxic, np.float32), turn)
                change = len(texts) * (after.astype(np.float64) - state)
                yield pa.RecordBatch.from_arrays([pa.array([change.reshape(-1)])], ["change"])

        found = (rows.where(F.col("part").isin(parts)).select("words", "part", "toxic")
                 .mapInArrow(changes, "change array<double>").toArrow())  # some KB for each share of documents
        # fsum gives the same whatever the order of the tasks.
        change = np.array([fsum(c) for c in zip(*found["change"].to_pylist())]) / total
        state = (state + change.reshape(state.shape)).astype(np.float32)
    others.unpersist()
    return TextNetwork(net.words, state[0].copy())


def learned(doc_id) -> F.Column:
    """Whether a document's label may be learned; the others are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(False))


def labelled_words(documents: DataFrame, labels: DataFrame, tasks: int) -> DataFrame:
    """``documents`` that have a label, with their hashed ``words`` in place of the text, dealt to ``tasks``.

    Texts are hashed where they lie, and only those that a filter of the labelled ids lets
    through, so no text is shuffled; the join then drops the few without a label.
    """
    bits = min(MAX_FILTER_BITS, max(16, (16 * labels.count()).bit_length()))
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("bigint")), 64 - bits).alias("place")
    filled = labels.select(place).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toArrow()
    known = np.zeros(1 << bits - 6, np.int64)
    known[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    known = documents.sparkSession.sparkContext.broadcast(known)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            at = whole["place"].to_numpy()
            labelled = np.flatnonzero(known.value[at >> 6] >> (at & 63) & 1)
            for piece in pieces(whole["text"], PIECE_BYTES):
                first, last = np.searchsorted(labelled, [piece.start, piece.stop])
                if first < last:
                    batch = whole.take(pa.array(labelled[first:last]))
                    words, starts = word_buckets(batch["text"])
                    parts = [_packed(p) for p in np.split(words, starts[1:])]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(parts, pa.binary())],
                                                     ["doc_id", "lang", "words"])

    words = (documents.select(F.col("doc_id").cast("bigint"), F.coalesce("lang", F.lit("")).alias("lang"), "text", place)
             .mapInArrow(hashed, "doc_id bigint, lang string, words binary"))
    return words.repartition(tasks, "doc_id").join(labels.repartition(tasks, "doc_id"), "doc_id")


def fit(documents: DataFrame, labels: DataFrame, share: int = SHARE, hold_out: bool = True) -> tuple[TextNetwork, dict[str, float]]:
    """The network and each language's threshold, from all labelled documents.

    Each task learns about ``share`` of them.  Labels that are null or without a document
    are not used, nor are those held out, unless ``hold_out`` is false.  Without labels the
    network gives every text the same score.
    """
    usable = labels.where(F.col("toxic").isNotNull() & (learned(F.col("doc_id")) if hold_out else F.lit(True)))
    usable = usable.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
    # Repeated rows of a document stay in one part.
    part = F.crc32(F.concat(F.lit("threshold "), F.col("doc_id").cast("string")).cast("binary")) % PARTS
    rows = (labelled_words(documents, usable, -(-usable.count() // share) or 1).withColumn("part", part.cast("int"))
            .sortWithinPartitions("doc_id", "toxic", "words").persist(StorageLevel.DISK_ONLY))
    try:
        counts = count_words(rows)
        if not counts.any():
            net = TextNetwork.start(describe_words(counts[0]), 0)
            output, prior = net.parts(net.weights)[-2:]
            output[:], prior[:] = 0, -5
            return net, {}
        return train(rows, counts, list(range(PARTS))), _thresholds(rows, counts)
    finally:
        rows.unpersist()


def _thresholds(rows: DataFrame, counts: np.ndarray) -> dict[str, float]:
    """The threshold that best tells a language's documents apart (highest F1; of equals
    the one nearest to the common threshold), for languages with enough toxic ones.

    All documents count: each half is scored by a network that has learned only the other.
    """
    toxic = {r.lang: r.n for r in rows.groupBy("lang").agg(F.sum("toxic").alias("n")).where(F.col("n") >= LEAST_POSITIVE).collect()}
    halves = [list(range(half, PARTS, 2)) for half in range(2)]
    if not toxic or any(not counts[half].any() for half in halves):
        return {}

    def scored(half: list[int], other: list[int]) -> DataFrame:
        model = rows.sparkSession.sparkContext.broadcast(train(rows, counts, other))

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [model.value.scores(text, np.zeros(1, np.int64))[0] for text in _texts(batch)]
                yield pa.RecordBatch.from_arrays([batch["lang"], batch["toxic"], pa.array(found, pa.float64())],
                                                 ["lang", "toxic", "score"])

        return (rows.where(F.col("part").isin(half) & F.col("lang").isin(list(toxic))).select("lang", "toxic", "words")
                .mapInArrow(scores, "lang string, toxic int, score double"))

    tried = sorted((np.arange(1, 20) / 20).tolist(), key=lambda t: abs(t - THRESHOLD))
    above = [F.col("score") >= t for t in tried]
    found = (scored(*halves).union(scored(*halves[::-1])).groupBy("lang")
             .agg(F.array(*[F.sum(F.when(a, F.col("toxic")).otherwise(0)) for a in above]).alias("hits"),
                  F.array(*[F.count_if(a) for a in above]).alias("taken")).collect())
    return {r.lang: tried[int(np.argmax(2 * np.array(r.hits) / (np.array(r.taken) + toxic[r.lang])))] for r in found}


def score_documents(documents: DataFrame, net: TextNetwork, thresholds: dict[str, float]) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) of the whole text and ``rejected``.

    A null text counts as empty; repeated rows and all columns stay, but for a
    ``toxicity`` or ``rejected`` of the input, which is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(net)  # a few MB, whatever the corpus

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        found = [model.value.scores(*word_buckets(texts[first:first + 256])) for first in range(0, len(texts), 256)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    limit = F.lit(THRESHOLD)
    for lang, threshold in thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return documents.withColumn("toxicity", toxicity("text")).withColumn("rejected", F.col("toxicity") >= limit)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, with whether its label was held out."""
    documents = read_table(spark, folder, "documents")
    scored = score_documents(documents, *fit(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (~learned(F.col("doc_id"))).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "rejected")
