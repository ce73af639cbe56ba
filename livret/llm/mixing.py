"""Mixing sources to target weights, by thresholds on a hash instead of a sort.

1. Each source gets its weight's share of all tokens, at most a few times its own size;
   what that leaves over is shared out again.
2. A source is taken whole as often as it fits its target.  For the rest its rows are
   counted by hash bucket, separately for each class of sizes, and the bucket is found
   in which the sum passes that class's part.  Only that bucket is counted again, by
   further bits of the hash, until it holds one hash.
3. Rows whose hash lies below the threshold are taken once more.  The rows on a
   threshold, one for each class, settle what is still missing, the largest first.

A higher target has higher thresholds, so a smaller mix lies within a larger one, but for
the rows on its thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livret.llm.staging import staged
from livret.operators.ranking import ranged_row_number
from livret.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: A source's target is at most this many times its size.
MOST = 3
WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 12
#: Size classes for each doubling of the size.
CLASSES = 4


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source``, its ``source_size``, ``place`` in code-point order (null last, from 1) and ``target``.

    ``weights`` repeat over the sources in that order.  Together the targets make up the size of
    all sources.
    """
    totals = ranged_row_number(sized.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")),
                               [], [F.asc_nulls_last("source")], "place")
    weight = F.get(F.lit(list(weights)), (F.col("place") - 1) % len(weights))
    totals = staged(totals.select("*", weight.alias("weight"), (F.col("source_size") * most).alias("cap")), "sources")
    # Sources reach their cap in the order of cap / weight; each pass raises the level of the others.
    level, full = 0.0, F.lit(False)
    while True:
        left = totals.agg(F.sum("source_size").alias("all"), F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)).alias("capped"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        raised = (left["all"] - left["capped"]) / left["weight"] if left["weight"] else level
        if raised <= level:
            break
        level = raised
        full = F.col("cap") <= F.col("weight") * level
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return totals.select("source", "source_size", "place", target.alias("target"))


def thresholds(rows: DataFrame) -> DataFrame:
    """Where to cut each ``place`` and ``class``: rows whose ``code`` is below ``below`` are in, those
    up to ``upto`` if ``included``.

    ``rows`` have a ``place``, ``class``, ``code`` (a hash of ``HASH_BITS`` bits), ``size`` and ``part``, the
    part of their place's size that is wanted, below 1.
    """
    group = ["place", "class"]
    cuts = rows.groupBy(*group).agg((F.sum("size") * F.max("part")).alias("missing")).withColumn("bucket", F.lit(0).cast("bigint"))
    in_order = Window.partitionBy(*group).orderBy("next")
    for bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        inside = rows.join(cuts.select(*group, "missing", "bucket"), group).where(F.shiftright("code", bits + BUCKET_BITS) == F.col("bucket"))
        sums = (inside.groupBy(*group, F.shiftright("code", bits).alias("next"))
                .agg(F.sum("size").alias("size"), F.max("missing").alias("missing"), F.min("code").alias("first"),
                     F.max("code").alias("last"))
                .withColumn("before", F.sum("size").over(in_order) - F.col("size")))
        passed = (F.col("before") <= F.col("missing")) & (F.col("before") + F.col("size") > F.col("missing"))
        cuts = staged(sums.where(passed).select(*group, (F.col("missing") - F.col("before")).alias("missing"),
                                                F.col("next").alias("bucket"), "size", "first", "last"), "thresholds")
        if cuts.where("first < last").isEmpty():
            break
    # At most one entry for each class of sizes.
    by_size = F.sort_array(F.collect_list(F.struct("size", "class", "first", "last")), asc=False)
    # The smallest row that no longer fits is taken too if that comes closer.
    settled = F.expr("""aggregate(rows, named_struct('left', missing, 'taken', CAST(array() AS array<int>), 'next', rows[0]), (s, r) ->
        IF(r.size <= s.left, named_struct('left', s.left - r.size, 'taken', array_append(s.taken, r.class), 'next', s.next),
                             named_struct('left', s.left, 'taken', s.taken, 'next', r)),
        s -> IF(s.next.size < 2 * s.left, array_append(s.taken, s.next.class), s.taken))""")
    return (cuts.groupBy("place").agg(by_size.alias("rows"), F.sum("missing").alias("missing"))
            .select("place", settled.alias("taken"), F.inline("rows"))
            .select(*group, F.col("first").alias("below"), F.col("last").alias("upto"),
                    F.array_contains("taken", F.col("class")).alias("included")))


def mix_sources(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST, key: str = "doc_id") -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``sized`` has a ``source`` (null is one too), a ``size`` (a null counts as 0) and a ``key``, whose hash
    decides: reruns agree, and rows with equal keys are taken together if their sizes are alike.
    Rows of size 0 are taken as often as their whole source.  A table without rows gives none.
    Other columns are kept, but for those named like the added ones.
    """
    sized = sized.drop("source_size", "target", "copies").withColumn("size", F.coalesce("size", F.lit(0)).cast("bigint"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sized, weights, most).select(
        F.col("source").alias("_source"), "source_size", "target", F.col("place").alias("_place"),
        F.floor(share).alias("_whole"), F.least(share - F.floor(share), F.lit(1 - 1e-12)).alias("_part"))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumns({
        "_class": F.floor(F.log2(F.when(F.col("size") > 0, F.col("size"))) * CLASSES).cast("int"),
        "_code": F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)})
    counted = rows.where("size > 0 AND _part > 0").selectExpr("_place place", "_class class", "_code code", "size", "_part part")
    cuts = thresholds(staged(counted, "sizes")).select(
        F.struct("place", "class").alias("_group"), F.struct("below", "upto", "included").alias("_cut"))
    once_more = (F.col("_code") < F.col("_cut.below")) | (F.col("_cut.included") & (F.col("_code") <= F.col("_cut.upto")))
    return (rows.join(cuts, (F.col("_place") == F.col("_group.place")) & (F.col("_class") == F.col("_group.class")), "left")
            .select(*sized.columns, "source_size", "target",
                    (F.col("_whole") + F.coalesce(once_more, F.lit(False)).cast("int")).cast("int").alias("copies")))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    documents = read_table(spark, folder, "documents")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = staged(documents.select("doc_id", "source", words.alias("size")), "word_counts")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
