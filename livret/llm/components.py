"""Connected components of an edge list, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livret.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``links`` has two bigint columns, ``a`` and ``b``, in any order and with any
    repeats; rows with a null or with equal ends link nothing.  Each pass hangs every
    node under smaller neighbours until only stars are left, which takes a number of
    passes that grows with the logarithm of the largest component.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _state(edges)
    while True:
        around = edges.union(edges.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = (around.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        root = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(root, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(smaller.union(root).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Tells one set of edges from another."""
    code = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(code.cast("decimal(38,0)")), F.bit_xor(code)).first())
