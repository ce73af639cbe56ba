"""Near-duplicate vectors by search in a pruned neighbour graph.

Vectors with one label are dealt to the clusters whose centres they are most like, several each,
and each cluster is cut into blocks.  Every block links its vectors with their nearest ones, less
those that a nearer one already leads to; a vector's links from all its blocks are united.  Each
vector then searches the blocks of its clusters: from their medoids it follows links to ever
nearer vectors, and on from every vector within the threshold until no new one is.  What is found
is decided by exact cosine.  Only the number of links of each vector leaves a block, and as many
links as hold its groups together: neither grows with the square of a group.

Pairs made just alike enough tell how far the clusters must overlap, and a sample compared with
all vectors tells whether links were missed; clusters then overlap more and searches go wider.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.llm.components import components
from livret.llm.staging import staged, with_fields
from livret.sources.tables import read_table

THRESHOLD = 0.93
CLUSTER_SIZE = 1000
#: Labels with up to so many vectors are one cluster.
WHOLE = 20_000
#: Vectors that the cluster centres are fitted on, the fewest searched by brute force, and pairs made to set the overlap.
SAMPLE, AUDITED, MADE = 20_000, 200, 1000
#: Links that brute force should find; it takes more vectors, up to ``SAMPLE``, until it has.
AUDITED_LINKS = 50
RECALL = 0.97
#: Vectors of a cluster in one graph, which as many others search in one task.
BLOCK = 2048
#: Nearest vectors considered as neighbours, neighbours kept, and how much nearer a detour must be to replace a link.
CONSIDERED, DEGREE, DETOUR = 48, 24, 1.2
#: Links of each vector with any others, without which a search could not enter a group that only links within itself.
ACROSS = 3
#: Nearest vectors so far that a search goes on from, entries to a graph, and queries that travel together.
BEAM, MEDOIDS, TOGETHER = 32, 16, 64


def unit(vectors) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def holding_links(near: np.ndarray) -> np.ndarray:
    """As many pairs (row, column) set in ``near`` as connect all that it connects."""
    found, rows, columns = [np.zeros((0, 2), np.int64)], near.any(axis=1), near.any(axis=0)
    for first in np.flatnonzero(rows):
        waiting, rows[first] = [first] if rows[first] else [], False
        while waiting:
            row = waiting.pop()
            new = np.flatnonzero(near[row] & columns)
            columns[new] = False
            found.append(np.stack([np.full(len(new), row), new], axis=1))
            for column in new:
                more = np.flatnonzero(near[:, column] & rows)
                rows[more] = False
                found.append(np.stack([more, np.full(len(more), column)], axis=1))
                waiting.extend(more)
    return np.concatenate(found)


def pruned_links(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links, in both directions, between unit vectors and their nearest ones in different directions."""
    n = min(CONSIDERED, len(rows) - 1)
    sources = [np.repeat(np.arange(len(rows)), ACROSS)]
    targets = [np.random.default_rng(0).integers(len(rows), size=ACROSS * len(rows))]
    for first in range(0, len(rows) if n else 0, 128):
        own = np.arange(first, min(first + 128, len(rows)))
        alike = rows[own] @ rows.T
        alike[np.arange(len(own)), own] = -np.inf
        nearest = np.argpartition(-alike, n - 1, axis=1)[:, :n]
        nearest = np.take_along_axis(nearest, np.argsort(-np.take_along_axis(alike, nearest, 1), axis=1), 1)
        away = 1 - np.take_along_axis(alike, nearest, 1)
        between = 1 - rows[nearest] @ rows[nearest].transpose(0, 2, 1)
        open_, kept = np.ones(nearest.shape, bool), np.zeros(nearest.shape, bool)
        for j in range(n):
            kept[:, j] = open_[:, j] & (kept.sum(axis=1) < DEGREE)
            open_ &= ~(kept[:, j, None] & (DETOUR * between[:, j] <= away))
        row, column = np.nonzero(kept)
        sources.append(own[row])
        targets.append(nearest[row, column])
    one, other = np.concatenate(sources), np.concatenate(targets)
    return np.concatenate([one, other]), np.concatenate([other, one])


def medoids(rows: np.ndarray) -> np.ndarray:
    """Places of the vectors in the middle of up to ``MEDOIDS`` groups of ``rows``."""
    seeds = rows[np.random.default_rng(0).permutation(len(rows))[:MEDOIDS]]
    group = (rows @ seeds.T).argmax(axis=1)
    means = np.stack([rows[group == g].sum(axis=0) for g in np.unique(group)])
    return np.unique((means @ rows.T).argmax(axis=1))


def search_graph(queries: np.ndarray, rows: np.ndarray, links: tuple[np.ndarray, np.ndarray], threshold: float,
                 beam: int, same: bool) -> np.ndarray:
    """Which ``rows`` each query finds within ``threshold``, as a matrix.

    ``same`` says that the queries are the rows, so that each also starts from its own
    place.  With a ``beam`` of all rows, all are compared.
    """
    near, (sources, targets) = np.zeros((len(queries), len(rows)), bool), links
    entries = medoids(rows) if beam < len(rows) else np.arange(len(rows))
    for first in range(0, len(queries), TOGETHER):
        own = queries[first:first + TOGETHER]
        fresh = np.union1d(entries, np.arange(first, first + len(own))) if same else entries
        alike = np.full((len(own), len(rows)), -2.0)
        seen, followed = np.zeros((2, len(rows)), bool)
        while len(fresh):
            seen[fresh] = True
            alike[:, fresh] = own @ rows[fresh].T
            if seen.all():
                break
            least = np.minimum(np.partition(alike, -beam, axis=1)[:, -beam], threshold)
            follow = (alike >= least[:, None]).any(axis=0) & seen & ~followed
            followed |= follow
            reached = np.zeros(len(rows), bool)
            reached[targets[follow[sources]]] = True
            fresh = np.flatnonzero(reached & ~seen)
        near[first:first + TOGETHER] = alike >= threshold
    return near


def cluster_centres(sample: pd.DataFrame, counts: dict, threshold: float, rounds: int = 6) -> dict:
    """Centres of each ``part`` (label and length of the vectors), at most one per ``CLUSTER_SIZE`` vectors.

    Of centres within ``threshold`` of each other one is kept, so that near copies stay together.
    """
    centres = {}
    for part, own in sample.groupby("part"):
        rows = unit(own["embedding"])
        wanted = -(-counts[part] // CLUSTER_SIZE) if counts[part] > WHOLE else 1
        found = rows[np.random.default_rng(0).permutation(len(rows))[:wanted]]
        for _ in range(rounds):
            nearest = (rows @ found.T).argmax(axis=1)
            sums = np.zeros_like(found)
            np.add.at(sums, nearest, rows)
            sizes = np.linalg.norm(sums, axis=1, keepdims=True)
            found = np.where(sizes > 1e-12, sums / np.maximum(sizes, 1e-12), found)
        apart = found[:1]
        for centre in found[1:]:
            if (apart @ centre).max() < threshold:
                apart = np.vstack([apart, centre])
        centres[part] = apart
    return centres


def needed_overlap(rows: np.ndarray, centres: np.ndarray, threshold: float) -> int:
    """Nearest clusters a vector must be in so that ``RECALL`` of the pairs that just link share one.

    The pairs are made: from a row towards another one, up to where their cosine is ``threshold``.
    Rows that are more alike than that are a pair themselves.
    """
    if len(centres) == 1:
        return 1
    draw = np.random.default_rng(1)
    one, other = rows[draw.integers(len(rows), size=(2, MADE))]
    alike = np.einsum("ij,ij->i", one, other)[:, None]
    away = other - alike * one
    length = np.linalg.norm(away, axis=1, keepdims=True)
    made = threshold * one + np.sqrt(1 - threshold ** 2) * away / np.maximum(length, 1e-12)
    other = np.where(alike >= threshold, other, made)
    needed = []
    for a, b in zip(one, other):
        ranks = [np.argsort(np.argsort(-(centres @ v), kind="stable")) for v in (a, b)]
        needed.append(np.maximum(*ranks).min() + 1)
    return int(np.quantile(needed, RECALL, method="higher"))


def near_links(vectors: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Links between vectors with equal ``part`` and a cosine of ``threshold`` or more.

    ``vectors`` has distinct ``vec_id``, ``part``, ``embedding`` and ``copies``, all usable.  Returns
    ``vec_id`` and ``others`` (the copies of all vectors it links with) of every linked vector, and
    pairs ``a``, ``b`` that connect each group of linked vectors.
    """
    spark = vectors.sparkSession
    spread = vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
    sample = spread.limit(SAMPLE).toPandas()
    sampled = spark.createDataFrame([(p,) for p in sample["part"].unique().tolist()], "part string")  # at most SAMPLE rows
    counts = dict(map(tuple, vectors.join(F.broadcast(sampled), "part", "left_semi").groupBy("part").count().collect()))
    fitted = cluster_centres(sample, counts, threshold)
    centres = spark.sparkContext.broadcast(fitted)
    overlaps = {part: needed_overlap(unit(own["embedding"]), fitted[part], threshold) for part, own in sample.groupby("part")}

    audited, true = AUDITED, _brute_force(vectors, sample[:AUDITED], threshold)
    while true["others"].sum() < AUDITED_LINKS and audited < len(sample):
        audited *= 10
        true = _brute_force(vectors, sample[:audited], threshold)
    beam = BEAM
    while True:
        found = _searched(vectors, centres, overlaps, threshold, beam)
        others = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("others").alias("others"))
        hit = (others.join(F.broadcast(spark.createDataFrame(true[["vec_id"]], "vec_id bigint")), "vec_id", "left_semi")
               .agg(F.sum("others")).first()[0] or 0)
        whole = beam > 2 * BLOCK and all(overlaps[p] >= len(fitted[p]) for p in fitted)
        if hit >= RECALL * true["others"].sum() or whole:
            return others, found.where("b IS NOT NULL").select("a", "b")
        overlaps, beam = {part: 2 * overlap for part, overlap in overlaps.items()}, 4 * beam


def _brute_force(vectors: DataFrame, audited: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``vec_id`` and ``others`` of the audited vectors that link with any vector."""
    queries = vectors.sparkSession.sparkContext.broadcast(
        {p: (own["vec_id"].to_numpy(), unit(own["embedding"])) for p, own in audited.groupby("part")})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own in batch.groupby("part"):
                if part in queries.value:
                    ids, rows = queries.value[part]
                    near = (rows @ unit(own["embedding"]).T >= threshold) & (ids[:, None] != own["vec_id"].to_numpy())
                    linked = near.any(axis=1)
                    yield pd.DataFrame({"vec_id": ids[linked], "others": near[linked] @ own["copies"].to_numpy()})

    return (vectors.mapInPandas(compare, "vec_id bigint, others bigint").groupBy("vec_id")
            .agg(F.sum("others").alias("others")).toPandas())


def _searched(vectors: DataFrame, centres, overlaps: dict, threshold: float, beam: int) -> DataFrame:
    """Rows ``a``, null, ``others`` count links of ``a``; rows ``a``, ``b``, null hold groups together."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own in batch.groupby("part"):
                found = centres.value.get(part)
                if found is None:  # too few vectors to be in the sample
                    yield own.assign(clusters=[[0]] * len(own))
                    continue
                n = min(overlaps[part], len(found))
                nearest = np.argpartition(-(unit(own["embedding"]) @ found.T), n - 1, axis=1)[:, :n]
                yield own.assign(clusters=list(nearest))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["vec_id"].to_numpy()
        sources, targets = pruned_links(unit(block["embedding"]))
        order = np.argsort(sources, kind="stable")
        lists = np.split(ids[targets[order]], np.searchsorted(sources[order], np.arange(1, len(ids))))
        return pd.DataFrame({"vec_id": ids, "neighbours": lists})

    def search(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        _, cluster, low, high = key
        one, two = cell[cell["block"] == low], cell[cell["block"] == high]
        rows, columns = unit(one["embedding"]) if len(one) else None, unit(two["embedding"]) if len(two) else None
        if rows is None or columns is None:
            return pd.DataFrame({"a": [], "b": [], "others": []})
        places = pd.Index(two["vec_id"]).get_indexer(np.concatenate(two["neighbours"].to_list()))
        sources = np.repeat(np.arange(len(two)), two["neighbours"].str.len())
        links = sources[places >= 0], places[places >= 0]
        near = search_graph(rows, columns, links, threshold, beam, low == high)
        if low == high:
            near |= near.T
            np.fill_diagonal(near, False)
        one, two, near = one[near.any(axis=1)], two[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
        if near.size:
            # A pair that shares several clusters counts in the first of them.
            dealt = [np.stack(side["clusters"]) for side in (one, two)]
            earlier = np.intersect1d(*dealt)
            earlier = earlier[earlier < cluster]
            shared = [np.stack([(side == c).any(axis=1) for c in earlier], axis=1).astype(np.float32)
                      for side in dealt] if len(earlier) else None
            if shared:
                near &= shared[0] @ shared[1].T == 0
        ids, others = one["vec_id"].to_numpy(), near @ two["copies"].to_numpy()
        if low != high:
            ids, others = np.append(ids, two["vec_id"]), np.append(others, one["copies"].to_numpy() @ near)
        i, j = holding_links(near).T
        return pd.concat([pd.DataFrame({"a": ids, "others": others})[others > 0].astype({"others": "Int64"}),
                          pd.DataFrame({"a": one["vec_id"].to_numpy()[i], "b": two["vec_id"].to_numpy()[j]}).astype({"b": "Int64"})])

    dealt = staged(vectors.mapInPandas(deal, with_fields(vectors.schema, "clusters array<int>")), "clusters")
    placed = dealt.withColumn("cluster", F.explode("clusters"))
    blocks = placed.groupBy("part", "cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = placed.join(blocks, ["part", "cluster"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    graph = (placed.select("part", "cluster", "block", "vec_id", "embedding").groupBy("part", "cluster", "block")
             .applyInPandas(link, "vec_id bigint, neighbours array<bigint>")
             .groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    # Every block is searched by every other block of its cluster, and by itself, in a task's worth of rows.
    cells = (placed.join(staged(graph, "vector_graph"), "vec_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return staged(cells.select("part", "cluster", "low", "high", "block", "vec_id", "embedding", "copies", "clusters", "neighbours")
                  .groupBy("part", "cluster", "low", "high").applyInPandas(search, "a bigint, b bigint, others bigint"),
                  "near_links")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Only vectors with equal labels are compared.  A row links with nothing if its label,
    ``vec_id`` or vector is null, or if the vector is empty, zero or holds a null or a value that is
    not finite.  Equal vectors are compared once and counted as often as they occur.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
                        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    part = F.when(usable, F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string")))
    rows = rows.withColumn("part", part)
    classes = staged(rows.where("part IS NOT NULL").groupBy("part", "embedding")
                     .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    others, links = near_links(classes, threshold)
    groups = components(links).withColumnRenamed("node", "vec_id")
    known = staged(classes.join(others, "vec_id", "left").join(groups, "vec_id", "left").select(
        "part", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")), "vector_groups")
    found = rows.join(known, ["part", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
