"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits agree on whole blocks of bits, so they meet in
the shard of those blocks.  A shard's fingerprints form a BK-tree, whose children are
keyed by their distance to the parent, and each fingerprint follows only the edges
that can lead to others within the radius.

All trees together grow with the corpus, so they are not broadcast: each is built in
the task where its own fingerprints are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.llm.components import components
from livret.llm.staging import staged
from livret.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: A shard with more fingerprints is split by further bits.
TREE_SIZE = 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text; 0 without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A bit is set
    if it is set in more than half of the shingles' hashes.
    """
    import xxhash
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    set_in = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        set_in += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint's 64 bits, of every row; a null text has no words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py() or "", shingle_words) for t in batch["text"]),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return documents.select("doc_id", "text").mapInArrow(hashed, "doc_id bigint, code bigint")


def tree_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Positions of codes linked within ``radius``: enough pairs to connect all that are."""
    root = list(range(len(codes)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    children: list[dict[int, int]] = [{} for _ in codes]
    links = []
    for new in range(1, len(codes)):
        near, to_visit = [], [0]
        while to_visit:
            node = to_visit.pop()
            distance = (codes[node] ^ codes[new]).bit_count()
            if distance <= radius:
                near.append(node)
            to_visit += [child for key, child in children[node].items() if abs(key - distance) <= radius]
        node = 0
        while (child := children[node].setdefault((codes[node] ^ codes[new]).bit_count(), new)) != new:
            node = child
        for other in near:
            if top(other) != top(new):
                links.append((other, new))
                root[top(other)] = top(new)
    return links


def sub_masks(mask: int, radius: int) -> list[int]:
    """``mask`` with two of ``radius`` + 2 equal blocks of its free bits added, in every way.

    Codes that agree under ``mask`` and differ in at most ``radius`` bits agree under
    one of the results too.
    """
    free = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(1 << int(bit) for bit in block) for block in np.array_split(free, radius + 2)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def near_links(nodes: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that connect all codes within ``radius`` of each other.

    ``nodes`` has ``node`` and a distinct ``code``.  Shards over ``tree_size`` are split
    until so few bits are free that no shard can be larger.
    """
    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for shard in batch["members"].to_pylist():
                found = tree_links([m["code"] & (1 << 64) - 1 for m in shard], radius)
                pairs += [(shard[i]["node"], shard[j]["node"]) for i, j in found]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    masks, pending, links = {0}, nodes.withColumn("mask", F.lit(0).cast("bigint")), None
    while True:
        finer = {mask: sub_masks(mask, radius) for mask in masks}
        choice = F.create_map(*(F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x)) for mask, subs in
                                finer.items() for x in (signed(mask), [signed(s) for s in subs])))
        rows = pending.select("node", "code", F.explode(choice[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("bits", F.col("code").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "bits").count().where("count > 1")
        shards = staged(rows.join(sizes, ["mask", "bits"]), "shards")
        masks = {sub for subs in finer.values() for sub in subs}
        last = min(64 - mask.bit_count() for mask in masks) <= tree_size.bit_length() - 1
        found = (shards if last else shards.where(F.col("count") <= tree_size)) \
            .groupBy("mask", "bits").agg(F.collect_list(F.struct("node", "code")).alias("members")) \
            .select("members").mapInArrow(search, "a bigint, b bigint")
        links = found if links is None else links.union(found)
        pending = shards.where(F.col("count") > tree_size).select("node", "code", "mask").distinct()
        if last or pending.isEmpty():
            return links


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, those
    without words like any other; ``component_id`` is the smallest ``doc_id`` reachable.
    A row without ``doc_id`` joins the group of its fingerprint, if that has one, and has
    a null component otherwise.  Repeated rows stay; other columns are ignored.
    """
    coded = staged(fingerprints(documents, shingle_words), "fingerprints")
    nodes = staged(coded.groupBy("code").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "codes")
    groups = components(near_links(nodes, radius))
    of_code = staged(nodes.join(groups, "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id")), "groups")
    return coded.join(of_code, "code", "left").select("doc_id", "code", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``documents`` with only the smallest ``doc_id`` of each group of near duplicates.

    Rows without ``doc_id`` stay, since nothing can name them; rows that repeat a
    ``doc_id`` count as one document and stay or go together.
    """
    found = near_duplicates(documents, shingle_words, radius)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
