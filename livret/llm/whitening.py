"""Whitening of embeddings from exact integer sums.

1. Components are rounded down to levels, whole numbers.  A task takes some rows at a time,
   shifts each dimension to start at 0 and packs every bit of it across the rows into words.
   The product sum of two dimensions is then a weighted count of bits that both have set.
   A dimension of ones beside the others gives their sums and the number of rows.
2. The sums of all tasks are centred as integers, so the covariance loses nothing to rounding
   before its eigenvectors are taken.
3. Every row is projected on them and scaled to unit variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.llm.staging import with_fields
from livret.sources.tables import read_table

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
BLOCK_ROWS = 4096


def levels(vectors: pa.Array, scale: int = SCALE, offset: int = OFFSET) -> np.ndarray:
    """The components of each vector, scaled, rounded down and shifted."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(len(vectors), -1) + offset


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bits of non-negative numbers, packed across rows: one word row for each bit and column."""
    bits = max(1, int(rows.max()).bit_length())
    flags = np.zeros((bits, rows.shape[1], -(-len(rows) // 64) * 64), bool)
    for bit in range(bits):
        flags[bit, :, :len(rows)] = (rows.T >> bit) & 1
    return np.packbits(flags, axis=-1, bitorder="little").view("<u8")


def product_sums(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers of any size."""
    low = rows.min(axis=0)
    planes = bit_planes(rows - low)
    bits, columns, _ = planes.shape
    # Up to here the weighted counts fit 64 bits.
    kind = np.int64 if 2 * bits + len(rows).bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], kind)
    sums = np.zeros((columns, columns), object)
    for bit in range(bits):
        for column in range(columns):
            both = np.bitwise_count(planes[bit, column] & planes).sum(axis=-1, dtype=np.int64)
            sums[column] += (weights @ both.astype(kind)).astype(object) << bit
    low, part = low.astype(object), (rows - low).sum(axis=0).astype(object)
    return sums + np.outer(low, part) + np.outer(part, low) + len(rows) * np.outer(low, low)


@dataclass
class Whitening:
    """What the rows of ``fit`` have in common: their number, the ``sums`` of their levels, the scaled
    eigenvectors in columns and what part of the variance each explains."""
    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has the usual length (the shortest of equally usual ones) and only
    finite components."""
    length = vectors.where("embedding IS NOT NULL").agg(F.mode(F.size("embedding"), True)).first()[0]
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") == F.lit(length)) & finite)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows; ``vectors`` are ``usable``.

    Directions without variance have no component, so equal rows, or none, give none at all.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                rows = levels(batch["embedding"].slice(first, BLOCK_ROWS))
                sums = sums + product_sums(np.hstack([rows, np.ones((len(rows), 1), np.int64)]))
        if np.ndim(sums):
            one, other = np.triu_indices(len(sums))
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int32()), pa.array(other, pa.int32()), pa.array(
                sums[one, other].tolist(), pa.decimal128(38, 0))], ["one", "other", "total"])

    # One row for each two dimensions, however many vectors there are.
    found = (vectors.select("embedding").mapInArrow(scatter, "one int, other int, total decimal(38,0)")
             .groupBy("one", "other").agg(F.sum("total").alias("total")).collect())
    if not found:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    size = max(r.other for r in found)
    sums = np.zeros((size + 1, size + 1), object)
    for r in found:
        sums[r.one, r.other] = sums[r.other, r.one] = int(r.total)
    n, total = sums[size, size], sums[size, :size]
    centred = n * sums[:size, :size] - np.outer(total, total)
    covariance = np.array([[int(v) / (n * n) for v in row] for row in centred], np.float64)
    values, directions = np.linalg.eigh(covariance)
    kept = np.flatnonzero(values > size * np.finfo(float).eps * max(values[-1], 0.0))[::-1][:components]
    projection = directions[:, kept] / np.sqrt(values[kept])
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, total.tolist(), projection, values[kept] / np.trace(covariance) if len(kept) else np.zeros(0), float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, and ``deviation``: the squared distance of the levels, times n, from
    their sums, exactly.  ``vectors`` are ``usable``; columns named like the two are replaced."""
    vectors = vectors.drop("whitened", "deviation")
    fields = with_fields(vectors.schema, "whitened array<double>, deviation decimal(38,0)")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, object)
        mean = np.array([s / model.n for s in model.sums])
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = levels(batch["embedding"])
            whitened = (rows - mean) @ model.projection
            # In 64 bits where all steps surely fit.
            largest = max(model.n * int(np.abs(rows).max()), rows.shape[1] * int(model.n * np.abs(rows - mean).max() + 1) ** 2)
            exact = np.int64 if largest < 1 << 62 else object
            apart = model.n * rows.astype(exact) - sums.astype(exact)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, whitened.ravel()), pa.array(
                (apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0))], fields.names)

    return vectors.mapInArrow(project, fields)


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings, one row each."""
    vectors = usable(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    model = fit(vectors)
    rows = whiten(vectors, model).select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
                                         F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at"))
    return rows.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                       "deviation", "whitened", explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
