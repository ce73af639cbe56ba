"""Row numbering inside groups that may be very large.

``row_number()`` over a window sends each whole group to one task.  Here the
rows are range-partitioned by the full order instead, so a large group is
spread over partitions; each part is numbered where it lies, and the sizes of
the group's earlier parts are added.  The result equals ``row_number()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livret.session import scratch_path


def ranged_row_number(df: DataFrame, partition_by: list[str], order_by: list[Column],
                      name: str = "row_number") -> DataFrame:
    """Add ``name`` = position of each row in its ``partition_by`` group under
    ``order_by``, which ends with a unique key.  NULL keys form a group.

    The parts are written to the shared folder, so that a task that is run
    again sees the same ones.
    """
    path = scratch_path(df.sparkSession, "ranked_rows")
    parts = df.repartitionByRange(*partition_by, *order_by).withColumn("_part", F.spark_partition_id())
    parts.write.parquet(path)
    parts = df.sparkSession.read.schema(parts.schema).parquet(path)
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy(*partition_by, "_part").orderBy(*order_by)))
    offsets = _offsets(parts, partition_by)
    same = [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in [*partition_by, "_part"]]
    return local.join(F.broadcast(offsets), same, "left").select(
        *df.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("int").alias(name))


def _offsets(parts: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a group in earlier parts (``_offset``), for each part that starts within a group.

    Parts follow the order of the groups, so only the last group of a part goes on in
    the next one.  Both broadcast tables have at most one row per part, however many rows there are.
    """
    cut = parts
    if partition_by:
        last = (parts.groupBy("_part").agg(F.max(F.struct(*partition_by)).alias("_last"))
                .select(*[F.col("_last")[k].alias(f"_l_{k}") for k in partition_by]).distinct())
        cut = parts.join(F.broadcast(last), [parts[k].eqNullSafe(last[f"_l_{k}"]) for k in partition_by], "left_semi")
    earlier = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return (cut.groupBy(*partition_by, "_part").agg(F.count(F.lit(1)).alias("_n"))
            .select(*[F.col(k).alias(f"_o_{k}") for k in [*partition_by, "_part"]], F.sum("_n").over(earlier).alias("_offset"))
            .where("_offset IS NOT NULL"))
