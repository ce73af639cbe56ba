"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from livret.session import scratch_path


def staged(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage at a table that outlives executors, so a later stage never
    repeats the work above it and never sees another outcome of it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_fields(schema: StructType, more: str) -> StructType:
    """``schema`` followed by the columns that ``more`` declares."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
