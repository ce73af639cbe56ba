"""Reading the Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, stored as ``<name>.parquet`` (file or folder).

    Projections and filters applied later reach the Parquet scan, so callers
    select only what they use.
    """
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def scan_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default events as stored (a plain Parquet scan)."""
    return read_table(spark, folder, "default_event")
