"""Sinks: Parquet (whole or by partition), fixed-width text and delimited
files with stable names."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions
    present in ``df`` (dynamic partition overwrite); other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


# --- fixed-width text ----------------------------------------------------------------

# Layout of the client export: (column, width, alignment, pad character).
CLIENT_FIXED_WIDTH = [
    ("no_client", 12, "right", "0"),
    ("nom", 45, "left", " "),
    ("email", 45, "left", " "),
    ("commentaire", 255, "left", " "),
]


def fixed_width_lines(df: DataFrame, layout, keep: list[str] | None = None) -> DataFrame:
    """Add ``line`` (the padded record, NULL when rejected) and ``rejected``.

    Widths count characters.  A NULL value is written as spaces of its width.
    A row with any value longer than its width is rejected, never cut.
    """
    pieces, too_long = [], []
    for name, width, align, pad in layout:
        text = F.col(name).cast("string")
        padded = F.lpad(text, width, pad) if align == "right" else F.rpad(text, width, pad)
        pieces.append(F.coalesce(padded, F.lit(" " * width)))
        too_long.append(F.coalesce(F.char_length(text) > width, F.lit(False)))
    rejected = too_long[0]
    for t in too_long[1:]:
        rejected = rejected | t
    keep = keep if keep is not None else []
    return df.select(*keep, F.when(~rejected, F.concat(*pieces)).alias("line"),
                     rejected.alias("rejected"))


def write_fixed_width(lines: DataFrame, path: str, max_files: int = 10) -> int:
    """Write the accepted lines into at most ``max_files`` text files,
    replacing ``path``, and return how many rows were rejected.
    ``repartition`` keeps the upstream work parallel; only the final write is
    narrowed to ``max_files`` tasks."""
    (lines.where(~F.col("rejected")).select("line").repartition(max_files)
     .write.mode("overwrite").text(path))
    return lines.where("rejected").count()


# --- delimited files with stable names --------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_named_csv(df: DataFrame, path: str, prefix: str, single_file: bool = False) -> list[str]:
    """Write ``df`` as CSV with a header into ``path`` and name the part
    files ``<prefix>_00000.csv``, ``<prefix>_00001.csv``, ... in the order of
    the parts.  Replaces what ``path`` held.  Returns the file names.

    With ``single_file`` the rows are gathered into one part; use it only
    for outputs one task can write.
    """
    spark = df.sparkSession
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)
    jvm, root, fs = _fs(spark, path)
    parts = sorted(str(s.getPath().getName()) for s in fs.listStatus(root)
                   if str(s.getPath().getName()).startswith("part-"))
    names = []
    for i, part in enumerate(parts):
        name = f"{prefix}_{i:05d}.csv"
        fs.rename(jvm.org.apache.hadoop.fs.Path(root, part), jvm.org.apache.hadoop.fs.Path(root, name))
        names.append(name)
    return names


def file_row_counts(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Data lines per written CSV file (header excluded)."""
    df = spark.read.option("header", "true").csv(f"{path.rstrip('/')}/{pattern}")
    return (df.groupBy(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows")))


def stringify_rows(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``fields``: the row's values as text for export, NULL and the exact
    text ``null`` written as empty."""
    def text(c: str) -> Column:
        t = F.col(c).cast("string")
        return F.coalesce(F.when(t != F.lit("null"), t), F.lit(""))
    return df.select(key, F.array(*[text(c) for c in columns]).alias("fields"))


# --- jobs over a data folder ----------------------------------------------------------
# Each ``<name>_job(spark, folder)`` reads the tables it needs from ``folder`` (stored as
# ``<table>.parquet``) and applies ``<name>`` with its default parameters (closing date
# 2021-06-30 where one applies).

def sink_fixed_width_job(spark, folder, target: str | None = None, max_files: int = 10):
    """Export the clients as fixed-width lines (at most ``max_files`` files)
    and return every client with its line or its rejection."""
    from livret.session import scratch_path
    from livret.sources.tables import read_table
    lines = fixed_width_lines(read_table(spark, folder, "client"), CLIENT_FIXED_WIDTH, keep=["no_client"])
    rejected = write_fixed_width(lines, target or scratch_path(spark, "fixed_width"), max_files)
    if rejected:
        log.warning("%d clients were not exported: a value is longer than its field", rejected)
    return lines


def sink_named_csv_job(spark, folder, target: str | None = None, prefix: str = "compte"):
    """Export the accounts as named CSV files; one row per written file."""
    from livret.session import scratch_path
    from livret.sources.tables import read_table
    target = target or scratch_path(spark, "named_csv")
    names = write_named_csv(read_table(spark, folder, "compte"), target, prefix)
    written = spark.createDataFrame([(n,) for n in names], "file_name string")
    counts = file_row_counts(spark, target, f"{prefix}_*.csv")
    return written.join(counts, "file_name", "left").select("file_name", F.coalesce("rows", F.lit(0)).alias("rows"))


def stringify_rows_job(spark, folder):
    from livret.sources.tables import read_table
    return stringify_rows(read_table(spark, folder, "client"), "no_client",
                          ["no_client", "nom", "email", "commentaire"])


def sink_parquet_job(spark, folder, target: str | None = None):
    """Write the accounts as Parquet (replacing the target) and read them back."""
    from livret.session import scratch_path
    from livret.sources.tables import read_table
    target = target or scratch_path(spark, "parquet_sink")
    write_parquet(read_table(spark, folder, "compte"), target)
    return spark.read.parquet(target)
