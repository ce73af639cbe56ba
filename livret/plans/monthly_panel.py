"""Publishing one closing month of the raw panel as a partition.

The month's rows are cleaned (closing date moved to the month end, copies
and rows equal after that change counted once) and written as the
``DT_CLOSING=<month end>`` partition of the published panel: a rerun replaces
that month only, even by no rows, and other months stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import as_date, in_month, month_end


def clean_month(panel: DataFrame, d="2021-06-30") -> DataFrame:
    """Rows of d's month with DT_CLOSING at the month end, each distinct row
    once, columns and types as in the input."""
    d = as_date(d)
    cols = panel.columns
    rows = panel.where(in_month(F.col("DT_CLOSING"), d)).withColumn("DT_CLOSING", F.last_day("DT_CLOSING"))
    return rows.distinct().select(*cols)


def publish_month(panel: DataFrame, target: str, d="2021-06-30") -> None:
    """Write (or replace) d's partition of the published panel at ``target``."""
    rows = clean_month(panel, d).drop("DT_CLOSING")
    rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/DT_CLOSING={month_end(as_date(d))}")


def read_month(spark, target: str, d="2021-06-30", columns: list[str] | None = None) -> DataFrame:
    """d's partition of the published panel (partition pruning on the path)."""
    d = as_date(d)
    df = spark.read.parquet(target).where(F.col("DT_CLOSING") == F.lit(d))
    return df.select(*columns) if columns else df


def monthly_panel_snapshot_job(spark, folder, target: str | None = None, d="2021-06-30"):
    """Publish d's month of the folder's panel and return the partition."""
    from livret.session import scratch_path
    from livret.sources.tables import read_table
    panel = read_table(spark, folder, "risk_panel")
    target = target or scratch_path(spark, "published_panel")
    publish_month(panel, target, d)
    return read_month(spark, target, d, panel.columns)
