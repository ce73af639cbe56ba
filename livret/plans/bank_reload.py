"""Validated full reload of the four bank tables.

1. **Stage**: each export is read under its declared schema and written
   as Parquet into a new version folder ``<root>/versions/<run id>/``;
   published data is never touched.
2. **Validate**: keys, references, NOT NULL and lengths
   (``operators.quality``) are checked on the staged tables.
3. **Publish** all four together or none: publishing creates one marker
   file ``<root>/published/<time>_<run id>``; readers take the newest
   marker.  Creating a file is atomic, so readers see the old four tables
   or the new four, never a mix.  When validation fails no marker is
   written, the previous version stays current and the staged folder of
   this run is removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.operators.quality import TABLES, violating_rows
from livret.sources.text import BANK_SCHEMAS, read_bank_export


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Run id of the published version, or None before the first publish."""
    jvm, p, fs = _fs(spark, f"{root.rstrip('/')}/published")
    if not fs.exists(p):
        return None
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
    return names[-1].split("_", 1)[1] if names else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{version}/{table}")


def bank_reload(spark: SparkSession, exports: dict[str, str], root: str) -> DataFrame:
    """Stage, validate and publish the four tables from export-dialect files
    (``exports`` maps table name to path).  Returns table_name, rows_read,
    violations and published per table."""
    run = f"{int(time.time() * 1000):015d}_{uuid.uuid4().hex}"
    run_id = run.split("_", 1)[1]
    stage = f"{root.rstrip('/')}/versions/{run_id}"
    for t in TABLES:
        read_bank_export(spark, exports[t], BANK_SCHEMAS[t]).write.mode("errorifexists").parquet(f"{stage}/{t}")
    staged = {t: spark.read.parquet(f"{stage}/{t}") for t in TABLES}
    flagged = violating_rows(staged)
    stats = []
    for t in TABLES:
        r = flagged[t].agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_bad")).alias("bad")).first()
        stats.append((t, int(r["n"]), int(r["bad"])))
    clean = all(bad == 0 for _, _, bad in stats)
    jvm, _, fs = _fs(spark, root)
    if clean:
        marker = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/published/{run}")
        fs.create(marker, False).close()
    else:
        fs.delete(jvm.org.apache.hadoop.fs.Path(stage), True)
    rows = [(t, n, bad, clean) for t, n, bad in stats]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, violations bigint, published boolean")
