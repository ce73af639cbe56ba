"""Streaming ingestion of the monthly panel into closing-month partitions.

Files arriving in a landing folder are read as a stream.  Each micro-batch
moves closing dates to their month end, removes repeats within the batch
and rows already published (grouped with the published partitions of the
batch's months only), and writes the rest as partitions
``DT_CLOSING=<month end>/batch=<id>`` with dynamic partition overwrite.

Exactly once: a replayed batch id rewrites its own partitions and never
compares against itself, so a stop at any point followed by a restart from
the checkpoint loses nothing and writes nothing twice.  The published data
is the de-duplication state, so no unbounded streaming state is kept and
late rows for an old month are still checked against that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from livret.sources.registry import path_exists

BATCH_COLUMN = "batch"
PUBLISHED_COLUMN = "_published"


def _publish_batch(target: str, schema: StructType):
    columns, published = schema.names, StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("DT_CLOSING", F.last_day("DT_CLOSING")).select(*columns)
        marked = rows.withColumn(PUBLISHED_COLUMN, F.lit(False))
        if path_exists(spark, target):
            months = [r[0] for r in rows.select("DT_CLOSING").distinct().collect()]
            if not months:
                return
            # A write that was stopped may have left a folder without files.
            old = (spark.read.schema(published).parquet(target)
                   .where(F.col("DT_CLOSING").isin(months) & (F.col(BATCH_COLUMN) < batch_id))
                   .select(*columns, F.lit(True).alias(PUBLISHED_COLUMN)))
            marked = marked.union(old)
        elif rows.isEmpty():  # the first load needs no list of its months, which takes a scan
            return
        # One grouping drops repeats within the batch and rows that are already published.
        fresh = marked.groupBy(*columns).agg(F.max(PUBLISHED_COLUMN).alias(PUBLISHED_COLUMN)).where(~F.col(PUBLISHED_COLUMN))
        # Rows of a month come together, or every task would write a small file for each month.
        (fresh.select(*columns, F.lit(batch_id).alias(BATCH_COLUMN)).hint("rebalance", "DT_CLOSING")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("DT_CLOSING", BATCH_COLUMN).parquet(target))
    return write


def start_panel_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       schema: StructType, max_files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it processes what
    has landed and stops."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    stream = reader.parquet(landing)
    writer = (stream.writeStream.foreachBatch(_publish_batch(target, schema))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The published panel: every ingested row once, input column order.
    Nothing is published before the first row has arrived."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(target)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
