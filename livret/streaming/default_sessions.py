"""Waves of default events per contract, kept up to date from a stream.

Two queries read the same landing folder, each with its own progress in the
checkpoint.  One sets aside the rows that were recorded too late, each different
row once.  The other keeps the set of events of every contract as state and
writes the sessions of the contracts that a micro-batch touches, under
``batch=<id>``.  An event can join two sessions into one however late it arrives,
so the state is never evicted by a watermark; it holds a few bytes an event.
A batch that is replayed after a stop rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from livret.operators.timelines import with_islands

GAP_DAYS = 90
DELAY_DAYS = 90
SESSIONS = "ID_CONTRACT string, DT_FIRST date, DT_LAST date, NB_EVENTS bigint"


def recorded_late(delay: int = DELAY_DAYS) -> Column:
    """Recorded more than ``delay`` days after the default started."""
    return F.coalesce(F.datediff("dt_record_start", "DT_DEFAULT_START") > delay, F.lit(False))


def sessions(events: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Sessions of events that each start less than ``gap`` days after the one before.
    Rows with equal contract, criterion and start are one event."""
    days = (events.select("ID_CONTRACT", "DEFAULT_CRITERION", "DT_DEFAULT_START").distinct()
            .groupBy("ID_CONTRACT", F.col("DT_DEFAULT_START").alias("_day")).agg(F.count(F.lit(1)).alias("_n")))
    return (with_islands(days, ["ID_CONTRACT"], "_day", "_day", apart=gap).groupBy("ID_CONTRACT", "_island")
            .agg(F.min("_day").alias("DT_FIRST"), F.max("_day").alias("DT_LAST"), F.sum("_n").alias("NB_EVENTS"))
            .drop("_island"))


def start_default_sessions(spark: SparkSession, landing: str, target: str, checkpoint: str, schema: StructType,
                           gap: int = GAP_DAYS, delay: int = DELAY_DAYS, available_now: bool = True) -> list[StreamingQuery]:
    """Start both queries; sessions go to ``<target>/sessions``, late rows to ``<target>/late``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.select("ID_CONTRACT", F.inline("_events"))
        sessions(events, gap).write.mode("overwrite").parquet(f"{target.rstrip('/')}/sessions/batch={batch_id}")

    arriving = lambda: spark.readStream.schema(schema).parquet(landing)
    states = (arriving().where(~recorded_late(delay)).groupBy("ID_CONTRACT")
              .agg(F.collect_set(F.struct("DEFAULT_CRITERION", "DT_DEFAULT_START")).alias("_events")))
    late = arriving().where(recorded_late(delay)).dropDuplicates()
    writers = [states.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", f"{checkpoint.rstrip('/')}/sessions"),
               late.writeStream.format("parquet").option("path", f"{target.rstrip('/')}/late")
               .option("checkpointLocation", f"{checkpoint.rstrip('/')}/late")]
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return [w.trigger(**trigger).start() for w in writers]


def current_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The sessions of each contract as its newest batch left them."""
    rows = spark.read.schema(f"{SESSIONS}, batch bigint").parquet(f"{target.rstrip('/')}/sessions")
    newest = rows.groupBy("ID_CONTRACT").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["ID_CONTRACT", "batch"]).drop("batch")


def late_events(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows set aside for review."""
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/late")
