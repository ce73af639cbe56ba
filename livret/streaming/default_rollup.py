"""The per-contract default roll-up maintained from a stream of events.

Events arriving in a landing folder are filtered to those in force at the
closing date (a stateless filter), flagged against the plan list (a
stream-static join) and aggregated per contract in update mode: the state
holds, per contract, the roll-up flags, month mask, first plan event and
the set of distinct events, so repeats change nothing and late or
out-of-order events update their contract.  Each micro-batch writes the
updated contracts' finished rows under ``batch=<id>`` (a replay rewrites
the same partition); the current roll-up is the newest row per contract.
State and progress live in the checkpoint, so a restart resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from livret.functions.dates import as_date
from livret.operators.defaults import ROLLUP_COLUMNS, finish_rollup, rollup_state

BATCH_COLUMN = "batch"


def _write_updates(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Written as a folder of its own, which states the columns even without rows.
        finish_rollup(batch).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    return write


def start_default_rollup(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         schema: StructType, code_list: DataFrame, d="2021-06-30",
                         available_now: bool = True) -> StreamingQuery:
    events = spark.readStream.schema(schema).parquet(landing)
    state = rollup_state(events, code_list, as_date(d))
    writer = (state.writeStream.outputMode("update").foreachBatch(_write_updates(target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rollup(spark: SparkSession, target: str) -> DataFrame:
    """The newest row of each contract."""
    df = spark.read.parquet(target)
    latest = df.groupBy("ID_CONTRACT").agg(
        F.max_by(F.struct(*[c for c in ROLLUP_COLUMNS if c != "ID_CONTRACT"]), BATCH_COLUMN).alias("_r"))
    return latest.select("ID_CONTRACT", "_r.*")
