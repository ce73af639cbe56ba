"""Repairing and merging dated intervals: one clean history per contract, and
default events joined into episodes.

Both jobs first reduce a contract to one row per start day, which map-side
partial aggregation does before any shuffle.  What is sorted within a contract
is then bounded by the days of the calendar, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livret.functions.dates import OPEN_END, as_date, month_end, month_number, month_number_of
from livret.operators.defaults import events_as_of
from livret.operators.temporal import CONTRACT_ATTRS, END, START


def nulls_last(columns: list[str]) -> list[Column]:
    """Struct fields that order ``columns`` by value, NULL last."""
    return [f for c in columns for f in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]


def contract_timeline(contract_version: DataFrame, attributes: list[str] = CONTRACT_ATTRS) -> DataFrame:
    """One row per contract and longest unbroken run of days with equal attributes.

    On each day the valid version with the latest start counts, then the one
    with the latest end, then the one with the smallest attributes (NULL last).
    A NULL end is open (9999-12-31); versions that do not end after their start
    are ignored, and days without a version stay gaps.  An empty table gives no
    rows, and the job leaves its own result as it is.
    """
    versions = contract_version.withColumn(END, F.coalesce(END, F.lit(OPEN_END))).where(F.col(END) > F.col(START))
    # Of the versions starting on a day only the longest can ever count.
    longest = F.struct((-F.unix_date(END)).alias("_longest"), *nulls_last(attributes))
    by_start = (versions.groupBy("id_ctr", START).agg(F.min(longest).alias("_v"))
                .select("id_ctr", F.struct(F.col(START).alias("first"), F.date_from_unix_date(-F.col("_v._longest")).alias("end"),
                                           F.struct(*[F.col(f"_v.{a}") for a in attributes]).alias("attributes")).alias("_v")))
    contracts = by_start.groupBy("id_ctr").agg(F.sort_array(F.collect_list("_v"), asc=False).alias("_vs"))
    days = F.array_distinct(F.concat(F.transform("_vs", lambda v: v["first"]), F.transform("_vs", lambda v: v["end"])))
    in_force = lambda day: F.get(F.filter("_vs", lambda v: (v["first"] <= day) & (v["end"] > day)), F.lit(0))
    changes = contracts.select("id_ctr", F.inline(F.transform(days, lambda day: F.struct(
        day.alias("_day"), in_force(day)["attributes"].alias("_now")))))
    by_day = Window.partitionBy("id_ctr").orderBy("_day")
    runs = (changes.withColumn("_before", F.lag("_now").over(by_day)).where(~F.col("_now").eqNullSafe(F.col("_before")))
            .withColumn("_end", F.lead("_day").over(by_day)).where(F.col("_now").isNotNull()))
    return runs.select("id_ctr", F.col("_day").alias(START), F.col("_end").alias(END), "_now.*")


def with_islands(df: DataFrame, keys: list[str], first: str, last: str, apart: int) -> DataFrame:
    """Add ``_island``: rows of a key get the same number while each starts less
    than ``apart`` days after the latest ``last`` before it.

    ``df`` holds one row per key and ``first`` day.
    """
    by_start = Window.partitionBy(*keys).orderBy(first)
    reached = F.max(last).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_new", F.coalesce(F.datediff(first, reached) >= apart, F.lit(True)).cast("int"))
            .withColumn("_island", F.sum("_new").over(by_start)).drop("_new"))


def default_episodes(default_event: DataFrame, d="2021-06-30") -> DataFrame:
    """Default events in force at d, joined into episodes: ID_CONTRACT, DT_START,
    DT_END (NULL while open) and NB_EVENTS.

    An event covers its start to its end, both included; an end that is NULL or
    after d is open and one before the start counts as the start.  Events that
    share a day, or follow on the next day, belong to one episode.
    """
    d = as_date(d)
    start, end = F.col("DT_DEFAULT_START"), F.col("DT_DEFAULT_END")
    last = F.when(end.isNull() | (end > F.lit(d)), F.lit(OPEN_END)).otherwise(F.greatest(start, end))
    days = (events_as_of(default_event, d).distinct().groupBy("ID_CONTRACT", "DT_DEFAULT_START")
            .agg(F.max(last).alias("_last"), F.count(F.lit(1)).alias("_n")))
    return (with_islands(days, ["ID_CONTRACT"], "DT_DEFAULT_START", "_last", apart=2)
            .groupBy("ID_CONTRACT", "_island")
            .agg(F.min("DT_DEFAULT_START").alias("DT_START"), F.max("_last").alias("_last"), F.sum("_n").alias("NB_EVENTS"))
            .select("ID_CONTRACT", "DT_START", F.when(F.col("_last") < F.lit(OPEN_END), F.col("_last")).alias("DT_END"),
                    "NB_EVENTS"))


def default_recoveries(default_event: DataFrame, panel: DataFrame, d="2021-06-30") -> DataFrame:
    """Every default episode with its exposure and what was paid since.

    EXPOSURE is the outstanding amount at the latest closing of the month the
    episode starts in; RECOVERED the payments of the later months, up to the
    one it ends in (d's while open).  The rate is NULL without an exposure.
    """
    d = as_date(d)
    episodes = (default_episodes(default_event, d)
                .withColumn("_from", month_number(F.col("DT_START")))
                .withColumn("_to", F.coalesce(month_number(F.col("DT_END")), F.lit(month_number_of(d)))))
    # Rows with the same contract, role and closing are copies: any value of theirs will do.
    closings = (panel.where((F.col("CD_ROLE") == "HOLDER") & (F.col("DT_CLOSING") <= F.lit(month_end(d))))
                .groupBy(F.col("ID_CONTRACT").alias("_contract"), "DT_CLOSING")
                .agg(F.max("AMT_OUTSTANDING_CTR").alias("_due"), F.max("AMT_MONTH_PAY_CTR").alias("_paid"))
                .withColumn("_month", month_number(F.col("DT_CLOSING"))))
    within = (F.col("ID_CONTRACT") == F.col("_contract")) & F.col("_month").between(F.col("_from"), F.col("_to"))
    at_start = F.col("_month") == F.col("_from")
    found = episodes.join(closings, within, "left").groupBy("ID_CONTRACT", "DT_START", "DT_END", "NB_EVENTS").agg(
        F.max_by("_due", F.when(at_start, F.col("DT_CLOSING"))).alias("EXPOSURE"),
        F.coalesce(F.sum(F.when(~at_start, F.col("_paid"))), F.lit(0)).cast("decimal(38,2)").alias("RECOVERED"))
    rate = F.when(F.col("EXPOSURE") > 0, F.col("RECOVERED").cast("double") / F.col("EXPOSURE").cast("double"))
    return found.select("*", rate.alias("RECOVERY_RATE"))


def contract_timeline_job(spark, folder):
    """The clean history of every contract of a data folder."""
    return contract_timeline(_read(spark, folder, "contract_version"))


def default_recoveries_job(spark, folder):
    """Default episodes and recoveries at 2021-06-30 from a data folder."""
    return default_recoveries(_read(spark, folder, "default_event"), _read(spark, folder, "risk_panel"))


def _read(spark, folder, name):
    from livret.sources.tables import read_table
    return read_table(spark, folder, name)
