"""Default events: per-event flags, the per-contract roll-up at a closing
date, the latest-default sequence and the monthly movements, and their
attachment to the closing rows.

Events in force at ``d`` are the distinct ``default_event`` rows recorded as
of d (``dt_record_start <= d`` and ``dt_record_end > d`` or NULL) whose
default started on or before d.  Criteria compare exactly: case and spaces
matter and a NULL criterion matches no list.

Event order within a contract: start date, then criterion (NULL first),
then end date (NULL last).  The roll-up is one ``groupBy`` on the contract:
partial aggregates for the flags and the month mask, and one sorted
``collect_set`` of whole events for the ordered lists and the post-plan
count (the set also removes exact repeats).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import as_date, in_month, month_end, month_number, month_number_of, month_start
from livret.functions.numbers import flag
from livret.operators.referentials import closing_rows, lookups_of

PLAN_LIST = "TOP_PLAN"
INCIDENTS = ("RET30UTP", "REPR")
EVENT_COLUMNS = ["ID_CONTRACT", "DEFAULT_CRITERION", "DT_DEFAULT_START", "DT_DEFAULT_END",
                 "dt_record_start", "dt_record_end"]


def events_as_of(default_event: DataFrame, d) -> DataFrame:
    """Events recorded as of d whose default started by d (duplicates kept;
    callers de-duplicate where counts depend on it)."""
    d = F.lit(as_date(d))
    rec_end = F.col("dt_record_end")
    return default_event.where((F.col("dt_record_start") <= d) & (rec_end.isNull() | (rec_end > d))
                               & (F.col("DT_DEFAULT_START") <= d)).select(*EVENT_COLUMNS)


def _with_plan_flag(events: DataFrame, code_list) -> DataFrame:
    plan = lookups_of(code_list).plan
    return (events.join(plan, F.col("DEFAULT_CRITERION") == F.col("_plan_code"), "left").drop("_plan_code")
            .withColumn("_is_plan", F.coalesce(F.col("_is_plan"), F.lit(False))))


def _instant(d: dt.date) -> Column:
    end = F.col("DT_DEFAULT_END")
    return end.isNull() | (end > F.lit(d))


def _meets_month(d: dt.date, back: int = 0) -> Column:
    """[start, end or open] intersects the month ``back`` months before d's."""
    end = F.col("DT_DEFAULT_END")
    return ((F.col("DT_DEFAULT_START") <= F.lit(month_end(d, back)))
            & (end.isNull() | (end >= F.lit(month_start(d, back)))))


def _month_mask(d: dt.date) -> Column:
    """Bit i-1 set when the event touches month M-i, i = 1..12."""
    bits = [F.when(_meets_month(d, i), F.lit(1 << (i - 1))).otherwise(F.lit(0)) for i in range(1, 13)]
    total = bits[0]
    for b in bits[1:]:
        total = total + b
    return total


def default_flags(default_event: DataFrame, code_list: DataFrame, d="2021-06-30") -> DataFrame:
    """Per distinct event in force at d: plan, instant default at d and
    default during d's month."""
    d = as_date(d)
    ev = _with_plan_flag(events_as_of(default_event, d).distinct(), code_list)
    return ev.select("ID_CONTRACT", "DEFAULT_CRITERION", "DT_DEFAULT_START", "DT_DEFAULT_END",
                     flag(F.col("_is_plan")).alias("TOP_PLAN_EVT"),
                     flag(_instant(d)).alias("TOP_DEF_INST"),
                     flag(_meets_month(d)).alias("TOP_DEF_MONTH"))


def _order_key(x: Column) -> Column:
    return F.struct(x["DT_DEFAULT_START"], x["DEFAULT_CRITERION"], x["_end_open"], x["DT_DEFAULT_END"])


def rollup_state(events: DataFrame, code_list: DataFrame, d) -> DataFrame:
    """The per-contract aggregate behind the roll-up (also the state of the
    streaming roll-up): flags, month mask, first plan event and the sorted
    set of distinct events."""
    d = as_date(d)
    ev = _with_plan_flag(events_as_of(events, d), code_list)
    ev = ev.withColumn("_end_open", F.col("DT_DEFAULT_END").isNull())
    event = F.struct("DT_DEFAULT_START", "DEFAULT_CRITERION", "_end_open", "DT_DEFAULT_END",
                     "dt_record_start", "dt_record_end", "_is_plan")
    agg = ev.groupBy("ID_CONTRACT").agg(
        F.max(flag(_instant(d))).alias("TOP_DEF_INSTANTANE"),
        F.max(flag(F.col("_is_plan"))).alias("TOP_PLAN"),
        F.max(flag(_meets_month(d))).alias("TOP_DEFAUT"),
        F.bit_or(_month_mask(d)).alias("_mask"),
        F.collect_set(event).alias("_events"))
    return agg


ROLLUP_COLUMNS = ["ID_CONTRACT", "TOP_DEF_INSTANTANE", "TOP_PLAN", "TOP_DEFAUT", "ALL_DEFAULT_CRITERION",
                  "ALL_DT_DEFAULT_START", "DT_DEFAULT_END", "NB_DEF_L12M_CTR", "NB_EVT_S_RE_INC"]


def finish_rollup(agg: DataFrame) -> DataFrame:
    """Roll-up columns from ``rollup_state``."""
    agg = agg.withColumn("_events", F.array_sort("_events"))
    agg = agg.withColumn("_first_plan", F.try_element_at(F.transform(
        F.filter("_events", lambda x: x["_is_plan"]), lambda x: _order_key(x)), F.lit(1)))
    incidents = F.size(F.filter(
        "_events", lambda x: x["DEFAULT_CRITERION"].isin(list(INCIDENTS))
        & F.col("_first_plan").isNotNull() & (_order_key(x) > F.col("_first_plan"))))
    return agg.select(
        "ID_CONTRACT", "TOP_DEF_INSTANTANE", "TOP_PLAN", "TOP_DEFAUT",
        F.transform("_events", lambda x: x["DEFAULT_CRITERION"]).alias("ALL_DEFAULT_CRITERION"),
        F.transform("_events", lambda x: x["DT_DEFAULT_START"]).alias("ALL_DT_DEFAULT_START"),
        F.element_at("_events", -1)["DT_DEFAULT_END"].alias("DT_DEFAULT_END"),
        F.bit_count("_mask").cast("int").alias("NB_DEF_L12M_CTR"),
        incidents.cast("int").alias("NB_EVT_S_RE_INC"))


def default_rollup(default_event: DataFrame, code_list: DataFrame, d="2021-06-30") -> DataFrame:
    """One row per contract with events in force at d."""
    return finish_rollup(rollup_state(default_event, code_list, d))


def default_months(default_event: DataFrame, d="2021-06-30") -> DataFrame:
    """Per contract: how many of the 12 months before d's month an event
    touches (overlaps and repeats count once)."""
    d = as_date(d)
    ev = events_as_of(default_event, d)
    return (ev.groupBy("ID_CONTRACT").agg(F.bit_or(_month_mask(d)).alias("_mask"))
            .select("ID_CONTRACT", F.bit_count("_mask").cast("int").alias("NB_DEF_L12M_CTR")))


def post_plan_incidents(default_event: DataFrame, code_list: DataFrame, d="2021-06-30") -> DataFrame:
    return default_rollup(default_event, code_list, d).select("ID_CONTRACT", "NB_EVT_S_RE_INC")


DEFAULT_FLAG_COLUMNS = ["TOP_DEF_INSTANTANE", "TOP_PLAN", "TOP_DEFAUT", "NB_DEF_L12M_CTR"]


def attach_defaults(panel: DataFrame, default_event: DataFrame, code_list: DataFrame,
                    d="2021-06-30") -> DataFrame:
    """Closing rows (distinct contract, client, role) with their contract's
    roll-up; flags are 0 for contracts without events."""
    d = as_date(d)
    left = panel.where(in_month(F.col("DT_CLOSING"), d)).select("ID_CONTRACT", "ID_CLT_EXPO", "CD_ROLE").distinct()
    roll = default_rollup(default_event, code_list, d).select("ID_CONTRACT", *DEFAULT_FLAG_COLUMNS, "DT_DEFAULT_END")
    out = left.join(roll, "ID_CONTRACT", "left")
    return out.select("ID_CONTRACT", "ID_CLT_EXPO", "CD_ROLE",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in DEFAULT_FLAG_COLUMNS],
                      "DT_DEFAULT_END")


def default_sequence(default_event: DataFrame, d="2021-06-30") -> DataFrame:
    """Per contract: months since its latest default started (CD_REF_MOMENT)
    and whether that default is still uncured at d (TOP_NON_CURE).  Among
    defaults starting the same day an open one is taken."""
    d = as_date(d)
    ev = events_as_of(default_event, d)
    latest = ev.groupBy("ID_CONTRACT").agg(F.max(F.struct(
        "DT_DEFAULT_START", F.col("DT_DEFAULT_END").isNull().alias("_open"), "DT_DEFAULT_END")).alias("_l"))
    return latest.select(
        "ID_CONTRACT",
        (F.lit(month_number_of(d)) - month_number(F.col("_l.DT_DEFAULT_START"))).cast("int").alias("CD_REF_MOMENT"),
        flag(F.col("_l._open") | (F.col("_l.DT_DEFAULT_END") > F.lit(d))).alias("TOP_NON_CURE"))


def with_default_sequence(closing: DataFrame, default_event: DataFrame, d="2021-06-30") -> DataFrame:
    seq = default_sequence(default_event, d)
    return (closing.join(seq, "ID_CONTRACT", "left")
            .withColumn("TOP_NON_CURE", F.coalesce(F.col("TOP_NON_CURE"), F.lit(0))))


def with_defaults(closing: DataFrame, default_event: DataFrame, code_list: DataFrame,
                  d="2021-06-30") -> DataFrame:
    """Closing rows with TOP_DEFAUT and TOP_PLAN (0 without events), and the
    latest-default sequence."""
    roll = default_rollup(default_event, code_list, d).select("ID_CONTRACT", "TOP_DEFAUT", "TOP_PLAN",
                                                              "TOP_DEF_INSTANTANE", "NB_DEF_L12M_CTR",
                                                              "NB_EVT_S_RE_INC")
    filled = ["TOP_DEFAUT", "TOP_PLAN", "TOP_DEF_INSTANTANE", "NB_DEF_L12M_CTR", "NB_EVT_S_RE_INC"]
    seq = default_sequence(default_event, d)
    df = closing.join(roll, "ID_CONTRACT", "left").join(seq, "ID_CONTRACT", "left")
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in filled + ["TOP_NON_CURE"] else F.col(c)
                       for c in df.columns])


def lgd_default_scope(df: DataFrame) -> Column:
    """In scope of the defaulted-exposure model: a known default moment and
    either a default at closing or an uncured default."""
    return flag(F.col("CD_REF_MOMENT").isNotNull() & ((F.col("TOP_DEFAUT") == 1) | (F.col("TOP_NON_CURE") == 1)))


def monthly_movements(panel: DataFrame, d="2021-06-30", months: int = 12) -> DataFrame:
    """Per (contract, client, role): the total and the largest monthly sum
    of financing movements over the ``months`` months ending with d's.
    A movement is MVT_OUTSTANDING + MVT_CASH_FINANCING, a NULL part counting
    as 0, NULL when both are NULL; copies of a row count once."""
    d = as_date(d)
    rows = (panel.where((F.col("DT_CLOSING") >= F.lit(month_start(d, months - 1)))
                        & (F.col("DT_CLOSING") <= F.lit(month_end(d))))
            .select("ID_CONTRACT", "ID_CLT_EXPO", "CD_ROLE", "DT_CLOSING", "MVT_OUTSTANDING", "MVT_CASH_FINANCING")
            .distinct())
    a, b = F.col("MVT_OUTSTANDING"), F.col("MVT_CASH_FINANCING")
    mvt = F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    monthly = (rows.withColumn("_m", month_number(F.col("DT_CLOSING")))
               .groupBy("ID_CONTRACT", "ID_CLT_EXPO", "CD_ROLE", "_m").agg(F.sum(mvt).alias("_s")))
    return monthly.groupBy("ID_CONTRACT", "ID_CLT_EXPO", "CD_ROLE").agg(
        F.sum("_s").cast("decimal(38,2)").alias("MVT_FIN_TOT_CLT"),
        F.max("_s").cast("decimal(38,2)").alias("MAX_MT_FIN_L12M_CLT"))


def with_movements(closing: DataFrame, panel: DataFrame, d="2021-06-30") -> DataFrame:
    """Closing rows with their movements: equal contract (the join key, so
    the contract partitioning of both sides is reused), client (NULL never
    matches) and role (checked on the matched rows)."""
    mv = monthly_movements(panel, d).select(
        F.col("ID_CONTRACT").alias("_mc"), F.col("ID_CLT_EXPO").alias("_ml"), F.col("CD_ROLE").alias("_mr"),
        "MVT_FIN_TOT_CLT", "MAX_MT_FIN_L12M_CLT")
    same = F.coalesce((F.col("ID_CLT_EXPO") == F.col("_ml")) & (F.col("CD_ROLE") == F.col("_mr")), F.lit(False))
    return closing.join(mv, (F.col("ID_CONTRACT") == F.col("_mc")) & same, "left").drop("_mc", "_ml", "_mr")


# --- jobs over a data folder ----------------------------------------------------------
# Each ``<name>_job(spark, folder)`` reads the tables it needs from ``folder`` (stored as
# ``<table>.parquet``) and applies ``<name>`` with its default parameters (closing date
# 2021-06-30 where one applies).

def _read(spark, folder, name):
    from livret.sources.tables import read_table
    return read_table(spark, folder, name)


def default_flags_job(spark, folder):
    return default_flags(_read(spark, folder, "default_event"), _read(spark, folder, "code_list"))


def default_months_job(spark, folder):
    return default_months(_read(spark, folder, "default_event"))


def post_plan_incidents_job(spark, folder):
    return post_plan_incidents(_read(spark, folder, "default_event"), _read(spark, folder, "code_list"))


def default_rollup_job(spark, folder):
    return default_rollup(_read(spark, folder, "default_event"), _read(spark, folder, "code_list"))


def attach_defaults_job(spark, folder):
    return attach_defaults(_read(spark, folder, "risk_panel"), _read(spark, folder, "default_event"),
                           _read(spark, folder, "code_list"))


def attach_default_sequence_job(spark, folder):
    closing = closing_rows(_read(spark, folder, "risk_panel"), columns=())
    df = with_default_sequence(closing, _read(spark, folder, "default_event"))
    return df.select("ID_CONTRACT", "CD_ROLE", "DT_CLOSING", "CD_REF_MOMENT", "TOP_NON_CURE")


def attach_movements_job(spark, folder):
    panel = _read(spark, folder, "risk_panel")
    df = with_movements(closing_rows(panel, columns=("ID_CLT_EXPO",)), panel)
    return df.select("ID_CONTRACT", "CD_ROLE", "DT_CLOSING", "MVT_FIN_TOT_CLT", "MAX_MT_FIN_L12M_CLT")


def lgd_default_scope_job(spark, folder):
    closing = closing_rows(_read(spark, folder, "risk_panel"), columns=())
    df = with_defaults(closing, _read(spark, folder, "default_event"), _read(spark, folder, "code_list"))
    return df.select("ID_CONTRACT", "CD_ROLE", "DT_CLOSING", lgd_default_scope(df).alias("PERIMETRE_LGDD"))
