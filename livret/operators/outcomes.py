"""What became of contracts: default rates by segment and by vintage, moves
between segments, and the conversion of unused limits before a default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import as_date, month_end, month_number, month_number_of, month_start
from livret.operators.positions import (AS_OF, first_closing, month_positions, segmented_positions,
                                        with_presegments)
from livret.operators.referentials import PRESEGMENTATION_SOURCES, Lookups
from livret.operators.timelines import default_recoveries

ABSENT = "ABSENT"
#: Months over which a default is counted, and between a default and the limit it is compared with.
HORIZON = 12


def recorded_as_of(default_event: DataFrame, r) -> DataFrame:
    """Default events as the records stood on ``r``."""
    r, end = F.lit(as_date(r)), F.col("dt_record_end")
    return default_event.where((F.col("dt_record_start") <= r) & (end.isNull() | (end > r)))


def default_backtest(panel: DataFrame, default_event: DataFrame, lookups: Lookups, r="2021-09-30") -> DataFrame:
    """Observed twelve-month default rate per closing month and PD pre-segment.

    Every month of the panel that lies at least twelve months before r's forms a
    cohort of the contracts not in default at its end.  All cohorts are answered
    in one pass.  A panel without rows gives none.
    """
    last = month_end(as_date(r), HORIZON)
    first = min(first_closing(panel) or last, last)
    cohorts = segmented_positions(panel, default_event, lookups, first, last).where("PRESEGMENT_PD <> 'DEFAUT'")
    # A default counts in the cohorts of the twelve months before it.
    month = F.trunc("DT_DEFAULT_START", "month")
    before = F.sequence(F.add_months(month, -HORIZON), F.add_months(month, -1), F.expr("INTERVAL 1 MONTH"))
    defaulted = (recorded_as_of(default_event, r).where(F.col("DT_DEFAULT_START") > F.lit(month_end(as_date(first))))
                 .select("ID_CONTRACT", F.explode(before).alias("_m"))
                 .select("ID_CONTRACT", F.last_day("_m").alias(AS_OF), F.lit(1).alias("_defaulted")).distinct())
    return (cohorts.join(defaulted, ["ID_CONTRACT", AS_OF], "left")
            .groupBy(F.col(AS_OF).alias("DT_CLOSING"), "PRESEGMENT_PD")
            .agg(F.count(F.lit(1)).alias("NB_CONTRACTS"), F.count("_defaulted").alias("NB_DEFAULTS"))
            .withColumn("DEFAULT_RATE", F.col("NB_DEFAULTS") / F.col("NB_CONTRACTS")))


def segment_migration(panel: DataFrame, default_event: DataFrame, lookups: Lookups, d0="2020-06-30",
                      d1="2021-06-30") -> DataFrame:
    """Contracts and balances by PD pre-segment at d0 and at d1; 'ABSENT' where a
    contract has no holder row in that month."""
    def at(d, side):
        return segmented_positions(panel, default_event, lookups, d, d).select(
            "ID_CONTRACT", F.col("PRESEGMENT_PD").alias(f"SEGMENT_{side}"), F.col("ENCOURS_CTR").alias(f"_{side}"))
    total = lambda side: F.sum(F.coalesce(f"_{side}", F.lit(0))).cast("decimal(38,2)").alias(f"ENCOURS_{side}")
    both = at(d0, "FROM").join(at(d1, "TO"), "ID_CONTRACT", "full")
    return (both.groupBy(*[F.coalesce(c, F.lit(ABSENT)).alias(c) for c in ("SEGMENT_FROM", "SEGMENT_TO")])
            .agg(F.count(F.lit(1)).alias("NB_CONTRACTS"), total("FROM"), total("TO")))


def default_vintages(panel: DataFrame, default_event: DataFrame, r="2021-09-30") -> DataFrame:
    """Cumulative default rate by age in months, per quarter of new contracts.

    A vintage holds the contracts created in its quarter, as their holder rows
    tell; contracts older than the panel are left out.  Ages run to the one that
    all contracts of the quarter have reached by r.
    """
    r = as_date(r)
    start = first_closing(panel)
    created = (panel.where((F.col("CD_ROLE") == "HOLDER") & (F.col("DT_CLOSING") <= F.lit(month_end(r))))
               .groupBy("ID_CONTRACT").agg(F.min("DT_CREATION_CTR").alias("_created"))
               .where(F.col("_created") >= F.lit(month_start(start or r))))
    defaulted = (recorded_as_of(default_event, r).where(F.col("DT_DEFAULT_START") <= F.lit(r))
                 .groupBy("ID_CONTRACT").agg(F.min("DT_DEFAULT_START").alias("_default")))
    age = F.greatest(month_number(F.col("_default")) - month_number(F.col("_created")), F.lit(0))
    ages = (created.join(defaulted, "ID_CONTRACT", "left")
            .groupBy(F.trunc("_created", "quarter").alias("VINTAGE"), F.when(F.col("_default").isNotNull(), age).alias("_age"))
            .agg(F.count(F.lit(1)).alias("_n")))
    # One entry per age from here on, however many contracts there are.
    vintages = ages.groupBy("VINTAGE").agg(F.sum("_n").alias("NB_CONTRACTS"),
                                           F.collect_list(F.struct("_age", "_n")).alias("_ages"))
    reached = F.lit(month_number_of(r)) - month_number(F.col("VINTAGE")) - 2
    by_age = vintages.where(reached >= 0).select("*", F.explode(F.sequence(F.lit(0), reached)).alias("AGE"))
    so_far = F.aggregate(F.filter("_ages", lambda x: x["_age"] <= F.col("AGE")), F.lit(0).cast("bigint"), lambda n, x: n + x["_n"])
    return (by_age.select("VINTAGE", "AGE", "NB_CONTRACTS", so_far.alias("NB_DEFAULTS"))
            .withColumn("DEFAULT_RATE", F.col("NB_DEFAULTS") / F.col("NB_CONTRACTS")))


def conversion_factors(panel: DataFrame, default_event: DataFrame, lookups: Lookups, d="2021-06-30") -> DataFrame:
    """Share of the unused limit that was drawn in the twelve months before each
    default episode, with the CF pre-segment the contract had at their start.

    Episodes whose contract has no holder row in that month are left out.  The
    factor is NULL without an unused limit, an exposure or a drawn amount.
    """
    last = month_end(as_date(d), HORIZON)
    episodes = default_recoveries(default_event, panel, d).select(
        "ID_CONTRACT", "DT_START", "EXPOSURE", F.last_day(F.add_months(F.trunc("DT_START", "month"), -HORIZON)).alias(AS_OF))
    positions = month_positions(panel, (*PRESEGMENTATION_SOURCES, "AMT_OUTSTANDING_CTR"), last=last)
    rows = with_presegments(episodes.join(positions, ["ID_CONTRACT", AS_OF]), default_event, lookups,
                            min(first_closing(panel) or last, last), last)
    factor = F.when(F.col("UNDRAWN") > 0, (F.col("EXPOSURE") - F.col("DRAWN")).cast("double") / F.col("UNDRAWN").cast("double"))
    return rows.select("ID_CONTRACT", "DT_START", "PRESEGMENT_CF", F.col("AMT_OUTSTANDING_CTR").alias("DRAWN"),
                       F.col("AMT_OFF_BALANCE_CTR").alias("UNDRAWN"), "EXPOSURE").withColumn("CONVERSION_FACTOR", factor)


def _tables(spark, folder):
    from livret.operators.referentials import read_product_tree
    from livret.sources.tables import read_table
    r = lambda n: read_table(spark, folder, n)
    return r("risk_panel"), r("default_event"), Lookups.build(r("code_list"), read_product_tree(spark, folder), r("company_label"))


def default_backtest_job(spark, folder):
    """Observed default rates of a data folder, as of 2021-09-30."""
    return default_backtest(*_tables(spark, folder))


def segment_migration_job(spark, folder):
    """Moves between PD pre-segments from 2020-06-30 to 2021-06-30."""
    return segment_migration(*_tables(spark, folder))


def default_vintages_job(spark, folder):
    """Default rates by quarter of creation and age, as of 2021-09-30."""
    return default_vintages(*_tables(spark, folder)[:2])


def conversion_factors_job(spark, folder):
    """Conversion factors of the default episodes at 2021-06-30."""
    return conversion_factors(*_tables(spark, folder))
