"""Early warning: how likely a contract is to fall three instalments behind, the
ninety-day default mark, within the next twelve months.

A logistic regression learns from earlier months of the panel, those whose next
twelve months are already known at d, and scores the contracts of d's month.  It
sees a contract's payment behaviour over the last year; every month is described
the same way, by windows over one row per contract and month.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livret.functions.dates import as_date, month_number, month_number_of
from livret.operators.positions import AS_OF, month_positions

#: Unpaid instalments that make ninety days.
BEHIND = 3
HORIZON = 12
#: Months that the regression learns from, the latest ones with a known outcome.
COHORTS = 12
MEASURES = ("NB_TOT_IMP_CTR", "AMT_MONTH_PAY_CTR", "AMT_PAST_DUE_CTR", "AMT_CURRENT_MATURITY_CTR")
FEATURES = ["_one", "_two", "_worst", "_mean", "_late", "_paid", "_owed"]


def payment_behaviour(panel: DataFrame, d) -> DataFrame:
    """``FEATURES`` of each contract and month up to d's, and ``_outcome``: 1 if it
    fell behind in the twelve months after it, as far as they are known."""
    rows = month_positions(panel, MEASURES, last=d).withColumns({
        "_month": month_number(F.col(AS_OF)), "_unpaid": F.coalesce("NB_TOT_IMP_CTR", F.lit(0))})
    by_month = Window.partitionBy("ID_CONTRACT").orderBy("_month")
    year, ahead = by_month.rangeBetween(1 - HORIZON, 0), by_month.rangeBetween(1, HORIZON)
    share = lambda condition: F.avg(F.coalesce(condition.cast("double"), F.lit(0.0))).over(year)
    owed = F.col("AMT_PAST_DUE_CTR") / F.nullif(F.col("AMT_CURRENT_MATURITY_CTR"), F.lit(0))
    return rows.select(
        "ID_CONTRACT", "_month", "_unpaid",
        (F.col("_unpaid") >= 1).cast("double").alias("_one"), (F.col("_unpaid") >= 2).cast("double").alias("_two"),
        F.max("_unpaid").over(year).cast("double").alias("_worst"), F.avg("_unpaid").over(year).alias("_mean"),
        share(F.col("_unpaid") >= 1).alias("_late"), share(F.col("AMT_MONTH_PAY_CTR") > 0).alias("_paid"),
        F.coalesce(F.least(F.greatest(owed, F.lit(0)), F.lit(BEHIND)).cast("double"), F.lit(0.0)).alias("_owed"),
        F.coalesce((F.max("_unpaid").over(ahead) >= BEHIND).cast("double"), F.lit(0.0)).alias("_outcome"))


def arrears_forecast(panel: DataFrame, d="2020-09-30") -> DataFrame:
    """ID_CONTRACT and PROBABILITY of every contract with a holder row in d's month
    that is not that far behind there.

    Rows closing after d's month are never read.  PROBABILITY is NULL if no earlier
    month has a known outcome yet.
    """
    now = month_number_of(as_date(d))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        payment_behaviour(panel, d).where(F.col("_unpaid") < BEHIND))
    known = rows.where(F.col("_month").between(now - HORIZON - COHORTS + 1, now - HORIZON))
    current = rows.where(F.col("_month") == now)
    if known.isEmpty():
        return current.select("ID_CONTRACT", F.lit(None).cast("double").alias("PROBABILITY"))
    model = LogisticRegression(labelCol="_outcome", regParam=1e-4).fit(known)
    return model.transform(current).select("ID_CONTRACT", vector_to_array("probability")[1].alias("PROBABILITY"))


def arrears_forecast_job(spark, folder):
    """The forecast at 2020-09-30 from a data folder."""
    from livret.sources.tables import read_table
    return arrears_forecast(read_table(spark, folder, "risk_panel"))
