"""The arrears forecast against what the following twelve months show."""

from pyspark.sql import functions as F

from livret.plans.arrears_forecast import arrears_forecast
from tests.conftest import data_dir


def test_forecast_ranks_and_sizes_the_risk(spark):
    panel = spark.read.parquet(f"{data_dir('sf0.1')}/risk_panel.parquet")
    got = {r.ID_CONTRACT: r.PROBABILITY for r in arrears_forecast(panel).collect()}
    holder = panel.where("CD_ROLE = 'HOLDER'")
    behind = {r[0] for r in holder.where("DT_CLOSING BETWEEN '2020-10-01' AND '2021-09-30' AND NB_TOT_IMP_CTR >= 3")
              .select("ID_CONTRACT").distinct().collect()}
    latest = holder.where("DT_CLOSING BETWEEN '2020-09-01' AND '2020-09-30'").groupBy("ID_CONTRACT").agg(
        F.max(F.struct("DT_CLOSING", F.coalesce("NB_TOT_IMP_CTR", F.lit(0)).alias("n")))["n"].alias("n"))
    assert set(got) == {r[0] for r in latest.where("n < 3").collect()}
    assert all(0 <= p <= 1 for p in got.values())
    bad, good = [p for c, p in got.items() if c in behind], [p for c, p in got.items() if c not in behind]
    right = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    assert right >= 0.85
    assert 0.5 <= (sum(got.values()) / len(got)) / (len(bad) / len(got)) <= 2


def test_later_months_and_copies_change_nothing(spark, small):
    panel = spark.read.parquet(f"{small}/risk_panel.parquet")
    rows = lambda p: {r.ID_CONTRACT: round(r.PROBABILITY, 6) for r in arrears_forecast(p).collect()}
    past = panel.where("DT_CLOSING <= '2020-09-30'")
    assert rows(panel) == rows(past) == rows(panel.union(past))


def test_without_known_outcomes(spark, small):
    panel = spark.read.parquet(f"{small}/risk_panel.parquet")
    assert {r.PROBABILITY for r in arrears_forecast(panel, "2019-01-31").collect()} == {None}
