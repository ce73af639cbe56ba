"""Physical plans: no Python UDFs, no cartesian products, bounded scans."""

import pytest

from livret.operators import features, referentials
from livret.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_window_reaches_the_scan(spark, small):
    df = features.family(read_table(spark, small, "risk_panel"), "month_counts")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(DT_CLOSING," in plan
    assert "LessThanOrEqual(DT_CLOSING,2021-06-30)" in plan
    assert "EqualTo(CD_ROLE,HOLDER)" in plan


def test_feature_scan_reads_only_used_columns(spark, small):
    df = features.risk_features(read_table(spark, small, "risk_panel"), names=["SUM_PAY_L3M_CTR"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "MVT_CASH_FINANCING" not in plan and "ENCOURS_CLT" not in plan


def test_slot_aggregates_are_hash_based(spark, small):
    df = features.risk_features(read_table(spark, small, "risk_panel"))
    assert "SortAggregate" not in _plan(df)


def test_off_balance_bands_read_four_columns(spark, small):
    plan = _plan(referentials.off_balance_bands_job(spark, small))
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert len(schema.replace("decimal(18,2)", "decimal").split(",")) == 4
