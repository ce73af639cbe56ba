"""Trailing-history features against the brute-force model."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from livret.operators import features as feat
from tests.feature_model import model

D = dt.date(2021, 6, 30)


def _compare(spark_rows, expected, names):
    got = {(r["ID_CONTRACT"], r["ID_CLT_EXPO"]): r for r in spark_rows}
    assert set(got) == set(expected)
    mismatches = []
    for key, exp in expected.items():
        row = got[key]
        for n in names:
            a, b = row[n], exp[n]
            if isinstance(a, Decimal) or isinstance(b, Decimal):
                a = None if a is None else Decimal(a)
                b = None if b is None else Decimal(b)
            if a != b:
                mismatches.append((key, n, a, b))
    assert not mismatches, mismatches[:20]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_all_features_match_model(spark, folder, request):
    path = request.getfixturevalue(folder)
    panel = spark.read.parquet(f"{path}/risk_panel.parquet")
    out = feat.risk_features(panel, D).collect()
    rows = [r.asDict() for r in panel.collect()]
    _compare(out, model(rows, D), feat.ALL_FEATURES)


def test_family_columns_follow_groups(spark, small):
    panel = spark.read.parquet(f"{small}/risk_panel.parquet")
    for name, cols in feat.FAMILIES.items():
        df = feat.family(panel, name, D)
        assert df.columns == ["ID_CONTRACT", "ID_CLT_EXPO"] + cols


def _row(ctr, clt, closing, **kw):
    base = {c: None for c in PANEL_COLUMNS}
    base.update(ID_CONTRACT=ctr, ID_FACILITY=ctr, ID_CLT_EXPO=clt, CD_ROLE="HOLDER",
                DT_CLOSING=closing, TOP_CP_CTR=0, TOP_CL_CTR=0)
    base.update(kw)
    return base


PANEL_COLUMNS: list = []


def test_edge_cases_match_model(spark, small):
    """Missing months, NULL measures, a NULL client, rows after closing,
    rows before creation, zero denominators and a non-holder row."""
    global PANEL_COLUMNS
    panel = spark.read.parquet(f"{small}/risk_panel.parquet")
    PANEL_COLUMNS = panel.columns
    m = lambda y, mo: (dt.date(y, mo + 1, 1) - dt.timedelta(days=1)) if mo < 12 else dt.date(y, 12, 31)
    rows = []
    bals = [Decimal("100.00"), Decimal("120.50"), None, Decimal("90.00"), Decimal("95.00"), Decimal("0.00"),
            Decimal("200.00"), Decimal("150.00"), Decimal("150.00"), Decimal("10.00"), Decimal("5.00"), Decimal("1.00")]
    for i, b in enumerate(bals):
        y, mo = 2021, 6 - i
        while mo <= 0:
            mo += 12
            y -= 1
        if i == 4:
            continue  # a missing month
        rows.append(_row("A1", "C1", m(y, mo), ENCOURS_CTR=b, ENCOURS_CLT=b, NB_TOT_IMP_CTR=i % 3,
                         NB_TOT_IMP_CLT=(i + 1) % 3, AMT_MONTH_PAY_CTR=Decimal(i), AMT_MONTH_PAY_CLT=Decimal(i),
                         UTIL_CTR=None if i == 0 else Decimal("50.25"), AMT_OUTSTANDING_CTR=Decimal("40.00"),
                         AMT_PAST_DUE_CTR=Decimal("10.00"), AMT_DMA_CTR=Decimal("100.00"),
                         AMT_PAST_DUE_CLT=Decimal(i), AMT_CURRENT_MATURITY_CLT=Decimal("3.00"),
                         AMT_CURRENT_MATURITY_CTR=Decimal("0.00"), REV_TOT=Decimal("0"),
                         AMT_BALANCE_CLT=Decimal("0.00"), DT_CREATION_CTR=dt.date(2020, 9, 15),
                         DT_CREATION_CLT=dt.date(2020, 10, 1), DT_LAST_PAYMENT_CTR=dt.date(2021, 2, 3),
                         CD_PROD_TYPE_CTR="CR", TOP_CP_CTR=1))
    rows.append(_row("A1", "C1", dt.date(2021, 7, 31), ENCOURS_CTR=Decimal("9999.00")))  # after closing
    rows.append(_row("A2", None, dt.date(2021, 6, 28), ENCOURS_CTR=Decimal("5.00")))      # NULL client
    rows.append(_row("A3", "C1", dt.date(2021, 6, 30), AMT_MONTH_PAY_CTR=Decimal("7.77"),
                     ENCOURS_CTR=Decimal("0.00"), CD_PROD_TYPE_CTR="CL", TOP_CL_CTR=1))
    rows.append(_row("A3", "C1", dt.date(2021, 6, 30), AMT_MONTH_PAY_CTR=Decimal("7.77"),
                     ENCOURS_CTR=Decimal("0.00"), CD_PROD_TYPE_CTR="CL", TOP_CL_CTR=1))  # a copy
    rows.append(_row("A3", "C9", dt.date(2021, 6, 30), CD_ROLE="GUARANTOR"))              # not a holder
    rows.append(_row("A4", "C1", dt.date(2021, 6, 30), DT_CREATION_CTR=dt.date(2021, 8, 2), TOP_CP_CTR=1,
                     ENCOURS_CTR=Decimal("8.00"), AMT_MONTH_PAY_CTR=Decimal("3.00")))     # created later
    df = spark.createDataFrame(rows, panel.schema)
    expected = model(rows, D)
    _compare(feat.risk_features(df, D).collect(), expected, feat.ALL_FEATURES)
    assert expected["A4", "C1"]["ANC_CTR"] == -2
    _compare(feat.family(df, "tenure", D).collect(), expected, feat.FAMILIES["tenure"])
    del expected["A4", "C1"]
    _compare(feat.family(df, "client_rollups", D).collect(), expected, feat.FAMILIES["client_rollups"])


def test_large_client_is_spread_over_tasks(spark, small, tmp_path):
    """A client made up for the test holds most contracts: the join with its features is split."""
    sample = spark.read.parquet(f"{small}/risk_panel.parquet").where("DT_CLOSING = '2021-06-30' AND CD_ROLE = 'HOLDER'").limit(1)
    number = F.explode(F.sequence(F.lit(1), F.lit(60000)))
    rows = sample.drop("ID_CONTRACT", "ID_CLT_EXPO").select("*", number.alias("n")).select(
        "*", F.sha1(F.col("n").cast("string")).alias("ID_CONTRACT"),
        F.when(F.col("n") % 5 == 0, F.concat(F.lit("C"), "n")).otherwise("LARGE").alias("ID_CLT_EXPO"))
    rows.repartition(8, "n").write.parquet(str(tmp_path / "panel"))
    panel = spark.read.parquet(str(tmp_path / "panel"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = feat.family(panel, "month_counts", D)
        assert len(df.collect()) == 60000
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
