"""The risk snapshot: one row per closing row, features and segments attached."""

import datetime as dt

from livret.operators import features
from livret.operators.referentials import closing_rows
from livret.plans import risk_snapshot
from livret.sources.tables import read_table


def test_snapshot_rows_and_features(spark, odd):
    snap = risk_snapshot.risk_snapshot_job(spark, odd)
    panel = read_table(spark, odd, "risk_panel")
    closing = closing_rows(panel, dt.date(2021, 6, 30))
    assert snap.count() == closing.count()
    assert snap.select("ID_CONTRACT", "CD_ROLE", "DT_CLOSING").distinct().count() == snap.count()
    assert snap.where("PRESEGMENT_PD IS NULL OR PRESEGMENT_CF IS NULL OR ID_MODELE_LGD IS NULL").count() == 0
    feats = features.risk_features(panel)
    holders = snap.where("CD_ROLE = 'HOLDER'").select("ID_CONTRACT", "ID_CLT_EXPO", *features.ALL_FEATURES)
    assert sorted(map(tuple, holders.collect()), key=str) == sorted(map(tuple, feats.collect()), key=str)


CLOSED = "DT_CLOSING <= DATE'2021-06-30'"
NO_DATE = dt.date(1, 1, 1)
