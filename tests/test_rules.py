"""Ordered rules: first match, defaults and failures."""

import pytest

from livret.operators import rules


def test_pair_rules_labels(spark):
    pairs = spark.createDataFrame([("A", "A"), ("A", "B"), ("B", "A"), ("B", "B"), ("C", None), ("C", "A")],
                                  "a string, b string")
    got = [r["label"] for r in rules.pair_rules(pairs).collect()]
    assert got == ["gagner", "perdu", "perdu", "gagner", "gagner", "gagner"]


def test_uncovered_pair_fails_or_defaults(spark):
    pairs = spark.createDataFrame([("A", "A"), ("D", "x")], "a string, b string")
    with pytest.raises(Exception, match="no rule covers"):
        rules.pair_rules(pairs).collect()
    assert [r["label"] for r in rules.pair_rules(pairs, default="inconnu").collect()] == ["gagner", "inconnu"]


def test_segments_first_match(spark):
    cols = ["TOP_DEFAUT", "TOP_PLAN", "TOP_CARTE", "TOP_ACTIVITE", "TOP_AMORT", "TOP_AMORT_AUTO",
            "TOP_HB_ELEVE", "TOP_HB_FAIBLE", "TOP_HB_POSITIF", "TOP_HB_NUL"]
    rows = [(1, 1, 1, 1, 1, 1, 1, 0, 1, 0, 3, 0), (0, 1, 1, 1, 0, 0, 0, 0, 0, 0, None, 0),
            (0, 0, 1, 1, 0, 0, 0, 1, 1, 0, None, 0), (0, 0, 1, 0, 0, 0, 0, 0, 0, 1, None, 1),
            (0, 0, 0, 0, 1, 1, 0, 0, 1, 0, 2, 1), (0, 0, 0, 0, 1, 0, 0, 0, 0, 0, None, 0),
            (0, 0, 0, 0, 0, 0, 0, 0, 0, 0, None, 0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols) + ", CD_REF_MOMENT int, TOP_NON_CURE int")
    out = rules.with_segments(df).collect()
    assert [r["PRESEGMENT_PD"] for r in out] == ["DEFAUT", "PLAN", "CARTE_ACTIVE", "CARTE_INACTIVE", "AMORT_AUTO",
                                                 "AMORT", "AUTRE"]
    assert [r["PRESEGMENT_CF"] for r in out] == ["DEFAUT", "PLAN", "CARTE_HB_FAIBLE", "CARTE_HB_NUL",
                                                 "AMORT_HB_POSITIF", "AUTRE", "AUTRE"]
    assert [r["ID_MODELE_LGD"] for r in out] == ["LGD_DEF", "LGD_PLAN", "LGD_CARTE_ACT", "LGD_CARTE_INA",
                                                 "LGD_AMORT", "LGD_AMORT", "LGD_AUTRE"]
    assert [r["PRESEGMENT_LGDD"] for r in out] == ["CARTE_ACTIVE", "CARTE_ACTIVE", "CARTE_ACTIVE",
                                                   "CARTE_INACTIVE", "AMORT_AUTO", "AMORT", "AUTRE"]
    assert [r["PERIMETRE_LGDD"] for r in out] == [1, 0, 0, 0, 1, 0, 0]


def test_segment_summary_adds_up(spark, small):
    flags = rules._flags_from_folder(spark, small)
    seg = rules.with_segments(flags)
    summary = rules.segment_summary(seg)
    assert summary.agg({"nb_rows": "sum"}).first()[0] == seg.count()
    pd_defaut = summary.where("PRESEGMENT_PD = 'DEFAUT'").agg({"nb_rows": "sum"}).first()[0] or 0
    assert pd_defaut == seg.where("TOP_DEFAUT = 1").count()
