"""Default roll-up against a plain Python model, and the attach laws."""

import datetime as dt

import pytest

from livret.operators import defaults

D = dt.date(2021, 6, 30)
PLAN = {"PLAN_SURE", "PLAN_REAM", "FORB"}


def _mnum(d):
    return d.year * 12 + d.month


def model(rows, plan=PLAN, d=D):
    ev = {tuple(r.values()) for r in rows
          if r["dt_record_start"] <= d and (r["dt_record_end"] is None or r["dt_record_end"] > d)
          and r["DT_DEFAULT_START"] <= d}
    keys = ["ID_CONTRACT", "DEFAULT_CRITERION", "DT_DEFAULT_START", "DT_DEFAULT_END", "dt_record_start",
            "dt_record_end"]
    ev = [dict(zip(keys, e)) for e in ev]
    out = {}
    by = {}
    for e in ev:
        by.setdefault(e["ID_CONTRACT"], []).append(e)
    month_start = d.replace(day=1)
    for c, es in by.items():
        def order(e):
            return (e["DT_DEFAULT_START"], e["DEFAULT_CRITERION"] is not None, e["DEFAULT_CRITERION"] or "",
                    e["DT_DEFAULT_END"] is None, e["DT_DEFAULT_END"] or dt.date.min,
                    e["dt_record_start"], e["dt_record_end"] is not None, e["dt_record_end"] or dt.date.min)
        es = sorted(es, key=order)
        is_plan = [e["DEFAULT_CRITERION"] in plan for e in es]
        months = set()
        for e in es:
            for i in range(1, 13):
                n = _mnum(d) - i
                ms = dt.date((n - 1) // 12, (n - 1) % 12 + 1, 1)
                me = (dt.date(ms.year + (ms.month == 12), ms.month % 12 + 1, 1) - dt.timedelta(days=1))
                if e["DT_DEFAULT_START"] <= me and (e["DT_DEFAULT_END"] is None or e["DT_DEFAULT_END"] >= ms):
                    months.add(i)
        first = next((i for i, p in enumerate(is_plan) if p), None)
        first_key = None if first is None else order(es[first])[:5]
        inc = 0
        if first is not None:
            inc = sum(1 for e in es if e["DEFAULT_CRITERION"] in ("RET30UTP", "REPR") and order(e)[:5] > first_key)
        out[c] = {
            "TOP_DEF_INSTANTANE": int(any(e["DT_DEFAULT_END"] is None or e["DT_DEFAULT_END"] > d for e in es)),
            "TOP_PLAN": int(any(is_plan)),
            "TOP_DEFAUT": int(any(e["DT_DEFAULT_END"] is None or e["DT_DEFAULT_END"] >= month_start for e in es)),
            "ALL_DEFAULT_CRITERION": [e["DEFAULT_CRITERION"] for e in es],
            "ALL_DT_DEFAULT_START": [e["DT_DEFAULT_START"] for e in es],
            "DT_DEFAULT_END": es[-1]["DT_DEFAULT_END"],
            "NB_DEF_L12M_CTR": len(months),
            "NB_EVT_S_RE_INC": inc,
        }
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_rollup_matches_model(spark, folder, request):
    path = request.getfixturevalue(folder)
    ev = spark.read.parquet(f"{path}/default_event.parquet")
    codes = spark.read.parquet(f"{path}/code_list.parquet")
    plan = {c for r in codes.collect() if r["TOP_PRESEG"] == "TOP_PLAN" for c in r["LIST"] if c is not None}
    got = {r["ID_CONTRACT"]: r.asDict() for r in defaults.default_rollup(ev, codes, D).collect()}
    exp = model([r.asDict() for r in ev.collect()], plan)
    assert set(got) == set(exp)
    for c, e in exp.items():
        g = {k: v for k, v in got[c].items() if k != "ID_CONTRACT"}
        assert g == e, (c, g, e)


def test_edge_events(spark, small):
    """Same-day events, an open last event, incidents before and after a plan,
    a NULL criterion, a repeat and a corrected record (made up for the test)."""
    codes = spark.read.parquet(f"{small}/code_list.parquet")
    d = dt.date
    rows = [
        ("C1", "RET30UTP", d(2021, 1, 5), d(2021, 2, 1), d(2021, 1, 6), None),
        ("C1", "PLAN_SURE", d(2021, 2, 1), None, d(2021, 2, 2), None),
        ("C1", "REPR", d(2021, 2, 1), d(2021, 3, 1), d(2021, 2, 2), None),
        ("C1", "REPR", d(2021, 2, 1), d(2021, 3, 1), d(2021, 2, 2), None),
        ("C1", None, d(2021, 2, 1), None, d(2021, 2, 2), None),
        ("C1", "RET30UTP", d(2021, 5, 1), d(2021, 6, 1), d(2021, 5, 2), d(9999, 12, 31)),
        ("C2", "RET90", d(2020, 1, 1), d(2020, 8, 15), d(2020, 1, 1), d(2020, 5, 1)),
        ("C2", "RET90", d(2020, 1, 1), d(2020, 9, 15), d(2020, 5, 1), None),
        ("C3", "ret90 ", d(2021, 7, 1), None, d(2021, 7, 1), None),
    ]
    schema = ("ID_CONTRACT string, DEFAULT_CRITERION string, DT_DEFAULT_START date, DT_DEFAULT_END date, "
              "dt_record_start date, dt_record_end date")
    ev = spark.createDataFrame(rows, schema)
    got = {r["ID_CONTRACT"]: r.asDict() for r in defaults.default_rollup(ev, codes, D).collect()}
    keys = ["ID_CONTRACT", "DEFAULT_CRITERION", "DT_DEFAULT_START", "DT_DEFAULT_END", "dt_record_start",
            "dt_record_end"]
    exp = model([dict(zip(keys, r)) for r in rows])
    assert set(got) == {"C1", "C2"} == set(exp)
    for c in exp:
        assert {k: v for k, v in got[c].items() if k != "ID_CONTRACT"} == exp[c]
    assert got["C1"]["NB_EVT_S_RE_INC"] == 2
    assert got["C2"]["NB_DEF_L12M_CTR"] == 4


def test_attach_keeps_closing_rows(spark, small):
    r = lambda n: spark.read.parquet(f"{small}/{n}.parquet")
    out = defaults.attach_defaults(r("risk_panel"), r("default_event"), r("code_list"), D)
    left = r("risk_panel").where("DT_CLOSING BETWEEN '2021-06-01' AND '2021-06-30'").select(
        "ID_CONTRACT", "ID_CLT_EXPO", "CD_ROLE").distinct()
    assert out.count() == left.count()
    assert out.where("TOP_DEFAUT IS NULL OR NB_DEF_L12M_CTR IS NULL").count() == 0
