"""Point-in-time filters on hand-built versions: each rule treats the start
date, an end on d, a NULL end and the open-end marker its own way."""

import datetime as dt

from livret.operators import temporal

D = dt.date(2021, 6, 30)
OPEN = dt.date(9999, 12, 31)
SCHEMA = ("id_ctr string, dt_valid_start date, dt_valid_end date, cd_app_orig string, ref_ctr_src string, "
          "ref_ctr_orig string, cd_type_prod string, cd_base_prod string")
ROWS = [
    ("starts_on_d", D, OPEN), ("ends_on_d", dt.date(2021, 1, 31), D), ("null_end", dt.date(2021, 1, 31), None),
    ("future", dt.date(2021, 7, 31), OPEN), ("past", dt.date(2020, 1, 31), dt.date(2020, 6, 30)),
    ("open", dt.date(2020, 1, 31), OPEN), ("starts_on_d_null", D, None),
]


def _ids(df):
    return sorted(r["id_ctr"] for r in df.collect())


def _versions(spark):
    return spark.createDataFrame([(i, s, e, "APP", "SRC", None, "T", "B") for i, s, e in ROWS], SCHEMA)


def test_rules_differ(spark):
    v = _versions(spark)
    assert _ids(temporal.valid_as_of(v, D)) == ["null_end", "open", "starts_on_d", "starts_on_d_null"]
    assert _ids(temporal.valid_as_of_strict(v, D)) == ["open", "starts_on_d"]
    assert _ids(temporal.valid_starting_on(v, D)) == ["starts_on_d"]
    assert _ids(temporal.valid_not_expired(v, D)) == ["future", "open", "starts_on_d"]
    assert _ids(temporal.valid_ending_on(v)) == ["future", "open", "starts_on_d"]


def test_overlap_is_strict(spark):
    v = _versions(spark).where("id_ctr = 'open'")
    rel = spark.createDataFrame([("open", "K", "HOLDER", dt.date(2020, 1, 31), OPEN)] * 2,
                                "id_ctr string, id_clt string, cd_role string, dt_valid_start date, dt_valid_end date")
    clients = spark.createDataFrame([
        ("K", dt.date(2019, 1, 31), dt.date(2020, 1, 31)),   # touches the contract's start: no match
        ("K", dt.date(2019, 1, 31), dt.date(2020, 2, 29)),   # overlaps
        ("K", dt.date(2019, 1, 31), None),                   # NULL end: no match
    ], "id_clt string, dt_valid_start date, dt_valid_end date").selectExpr(
        "*", "'M' cd_title", "'PP' cd_clt_type", "'L' ref_clt_src", "NULL ref_clt_group_risk", "'N' ref_nat_id")
    out = temporal.loan_case_overlap(v, rel, clients).collect()
    assert [(r["clt_valid_start"], r["clt_valid_end"]) for r in out] == [(dt.date(2019, 1, 31), dt.date(2020, 2, 29))]


def test_dedup_keeps_whole_rows(spark):
    rows = [("C", D, OPEN, "A", "x", None, "T", "B"), ("C", D, OPEN, "A", "y", None, "T", "B"),
            ("C", D, dt.date(2021, 12, 31), "A", "z", None, "T", "B")]
    out = temporal.dedup_new_versions(spark.createDataFrame(rows, SCHEMA), D).collect()
    assert len(out) == 2
    assert all(tuple(r) in rows for r in out)
