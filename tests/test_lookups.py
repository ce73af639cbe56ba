"""Referential lookups and text-date cleaning on hand-built rows."""

import datetime as dt

from livret.operators import columns, referentials
from livret.sources.tables import read_table

D = dt.date(2021, 6, 30)


def test_last_stored_tree_row_wins(spark, small):
    tree = referentials.read_product_tree(spark, small)
    levels = {r["CODE"]: r for r in referentials.product_levels(tree).collect()}
    stored = tree.orderBy("_file", "_row").collect()
    holders = [r for r in stored if "P1012" in r["CD_PROD_COM_LIST"]]
    assert len(holders) >= 2
    assert levels["P1012"]["PRODNV1"] == holders[-1]["PRODNV1"]
    assert levels["P1012"]["PRODNV3"] == holders[-1]["PRODNV3"]


def test_company_label_precedence(spark, small):
    labels = read_table(spark, small, "company_label")
    rows = spark.createDataFrame(
        [("A", "SF01", "4210"), ("B", "SF01", "9999"), ("C", "SF02", "4999"), ("D", "SF02", None),
         ("E", None, "4210"), ("F", "SF99", None)],
        "ID_CONTRACT string, ID_SOCFIN string, CD_ACCOUNTING_PRODNUM string")
    out = {r["ID_CONTRACT"]: (r["LIBELSOC"], r["LIBELRGPT"])
           for r in referentials.with_company_labels(rows, labels).collect()}
    entries = [r.asDict() for r in labels.collect()]

    def expect(soc, prod):
        if soc is None:
            return (None, None)
        exact = [e for e in entries if soc in e["ID_SOCFIN_LIST"] and e["CD_ACCOUNTING_PRODNUM"] == prod
                 and prod is not None]
        generic = [e for e in entries if soc in e["ID_SOCFIN_LIST"] and e["CD_ACCOUNTING_PRODNUM"] is None]
        pick = min(exact or generic, key=lambda e: e["LIBELSOC"], default=None)
        return (pick["LIBELSOC"], pick["LIBELRGPT"]) if pick else (None, None)

    for cid, soc, prod in [("A", "SF01", "4210"), ("B", "SF01", "9999"), ("C", "SF02", "4999"),
                           ("D", "SF02", None), ("E", None, "4210"), ("F", "SF99", None)]:
        assert out[cid] == expect(soc, prod), cid


def test_presegmentation_keeps_closing_rows(spark, odd):
    r = lambda n: read_table(spark, odd, n)
    closing = referentials.closing_rows(r("risk_panel"), D)
    flags = referentials.with_presegmentation(closing, r("code_list"), referentials.read_product_tree(spark, odd),
                                              r("company_label"))
    assert flags.count() == closing.count()
    assert flags.select("ID_CONTRACT", "CD_ROLE", "DT_CLOSING").distinct().count() == closing.count()


def test_normalize_dates_shapes(spark):
    raw = spark.createDataFrame([("a", "2021-06-07"), ("b", "07/06/2021"), ("c", "2021/06/10"),
                                 ("d", "07/13/2021"), ("e", "2021-02-30"), ("f", None)], "id string, t string")
    out = {r["id"]: (r["iso"], r["shape_ok"], r["calendar_ok"])
           for r in columns.normalize_dates(raw, "t", ["id"]).collect()}
    assert out == {"a": ("2021-06-07", True, True), "b": ("2021-06-07", True, True), "c": (None, False, False),
                   "d": ("2021-13-07", True, False), "e": ("2021-02-30", True, False), "f": (None, False, False)}
