"""Client groups, client reach, delivery comparison, stacked databases and default
sessions against plain models, on rows made for the tests and on the small tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from livret.operators import columns, connections, deliveries, exposures
from livret.streaming import default_sessions

D = dt.date(2021, 6, 30)
DAY = dt.timedelta(days=1)
RELATION = "id_ctr string, id_clt string, cd_role string, dt_valid_start date, dt_valid_end date"
EVENT = ("ID_CONTRACT string, DEFAULT_CRITERION string, DT_DEFAULT_START date, DT_DEFAULT_END date, "
         "dt_record_start date, dt_record_end date")


def _groups(pairs):
    root = {c: c for _, c in pairs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    first = {}
    for ctr, clt in pairs:
        a, b = sorted((find(clt), find(first.setdefault(ctr, clt))))
        root[b] = a
    return {c: find(c) for c in root}


def test_connected_clients_match_union_find(spark):
    rng = random.Random(3)
    chain = [(f"K{i}", f"C{j:03}") for i in range(30) for j in (i * 7 % 31, (i + 1) * 7 % 31)]   # one long chain
    star = [("HUB", f"S{i:03}") for i in range(60)]
    loose = [(f"L{rng.randrange(40)}", f"T{rng.randrange(60):03}") for _ in range(60)]
    pairs = chain + star + loose + star[:5]
    rows = [(a, b, "HOLDER", D - DAY, None) for a, b in pairs] + [("K0", "S000", "HOLDER", D - 9 * DAY, D)]  # ended: no link
    events = [("K3", "RET90", D - DAY, None, D - DAY, None), ("L1", "RET90", D - 9 * DAY, D - DAY, D - DAY, None)]
    got = {r.id_clt: tuple(r)[1:] for r in connections.connected_clients(
        spark.createDataFrame(rows, RELATION), spark.createDataFrame(events, EVENT), D).collect()}
    group = _groups(pairs)
    hit = {c for k, c in pairs if k == "K3"}
    want = {}
    for c, g in group.items():
        members = {m for m in group if group[m] == g}
        want[c] = (g, len(members), len({k for k, m in pairs if m in members}), int(c in hit),
                   int(c not in hit and bool(hit & members)))
    assert got == want


def test_delivery_differences(spark):
    schema = "ID_CONTRACT string, CD_ROLE string, DT_CLOSING date, amount int, label string"
    row = lambda c, amount=1, label="x": (c, "HOLDER", D, amount, label)
    old = [row("same"), row("gone"), row("copied"), row("null", None), row("null", None), row("text"), row(None)]
    new = [row("same"), row("new"), row("copied"), row("copied"), row("null", 0), row("text", 2, "X"), row(None)]
    a, b = (spark.createDataFrame(rows, schema) for rows in (old, new))
    found = {r.ID_CONTRACT: tuple(r)[3:] for r in deliveries.delivery_diff(a, b).collect()}
    assert found == {"gone": ("REMOVED", [], 1, 0), "new": ("ADDED", [], 0, 1), "copied": ("COPIES", [], 1, 2),
                     "null": ("CHANGED", ["amount"], 2, 1), "text": ("CHANGED", ["amount", "label"], 1, 1)}
    back = {r.ID_CONTRACT: (r.NB_NEW, r.NB_OLD) for r in deliveries.delivery_diff(b, a).collect()}
    assert back == {c: (x[2], x[3]) for c, x in found.items()}
    assert deliveries.delivery_diff(a, a).count() == 0


def test_delivery_differences_shuffle_each_row_once(spark):
    schema = "ID_CONTRACT string, CD_ROLE string, DT_CLOSING date, amount int"
    old = [("A", None, D, 1), ("A", "HOLDER", None, 1), (None, None, None, 1), (None, None, None, 2), ("", "", D, 1)]
    new = [("A", None, D, 2), ("A", "HOLDER", None, 1), (None, None, None, 2), (None, None, None, 1), (None, "", D, 1)]
    diff = deliveries.delivery_diff(*(spark.createDataFrame(rows, schema) for rows in (old, new)))
    assert sorted(map(tuple, diff.collect()), key=str) == sorted([
        ("A", None, D, "CHANGED", ["amount"], 1, 1), ("", "", D, "REMOVED", [], 1, 0), (None, "", D, "ADDED", [], 0, 1)], key=str)
    planned = diff._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert planned.count("Exchange hashpartitioning") == 1


def test_stacked_databases(spark):
    tables = {("east", "t"): [(1, "a"), (1, "a")], ("west", "t"): [(2, None)]}
    read = lambda database, table: spark.createDataFrame(tables[database, table], "n int, s string")
    spec = lambda database, cols="s,n": {"database": database, "nameTable": "t", "listReadCol": cols}
    rows = columns.stack_databases(read, [spec("east"), spec("west")])
    assert rows.columns == ["database", "s", "n"]
    assert sorted(map(tuple, rows.collect()), key=str) == [("east", "a", 1), ("east", "a", 1), ("west", None, 2)]
    with pytest.raises(KeyError):
        columns.stack_databases(read, [spec("north")])
    with pytest.raises(Exception, match="missing"):
        columns.stack_databases(read, [spec("east", "missing")])


def test_ties_at_the_last_place_stay(spark):
    schema = ("ID_CONTRACT string, ID_CLT_EXPO string, CD_ROLE string, DT_CLOSING date, "
              "ENCOURS_CTR decimal(18,2), AMT_PAST_DUE_CTR decimal(18,2)")
    rows = [(f"K{i}", f"C{i}", "HOLDER", D, b, None) for i, b in enumerate([9, 7, 7, 5, 5, 5, None])]
    panel = spark.createDataFrame([(*r[:4], r[4] and Decimal(r[4]), r[5]) for r in rows], schema)
    places = lambda n: sorted(r.POSITION for r in exposures.largest_exposures(panel, D, n).collect())
    assert places(1) == [1]
    assert places(2) == places(3) == [1, 2, 2]
    assert places(4) == [1, 2, 2, 4, 4, 4]
    assert places(50) == [1, 2, 2, 4, 4, 4, 7]


def _sessions(rows, gap=90, delay=90):
    events = {(r[0], r[1], r[2]) for r in rows if (r[4] - r[2]).days <= delay}
    out = {}
    for ctr in {e[0] for e in events}:
        runs = []
        for day in sorted(e[2] for e in events if e[0] == ctr):
            if runs and (day - runs[-1][-1]).days < gap:
                runs[-1].append(day)
            else:
                runs.append([day])
        out |= {(ctr, r[0]): (r[-1], len(r)) for r in runs}
    return out


def test_sessions_in_any_order_of_arrival(spark, tmp_path):
    """An event between two sessions arrives last; the streams stop and start again in between."""
    rng = random.Random(4)
    rows = [(f"C{rng.randrange(6)}", rng.choice(["RET90", "REPR", None]), D - rng.randrange(900) * DAY, None) for _ in range(60)]
    rows = [(*r, r[2] + rng.choice([0, 5, 90, 91, 200]) * DAY, None) for r in rows]
    rows += [("JOIN", "RET90", D - n * DAY, None, D - n * DAY, None) for n in (300, 130)]
    parts = [rows[::2], rows[1::2] + rows[:10], [("JOIN", "RET90", D - 215 * DAY, None, D - 215 * DAY, None)]]
    schema = spark.createDataFrame([], EVENT).schema
    landing, target, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    for part in parts:
        spark.createDataFrame(part, EVENT).write.mode("append").parquet(landing)
        for query in default_sessions.start_default_sessions(spark, landing, target, progress, schema):
            query.awaitTermination()
    got = {(r.ID_CONTRACT, r.DT_FIRST): (r.DT_LAST, r.NB_EVENTS)
           for r in default_sessions.current_sessions(spark, target).collect()}
    everything = [r for part in parts for r in part]
    assert got == _sessions(everything)
    late = sorted(map(str, map(tuple, default_sessions.late_events(spark, target, schema).collect())))
    assert late == sorted({str(r) for r in everything if (r[4] - r[2]).days > 90})
