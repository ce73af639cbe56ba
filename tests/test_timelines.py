"""Interval jobs against day-by-day models on small rows made for the test."""

import datetime as dt
import random

from livret.operators import timelines

DAY = dt.timedelta(days=1)
OPEN = dt.date(9999, 12, 31)
BASE = dt.date(2021, 1, 1)
VERSION = ("id_ctr string, dt_valid_start date, dt_valid_end date, cd_app_orig string, ref_ctr_src string, "
           "ref_ctr_orig string, cd_type_prod string, cd_base_prod string")
EVENT = ("ID_CONTRACT string, DEFAULT_CRITERION string, DT_DEFAULT_START date, DT_DEFAULT_END date, "
         "dt_record_start date, dt_record_end date")


def _versions(seed, n=160):
    rng = random.Random(seed)
    day = lambda: BASE + rng.randrange(25) * DAY
    ends = lambda: rng.choice([None, OPEN, day(), day(), day(), day()])
    return [(f"C{rng.randrange(12)}", day(), ends(), "A", rng.choice("xy"), rng.choice(["o", None]), "T", "B")
            for _ in range(n)]


def _by_day(rows):
    """Attributes in force per contract and day; the last day stands for all later ones."""
    state, last = {}, BASE + 40 * DAY
    for ctr in {r[0] for r in rows}:
        for day in (BASE + i * DAY for i in range(41)):
            valid = [r for r in rows if r[0] == ctr and r[1] <= day < (r[2] or OPEN)]
            if valid:
                best = min(valid, key=lambda r: (-r[1].toordinal(), -(r[2] or OPEN).toordinal(),
                                                 [(a is None, a or "") for a in r[3:]]))
                state[ctr, day] = best[3:]
    return state, last


def test_timeline_matches_day_by_day_model(spark):
    rows = _versions(1) + _versions(1)[:40]
    out = timelines.contract_timeline(spark.createDataFrame(rows, VERSION))
    got = [tuple(r) for r in out.collect()]
    want, last = _by_day(rows)
    covered = {}
    for r in got:
        assert r[2] > r[1] and (r[2] <= last or r[2] == OPEN)
        for day in (BASE + i * DAY for i in range(41)):
            if r[1] <= day < r[2]:
                assert (r[0], day) not in covered
                covered[r[0], day] = r[3:]
    assert covered == want
    ends = {(r[0], r[2]): r[3:] for r in got}
    assert all(ends.get((r[0], r[1])) != r[3:] for r in got)
    again = timelines.contract_timeline(spark.createDataFrame(got, VERSION))
    assert sorted(map(repr, map(tuple, again.collect()))) == sorted(map(repr, got))


def test_timeline_of_nothing(spark):
    assert timelines.contract_timeline(spark.createDataFrame([], VERSION)).count() == 0
    backwards = [("C", BASE + DAY, BASE, "A", "x", None, "T", "B"), ("C", BASE, BASE, "A", "x", None, "T", "B")]
    assert timelines.contract_timeline(spark.createDataFrame(backwards, VERSION)).count() == 0


def test_episodes_match_day_by_day_model(spark):
    rng, d = random.Random(2), BASE + 60 * DAY
    rows = []
    for _ in range(120):
        start = BASE + rng.randrange(70) * DAY
        end = rng.choice([None, start + rng.randrange(-3, 6) * DAY, start + rng.randrange(6) * DAY, start])
        rows.append((f"C{rng.randrange(15)}", rng.choice(["RET90", None]), start, end if rng.random() > .1 or end else None,
                     BASE, rng.choice([None, OPEN, OPEN, BASE + DAY])))
    rows += rows[:20]
    got = {(r.ID_CONTRACT, r.DT_START): (r.DT_END, r.NB_EVENTS)
           for r in timelines.default_episodes(spark.createDataFrame(rows, EVENT), d).collect()}
    far, want = d + 20 * DAY, {}
    known = {r for r in rows if r[2] <= d and (r[5] is None or r[5] > d)}
    for ctr in {r[0] for r in known}:
        spans = [(r[2], far if r[3] is None or r[3] > d else max(r[2], r[3])) for r in known if r[0] == ctr]
        days = sorted({s + i * DAY for s, t in spans for i in range((t - s).days + 1)})
        for day in days:
            if day - DAY not in days:
                end = day
                while end + DAY in days:
                    end += DAY
                want[ctr, day] = (None if end == far else end, sum(day <= s <= end for s, _ in spans))
    assert got == want
