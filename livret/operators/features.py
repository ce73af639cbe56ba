"""Trailing-history credit-risk features at a closing date.

Input: the monthly panel (one row per contract, role and month end).  For a
closing month end ``d``:

* only distinct ``HOLDER`` rows count; ``k`` is the number of calendar
  months from a row's closing month to d's month; rows with ``k < 0`` and
  months before the earliest non-NULL creation date are ignored (the
  contract's ``DT_CREATION_CTR`` for contract features, the client's
  ``DT_CREATION_CLT`` for client features);
* ``x[k]`` is a measure in month ``k``; a missing month or a NULL value is
  skipped by sums, maxima and means and breaks a run; with no data counts
  are 0 and everything else NULL; ``Ln`` means ``k < n``;
* ``pct(a, b) = 100 * a / b`` rounded half up, NULL when b is 0 or NULL;
  casts to ``decimal(p, 0)`` round half up, and a feature used by another
  arrives rounded;
* one output row per distinct (ID_CONTRACT, ID_CLT_EXPO) of the holder
  rows at ``k = 0``.

These definitions (thresholds included: late = at least 1 unpaid
instalment, in arrears = at least 2, a significant balance = above 100)
are this library's; they are parameters of ``FeatureParams``.

Plan.  Each grain is computed by one ``groupBy`` whose aggregates place
each measure in month slots -- ``max(when(k == j, x))`` -- over a scan
bounded to the twelve months up to d (the bound reaches the Parquet scan).
Features are then plain expressions over the slots: sums, maxima, counts,
rises and longest runs are unrolled over at most twelve slots, so they
stay in whole-stage code generation.  Creation bounds, the latest payment
date and tenure need all history and come from a second, narrow scan.
Client measures repeat on every contract row of the client and month, so
the client aggregate reduces them with map-side partial aggregation: a
client holding a large share of the rows never lands whole in one task.
All that is known per client is then written as one table and joined once:
adaptive execution splits a join with a stored table, so a client holding a
large share of the contracts is spread over tasks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

from livret.functions import sqlexpr as S
from livret.functions.dates import as_date, month_end, month_number, month_number_of, month_start
from livret.functions.sqlexpr import Sql, cents, pct
from livret.session import stored

D38, D30, D12 = DecimalType(38, 0), DecimalType(30, 0), DecimalType(12, 0)
INT, BIGINT, DATE = IntegerType(), LongType(), DateType()

CTR, CLT = "ID_CONTRACT", "ID_CLT_EXPO"
WINDOW_MONTHS = 12


@dataclass(frozen=True)
class FeatureParams:
    late: int = 1            # unpaid instalments making a month late
    arrears: int = 2         # unpaid instalments making a month in arrears
    active_floor: int = 100  # balance above which a month is significantly active


# --- expression helpers over month slots (SQL text, see functions.sqlexpr) ---------------------

def _sum(cols: list[Sql]) -> Sql:
    """Sum skipping NULLs; NULL when every value is NULL."""
    total = reduce(lambda a, b: a + b, [S.coalesce(c, 0) for c in cols])
    present = reduce(lambda a, b: a | b, [c.isNotNull() for c in cols])
    return S.as_sql(S.when(present, total))


def _max(cols: list[Sql]) -> Sql:
    return S.greatest(*cols)


def _count(conds: list[Sql]) -> Sql:
    return reduce(lambda a, b: a + b, [S.when(c, 1).otherwise(0) for c in conds])


def _run(conds: list[Sql]) -> Sql:
    """Longest stretch of consecutive true conditions (NULL breaks a run),
    as a fold over the condition array: the expression stays linear in the
    window length."""
    if not conds:
        return S.lit(0)
    flags = S.call("array", *[S.coalesce(c, False) for c in conds])
    return Sql(f"aggregate({flags.text}, named_struct('cur', 0, 'best', 0), "
               "(acc, x) -> named_struct('cur', IF(x, acc.cur + 1, 0), "
               "'best', greatest(acc.best, IF(x, acc.cur + 1, 0))), acc -> acc.best)")


def _first(conds: list[Sql]) -> Sql:
    """Smallest k whose condition holds, NULL when none."""
    return S.coalesce(*[S.as_sql(S.when(c, k)) for k, c in enumerate(conds)])


class _Slots:
    """Accessor for bounded month slots of one grain; records what it reads."""

    def __init__(self):
        self.used: dict[tuple[str, int], str] = {}

    def __call__(self, measure: str, k: int) -> Sql:
        name = f"s__{measure}__{k}"
        self.used[(measure, k)] = name
        return S.col(name)

    def window(self, measure: str, n: int, lo: int = 0) -> list[Sql]:
        return [self(measure, k) for k in range(lo, n)]

    def moves(self, measure: str, n: int, rise: bool) -> list[Sql]:
        """Condition per k < n-1: x[k] > x[k+1] (rise) or < (fall)."""
        out = []
        for k in range(n - 1):
            a, b = self(measure, k), self(measure, k + 1)
            out.append(a > b if rise else a < b)
        return out


@dataclass
class Feature:
    name: str
    grain: str                    # "ctr", "clt" or "mix"
    build: Callable               # (ctx) -> Sql
    dtype: DataType
    zero_when_missing: bool = False


def _sql_type(t: DataType) -> str:
    return t.simpleString().upper()


class _Ctx:
    """What a feature expression may read: slots, history values, params,
    other features and hoisted helper values.

    Features of the same grain and the operands of ratios are referenced by
    column name and computed in an earlier projection, so expressions stay
    small and no operand is evaluated twice.
    """

    def __init__(self, grain: str, params: FeatureParams, d: dt.date, registry: dict):
        self.grain, self.p, self.d, self.registry = grain, params, d, registry
        self.s = _Slots()
        self.deps: set[str] = set()
        self.helpers: dict[str, str] = {}     # SQL text -> helper column name
        self.helper_users: dict[str, set] = {}  # helper name -> features reading it
        self.current: str | None = None

    def f(self, name: str) -> Sql:
        self.deps.add(name)
        return S.col(name)

    def h(self, name: str) -> Sql:
        return S.col(f"h__{name}")

    def hoist(self, expr) -> Sql:
        e = S.as_sql(expr)
        if e.text.startswith("`") and e.text.endswith("`") and e.text.count("`") == 2:
            return e
        name = self.helpers.get(e.text)
        if name is None:
            name = f"x__{self.grain}__{len(self.helpers)}"
            self.helpers[e.text] = name
        self.helper_users.setdefault(name, set()).add(self.current)
        return S.col(name)

    def pct(self, num, den, num_den=None) -> Sql:
        return pct(self.hoist(num), self.hoist(den), None if num_den is None else self.hoist(num_den))

    def months_since(self, col: Sql) -> Sql:
        return Sql(f"({month_number_of(self.d)} - (year({col.text}) * 12 + month({col.text})))")


# Measure names.
BAL_CTR, PAY_CTR, UNPAID_CTR, UTIL = "ENCOURS_CTR", "AMT_MONTH_PAY_CTR", "NB_TOT_IMP_CTR", "UTIL_CTR"
LIMIT, OUT, DUE_CTR = "AMT_DMA_CTR", "AMT_OUTSTANDING_CTR", "AMT_PAST_DUE_CTR"
# 1 when the product type is CL (amortising loan), 0 for any other or NULL type; slotted as a number
# so the slot aggregate keeps fixed-width buffers (hash aggregation).
IS_CL = "_IS_CL"
INST_CTR, INCOME = "AMT_CURRENT_MATURITY_CTR", "REV_TOT"
BAL_CLT, DUE_CLT, UNPAID_CLT, PAY_CLT = "ENCOURS_CLT", "AMT_PAST_DUE_CLT", "NB_TOT_IMP_CLT", "AMT_MONTH_PAY_CLT"
BOOK_CLT, INST_CLT = "AMT_BALANCE_CLT", "AMT_CURRENT_MATURITY_CLT"


def _late(c: _Ctx, m: str, n: int) -> list[Column]:
    return [x >= c.p.late for x in c.s.window(m, n)]


def _arrears(c: _Ctx, m: str, n: int) -> list[Column]:
    return [x >= c.p.arrears for x in c.s.window(m, n)]


def _util_or_ratio(c: _Ctx, k: int) -> Sql:
    ratio = c.pct(cents(c.s(OUT, k) + c.s(DUE_CTR, k)), cents(c.s(LIMIT, k)))
    return S.coalesce(c.s(UTIL, k), ratio.cast("DECIMAL(38,2)"))


def _overlimit(c: _Ctx, k: int) -> Sql:
    return (c.s(BAL_CTR, k) > c.s(LIMIT, k)) & (c.s(IS_CL, k) == 0)


def _pay_date_months(c: _Ctx, n: int) -> Sql:
    p = c.months_since(c.h("last_payment"))
    return S.as_sql(S.when((p >= 0) & (p < n), p))


def _both_present_sum(c: _Ctx, a: str, b: str, n: int) -> Sql:
    return _sum([S.as_sql(S.when(c.s(a, k).isNotNull() & c.s(b, k).isNotNull(), c.s(a, k) + c.s(b, k)))
                 for k in range(n)])


def _mean_parts(c: _Ctx, m: str, n: int, cond=None) -> tuple[Sql, Sql]:
    xs = c.s.window(m, n)
    kept = [S.as_sql(S.when(cond(x), x)) if cond else x for x in xs]
    return _sum(kept), _count([k.isNotNull() for k in kept])


F_ = Feature
FEATURES: list[Feature] = [
    # current values
    F_("AMT_IMP_CLT", "clt", lambda c: c.s(DUE_CLT, 0), D38),
    F_("NB_IMP_CLT", "clt", lambda c: c.s(UNPAID_CLT, 0), D12),
    F_("NB_IMP_CTR", "ctr", lambda c: c.s(UNPAID_CTR, 0), D38),
    # trailing sums
    F_("SUM_PAY_L3M_CTR", "ctr", lambda c: _sum(c.s.window(PAY_CTR, 3)), D38),
    F_("SUM_PAY_L6M_CTR", "ctr", lambda c: _sum(c.s.window(PAY_CTR, 6)), D38),
    F_("SUM_PAY_L9M_CTR", "ctr", lambda c: _sum(c.s.window(PAY_CTR, 9)), D38),
    F_("SUM_PAY_L12M_CTR", "ctr", lambda c: _sum(c.s.window(PAY_CTR, 12)), D38),
    F_("SUM_PAY_L6M_CTR_MAJ", "ctr", lambda c: S.coalesce(_sum(c.s.window(PAY_CTR, 6)), 0), D38),
    F_("SUM_BAL_L9M_CTR", "ctr", lambda c: _sum(c.s.window(BAL_CTR, 9)), D38),
    F_("SUM_BAL_L3M_CLT", "clt", lambda c: _sum(c.s.window(BAL_CLT, 3)), D38),
    F_("SUM_BAL_L46M_CLT", "clt", lambda c: _sum(c.s.window(BAL_CLT, 6, 3)), D38),
    F_("NB_TOT_IMP_L6M_CTR", "ctr", lambda c: _sum(c.s.window(UNPAID_CTR, 6)), D12),
    F_("NB_TOT_IMP_L12M_CLT", "clt", lambda c: _sum(c.s.window(UNPAID_CLT, 12)), D38),
    # trailing maxima
    F_("AMT_MAX_RET_L6M_CLT", "clt", lambda c: _max(c.s.window(DUE_CLT, 6)), D38),
    F_("MAX_UTIL_L12M_CTR", "ctr", lambda c: _max(c.s.window(UTIL, 12)), D38),
    F_("MAX_BAL_L12M_CTR", "ctr", lambda c: _max(c.s.window(BAL_CTR, 12)), D38),
    F_("MAX_BAL_L12M_CLT", "clt", lambda c: _max(c.s.window(BAL_CLT, 12)), D38),
    F_("NB_MAX_RET_L3M_CTR", "ctr", lambda c: _max(c.s.window(UNPAID_CTR, 3)), D12),
    # trailing mean
    F_("MEAN_POS_B_L6M_CLT", "clt",
       lambda c: c.pct(cents(_mean_parts(c, BAL_CLT, 6, lambda x: x > 0)[0]), 10000,
                     _mean_parts(c, BAL_CLT, 6, lambda x: x > 0)[1]), D38),
    # month counts
    F_("NB_MOIS_RET_L6M_CTR", "ctr", lambda c: _count(_late(c, UNPAID_CTR, 6)), D38, True),
    F_("NB_MOIS_RET_L12M_CTR", "ctr", lambda c: _count(_late(c, UNPAID_CTR, 12)), INT, True),
    F_("NB_MOIS_RET_L12M_CLT", "clt", lambda c: _count(_late(c, UNPAID_CLT, 12)), INT, True),
    F_("NB_MOIS_IMP_L6M_CLT", "clt", lambda c: _count(_arrears(c, UNPAID_CLT, 6)), INT, True),
    F_("NB_MOIS_IMP_L9M_CLT", "clt", lambda c: _count(_arrears(c, UNPAID_CLT, 9)), INT, True),
    F_("NB_MOIS_IMP_L12M_CLT", "clt", lambda c: _count(_arrears(c, UNPAID_CLT, 12)), INT, True),
    F_("NB_MOIS_PAY_L3M_CTR", "ctr", lambda c: _count([x > 0 for x in c.s.window(PAY_CTR, 3)]), INT, True),
    F_("NB_MOIS_PAY_L6M_CTR", "ctr", lambda c: _count([x > 0 for x in c.s.window(PAY_CTR, 6)]), INT, True),
    F_("NB_MOIS_PAY_L3M_CLT", "clt", lambda c: _count([x > 0 for x in c.s.window(PAY_CLT, 3)]), INT, True),
    F_("NB_ACT_L6M_CLT", "clt", lambda c: _count([x > 0 for x in c.s.window(BAL_CLT, 6)]), INT, True),
    F_("NB_ACT_SIG_L6M_CTR", "ctr",
       lambda c: _count([x > c.p.active_floor for x in c.s.window(BAL_CTR, 6)]), INT, True),
    F_("NB_ACT_SIG_L12M_CTR", "ctr",
       lambda c: _count([x > c.p.active_floor for x in c.s.window(BAL_CTR, 12)]), INT, True),
    # rises and falls
    F_("NB_AG_BAL_L12M_CTR", "ctr", lambda c: _count(c.s.moves(BAL_CTR, 12, True)), INT, True),
    F_("NB_AG_BAL_L12M_CLT", "clt", lambda c: _count(c.s.moves(BAL_CLT, 12, True)), INT, True),
    F_("NB_DM_BAL_L12M_CLT", "clt", lambda c: _count(c.s.moves(BAL_CLT, 12, False)), INT, True),
    # monotone runs
    F_("NB_AGC_BAL_L3M_CTR", "ctr", lambda c: _run(c.s.moves(BAL_CTR, 3, True)), D12, True),
    F_("NB_AGC_BAL_L6M_CTR", "ctr", lambda c: _run(c.s.moves(BAL_CTR, 6, True)), INT, True),
    F_("NB_AGC_BAL_L6M_CLT", "clt", lambda c: _run(c.s.moves(BAL_CLT, 6, True)), INT, True),
    F_("NB_AGC_BAL_L9M_CLT", "clt", lambda c: _run(c.s.moves(BAL_CLT, 9, True)), INT, True),
    F_("NB_AGC_BAL_L12M_CLT", "clt", lambda c: _run(c.s.moves(BAL_CLT, 12, True)), INT, True),
    F_("NB_DMC_BAL_L3M_CTR", "ctr", lambda c: _run(c.s.moves(BAL_CTR, 3, False)), INT, True),
    F_("NB_DMC_BAL_L3M_CLT", "clt", lambda c: _run(c.s.moves(BAL_CLT, 3, False)), INT, True),
    F_("NB_DMC_BAL_L12M_CLT", "clt", lambda c: _run(c.s.moves(BAL_CLT, 12, False)), INT, True),
    F_("UT_DIM_CS_L3M_CTR", "ctr", lambda c: _run(c.s.moves(UTIL, 3, False)), D12, True),
    # condition runs
    F_("OVERL_CONS_L12M_CTR", "ctr", lambda c: _run([_overlimit(c, k) for k in range(12)]), INT, True),
    F_("PAY_CONS_L3M_CTR", "ctr", lambda c: _run([x > 0 for x in c.s.window(PAY_CTR, 3)]), INT, True),
    F_("IMP_CONS_L3M_CLT", "clt", lambda c: _run(_arrears(c, UNPAID_CLT, 3)), INT, True),
    F_("IMP_CONS_L12M_CLT", "clt", lambda c: _run(_arrears(c, UNPAID_CLT, 12)), INT, True),
    F_("RET_CONS_L3M_CTR", "ctr", lambda c: _run(_late(c, UNPAID_CTR, 3)), D12, True),
    # recency
    F_("ANC_DER_PAY_L6M_CTR", "ctr", lambda c: _pay_date_months(c, 6), INT),
    F_("ANC_DER_PAY_L9M_CTR", "ctr", lambda c: _pay_date_months(c, 9), INT),
    F_("ANC_DER_IMP_L3M_CTR", "ctr", lambda c: _first(_arrears(c, UNPAID_CTR, 3)), D12),
    F_("ANC_DER_IMP_L12M_CLT", "clt", lambda c: _first(_arrears(c, UNPAID_CLT, 12)), INT),
    # tenure
    F_("DT_CREATION_CLT_AVEC_HISTO", "clt", lambda c: c.h("first_contract_created"), DATE),
    F_("ANC_CTR", "ctr", lambda c: c.months_since(c.h("created")), INT),
    # peak ratios
    F_("RT_BAL1_MAXL3M_CTR", "ctr",
       lambda c: c.pct(cents(c.s(BAL_CTR, 0)), cents(_max(c.s.window(BAL_CTR, 3)))), D30),
    F_("RT_BAL1_MAXL12M_CTR", "ctr",
       lambda c: c.pct(cents(c.s(BAL_CTR, 0)), c.f("MAX_BAL_L12M_CTR") * 100), D38),
    F_("RT_BAL1_MAXL3M_CLT", "clt",
       lambda c: c.pct(cents(c.s(BAL_CLT, 0)), cents(_max(c.s.window(BAL_CLT, 3)))), D38),
    F_("RT_BAL1_MAXL6M_CLT", "clt",
       lambda c: c.pct(cents(c.s(BAL_CLT, 0)), cents(_max(c.s.window(BAL_CLT, 6)))), D38),
    F_("RT_BAL1_MAXL12M_CLT", "clt",
       lambda c: c.pct(cents(c.s(BAL_CLT, 0)), c.f("MAX_BAL_L12M_CLT") * 100), D38),
    # payment ratios
    F_("RT_PAYL6M_MNS7_CTR", "ctr",
       lambda c: c.pct(cents(_sum(c.s.window(PAY_CTR, 6))), cents(c.s(INST_CTR, 6))), D38),
    F_("RT_PAYL3M_BAL4_CLT", "clt",
       lambda c: c.pct(cents(_sum(c.s.window(PAY_CLT, 3))), cents(c.s(BAL_CLT, 3))), D38),
    F_("RT_PAYL6M_BAL0_CTR", "ctr",
       lambda c: c.pct(c.f("SUM_PAY_L6M_CTR") * 100, cents(c.s(BAL_CTR, 0))), D38),
    F_("RT_PAYL12M_BAL0_CTR", "ctr",
       lambda c: c.pct(c.f("SUM_PAY_L12M_CTR") * 100, cents(c.s(BAL_CTR, 0))), D30),
    F_("RT_PAYL8M_BAL9_CTR", "ctr", lambda c: c.pct(c.f("SUM_PAY_L9M_CTR"), c.f("SUM_BAL_L9M_CTR")), D30),
    F_("RT_PAY_L6M_CTR", "ctr", lambda c: c.pct(c.f("NB_MOIS_PAY_L6M_CTR"), 6), D30),
    # arrears ratios
    F_("RT_SREC_BAL_L12M_CLT", "clt",
       lambda c: c.pct(cents(_sum(c.s.window(DUE_CLT, 12))), cents(_sum(c.s.window(BAL_CLT, 12)))), D38),
    F_("RT1_SREC_BAL_L12M_CLT_BIS", "clt",
       lambda c: c.pct(cents(_both_present_sum(c, DUE_CLT, INST_CLT, 12)),
                     cents(_sum(c.s.window(BAL_CLT, 12)))), D38),
    F_("RT1_SREC_BAL_L12M_CLT", "mix",
       lambda c: S.when(c.f("ANC_CTR") >= 12, c.f("RT1_SREC_BAL_L12M_CLT_BIS")), D38),
    F_("RT_MIMPL3_IMPL4_CLT", "clt",
       lambda c: c.pct(cents(_mean_parts(c, DUE_CLT, 3)[0]), cents(c.s(DUE_CLT, 3)),
                     _mean_parts(c, DUE_CLT, 3)[1]), D38),
    F_("NB_IMPCIMP_L12M_CLT", "clt",
       lambda c: c.pct(c.f("IMP_CONS_L12M_CLT"), c.f("NB_MOIS_IMP_L12M_CLT")), D38),
    # income ratios
    F_("RT_ENC_REVTOT_CTR", "ctr", lambda c: c.pct(cents(c.s(BAL_CTR, 0)), cents(c.s(INCOME, 0))), D38),
    F_("RT_SREC_REVTOT_CTR", "ctr", lambda c: c.pct(cents(c.s(DUE_CTR, 0)), cents(c.s(INCOME, 0))), D38),
    # trends
    F_("EVO_UTIL_L3M_CTR", "ctr",
       lambda c: S.when(S.coalesce(c.s(IS_CL, 0), 0) != 1,
                        _util_or_ratio(c, 0) - _util_or_ratio(c, 2)), D30),
    F_("RT_BAL_L3ML6M_CLT", "clt", lambda c: c.pct(c.f("SUM_BAL_L3M_CLT"), c.f("SUM_BAL_L46M_CLT")), D30),
    # client roll-ups (computed from the contract features of the client's contracts)
    F_("NB_CP_CLT", "mix", lambda c: S.col("r__NB_CP_CLT"), BIGINT),
    F_("NB_CL_CLT", "mix", lambda c: S.col("r__NB_CL_CLT"), BIGINT),
    F_("SUM_PAY_L3M_CLT", "mix", lambda c: S.col("r__SUM_PAY_L3M_CLT"), D38),
    F_("SUM_PAY_L6M_CLT", "mix", lambda c: S.col("r__SUM_PAY_L6M_CLT"), D38),
    F_("RT_PAYL3M_BAL0_CLT", "mix",
       lambda c: c.pct(c.f("SUM_PAY_L3M_CLT") * 100, cents(c.f("_BOOK0_CLT"))), D30),
    F_("RT_PAYL6M_BAL0_CLT", "mix",
       lambda c: c.pct(c.f("SUM_PAY_L6M_CLT") * 100, cents(c.f("_BOOK0_CLT"))), D30),
    F_("_BOOK0_CLT", "clt", lambda c: c.s(BOOK_CLT, 0), DecimalType(18, 2)),
]
REGISTRY = {f.name: f for f in FEATURES}

# Feature groups, as published per query.
FAMILIES = {
    "current_value": ["AMT_IMP_CLT", "NB_IMP_CLT", "NB_IMP_CTR"],
    "trailing_sum": ["SUM_PAY_L3M_CTR", "SUM_PAY_L6M_CTR", "SUM_PAY_L9M_CTR", "SUM_PAY_L12M_CTR",
                     "SUM_PAY_L6M_CTR_MAJ", "SUM_BAL_L9M_CTR", "SUM_BAL_L3M_CLT", "SUM_BAL_L46M_CLT",
                     "NB_TOT_IMP_L6M_CTR", "NB_TOT_IMP_L12M_CLT"],
    "trailing_max": ["AMT_MAX_RET_L6M_CLT", "MAX_UTIL_L12M_CTR", "MAX_BAL_L12M_CTR", "MAX_BAL_L12M_CLT",
                     "NB_MAX_RET_L3M_CTR"],
    "trailing_mean": ["MEAN_POS_B_L6M_CLT"],
    "month_counts": ["NB_MOIS_RET_L6M_CTR", "NB_MOIS_RET_L12M_CTR", "NB_MOIS_RET_L12M_CLT",
                     "NB_MOIS_IMP_L6M_CLT", "NB_MOIS_IMP_L9M_CLT", "NB_MOIS_IMP_L12M_CLT",
                     "NB_MOIS_PAY_L3M_CTR", "NB_MOIS_PAY_L6M_CTR", "NB_MOIS_PAY_L3M_CLT",
                     "NB_ACT_L6M_CLT", "NB_ACT_SIG_L6M_CTR", "NB_ACT_SIG_L12M_CTR"],
    "balance_moves": ["NB_AG_BAL_L12M_CTR", "NB_AG_BAL_L12M_CLT", "NB_DM_BAL_L12M_CLT"],
    "monotone_runs": ["NB_AGC_BAL_L3M_CTR", "NB_AGC_BAL_L6M_CTR", "NB_AGC_BAL_L6M_CLT",
                      "NB_AGC_BAL_L9M_CLT", "NB_AGC_BAL_L12M_CLT", "NB_DMC_BAL_L3M_CTR",
                      "NB_DMC_BAL_L3M_CLT", "NB_DMC_BAL_L12M_CLT", "UT_DIM_CS_L3M_CTR"],
    "condition_runs": ["OVERL_CONS_L12M_CTR", "PAY_CONS_L3M_CTR", "IMP_CONS_L3M_CLT",
                       "IMP_CONS_L12M_CLT", "RET_CONS_L3M_CTR"],
    "recency": ["ANC_DER_PAY_L6M_CTR", "ANC_DER_PAY_L9M_CTR", "ANC_DER_IMP_L3M_CTR",
                "ANC_DER_IMP_L12M_CLT"],
    "tenure": ["DT_CREATION_CLT_AVEC_HISTO", "ANC_CTR"],
    "peak_ratios": ["RT_BAL1_MAXL3M_CTR", "RT_BAL1_MAXL12M_CTR", "RT_BAL1_MAXL3M_CLT",
                    "RT_BAL1_MAXL6M_CLT", "RT_BAL1_MAXL12M_CLT"],
    "payment_ratios": ["RT_PAYL6M_MNS7_CTR", "RT_PAYL3M_BAL4_CLT", "RT_PAYL6M_BAL0_CTR",
                       "RT_PAYL12M_BAL0_CTR", "RT_PAYL8M_BAL9_CTR", "RT_PAY_L6M_CTR"],
    "arrears_ratios": ["RT_SREC_BAL_L12M_CLT", "RT1_SREC_BAL_L12M_CLT_BIS", "RT1_SREC_BAL_L12M_CLT",
                       "RT_MIMPL3_IMPL4_CLT", "NB_IMPCIMP_L12M_CLT"],
    "income_ratios": ["RT_ENC_REVTOT_CTR", "RT_SREC_REVTOT_CTR"],
    "trends": ["EVO_UTIL_L3M_CTR", "RT_BAL_L3ML6M_CLT"],
    "client_rollups": ["NB_CP_CLT", "NB_CL_CLT", "SUM_PAY_L3M_CLT", "SUM_PAY_L6M_CLT",
                       "RT_PAYL3M_BAL0_CLT", "RT_PAYL6M_BAL0_CLT"],
}
ALL_FEATURES = [n for fam in FAMILIES.values() for n in fam]


# --- plan ---------------------------------------------------------------------------------

def holder_history(panel: DataFrame, d: dt.date) -> DataFrame:
    """Holder rows up to d's month end, with ``k`` (months before d)."""
    return (panel.where((F.col("CD_ROLE") == "HOLDER") & (F.col("DT_CLOSING") <= F.lit(month_end(d))))
            .withColumn("k", F.lit(month_number_of(d)) - month_number(F.col("DT_CLOSING"))))


def trailing_window(panel: DataFrame, d: dt.date, months: int = WINDOW_MONTHS) -> DataFrame:
    """Holder rows of the ``months`` months ending with d's month."""
    rows = holder_history(panel, d).where(F.col("DT_CLOSING") >= F.lit(month_start(d, months - 1)))
    return rows.withColumn(IS_CL, F.when(F.col("CD_PROD_TYPE_CTR") == "CL", 1).otherwise(0))


def _slot_aggregate(rows: DataFrame, key: str, slots: dict) -> DataFrame:
    aggs = [F.expr(f"max(CASE WHEN k = {k} THEN `{m}` END)").alias(name) for (m, k), name in sorted(slots.items())]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    return rows.groupBy(key).agg(*aggs)


def _bounded(slots: DataFrame, hist: DataFrame, key: str, used: dict, created: str, d: dt.date) -> DataFrame:
    """Blank the slots that fall before the creation month."""
    h = f"h__{created}"
    kc = f"({month_number_of(d)} - (year({h}) * 12 + month({h})))"
    cols = [F.col(key)] + [F.expr(f"CASE WHEN {h} IS NULL OR {k} <= {kc} THEN {name} END").alias(name)
                           for (m, k), name in sorted(used.items())]
    hcols = [F.col(c) for c in hist.columns if c != key]
    return slots.join(hist, key, "left").select(*cols, *hcols)


def _contract_history(history: DataFrame) -> DataFrame:
    """Per contract over all history: earliest creation date and latest
    payment date on rows from the creation month on.

    Rows are first reduced to one per contract and month (map-side partial
    aggregation, so copies of a row collapse before any shuffle); the
    window then sees at most one row per month of a contract's life."""
    monthly = (history.withColumn("_m", month_number(F.col("DT_CLOSING"))).groupBy(CTR, "_m")
               .agg(F.min("DT_CREATION_CTR").alias("_created"), F.max("DT_LAST_PAYMENT_CTR").alias("_paid")))
    created = F.min("_created").over(Window.partitionBy(CTR))
    rows = monthly.withColumn("h__created", created)
    after_creation = F.col("h__created").isNull() | (F.col("_m") >= month_number(F.col("h__created")))
    return rows.groupBy(CTR).agg(F.max("h__created").alias("h__created"),
                                 F.max(F.when(after_creation, F.col("_paid"))).alias("h__last_payment"))


def _client_contracts(history: DataFrame) -> DataFrame:
    """Per (client, contract) over all history: the earliest client and
    contract creation dates.  Serves both the client history and the
    contracts a client ever held (one scan; the shuffle is reused)."""
    return (history.where(F.col(CLT).isNotNull()).groupBy(CLT, CTR)
            .agg(F.min("DT_CREATION_CLT").alias("_clt_created"), F.min("DT_CREATION_CTR").alias("_ctr_created")))


def _client_history(pairs: DataFrame) -> DataFrame:
    """Per client over all history: earliest client creation date and the
    earliest creation date of any of its contracts."""
    return pairs.groupBy(CLT).agg(F.min("_clt_created").alias("h__created"),
                                  F.min("_ctr_created").alias("h__first_contract_created"))


def _needed(names: list[str]) -> list[str]:
    """Requested features plus the features they read, dependencies first."""
    seen: list[str] = []

    def visit(n):
        if n in seen:
            return
        probe = _Ctx(REGISTRY[n].grain, FeatureParams(), dt.date(2000, 1, 31), REGISTRY)
        REGISTRY[n].build(probe)
        for dep in sorted(probe.deps):
            visit(dep)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def _probe(ctx: _Ctx, names: list[str]) -> None:
    """Build the expressions once to learn which month slots they read."""
    for n in names:
        ctx.current = n
        REGISTRY[n].build(ctx)
    ctx.helpers, ctx.helper_users, ctx.deps = {}, {}, set()


def _levelled(df: DataFrame, ctx: _Ctx, names: list[str], keep: list) -> DataFrame:
    """Add the features ``names`` of one grain to ``df``, one dependency
    level at a time: first the level's hoisted helpers, then its features."""
    exprs, deps = {}, {}
    for n in names:
        ctx.current, ctx.deps = n, set()
        f = REGISTRY[n]
        exprs[n] = S.as_sql(f.build(ctx)).cast(_sql_type(f.dtype))
        deps[n] = {x for x in ctx.deps if x in names}
    level: dict[str, int] = {}

    def lv(n):
        if n not in level:
            level[n] = 1 + max((lv(x) for x in deps[n]), default=-1)
        return level[n]

    for n in names:
        lv(n)
    text_of = {name: text for text, name in ctx.helpers.items()}
    helper_level = {h: min(level[u] for u in users) for h, users in ctx.helper_users.items()}
    for L in range(max(level.values(), default=-1) + 1):
        hs = [F.expr(text_of[h]).alias(h) for h, hl in helper_level.items() if hl == L]
        if hs:
            df = df.select("*", *hs)
        df = df.select("*", *[S.to_column(exprs[n]).alias(n) for n in names if level[n] == L])
    return df.select(*keep, *names)


def risk_features(panel: DataFrame, d="2021-06-30", names: list[str] | None = None,
                  params: FeatureParams = FeatureParams()) -> DataFrame:
    """The requested features (default: all), one row per distinct
    (ID_CONTRACT, ID_CLT_EXPO) of the holder rows in d's month.

    A contract created after that month has a row only if tenure columns are
    asked for.  Its own features are then those of a contract without data, and
    its client's roll-ups leave it out."""
    d = as_date(d)
    names = list(names or ALL_FEATURES)
    order = _needed(names)
    by_grain = {g: [n for n in order if REGISTRY[n].grain == g] for g in ("ctr", "clt", "mix")}
    rollups = [n for n in order if n in ("NB_CP_CLT", "NB_CL_CLT", "SUM_PAY_L3M_CLT", "SUM_PAY_L6M_CLT")]
    if "SUM_PAY_L3M_CLT" in rollups and "SUM_PAY_L3M_CTR" not in by_grain["ctr"]:
        by_grain["ctr"].append("SUM_PAY_L3M_CTR")
    if "SUM_PAY_L6M_CLT" in rollups and "SUM_PAY_L6M_CTR" not in by_grain["ctr"]:
        by_grain["ctr"].append("SUM_PAY_L6M_CTR")

    history = holder_history(panel, d)
    window = trailing_window(panel, d)

    # contract grain (always built: it carries the creation bound of k = 0 rows)
    cctx = _Ctx("ctr", params, d, REGISTRY)
    _probe(cctx, by_grain["ctr"])
    chist = _contract_history(history)
    cslots = _slot_aggregate(window, CTR, cctx.s.used)
    cbase = _bounded(cslots, chist, CTR, cctx.s.used, "created", d).withColumn(
        "_kc", F.lit(month_number_of(d)) - month_number(F.col("h__created")))
    ctr = _levelled(cbase, cctx, by_grain["ctr"], [CTR, "_kc"])

    if rollups:  # read for the contracts of the month and for all a client ever held
        ctr = stored(ctr, "contract_features")
    k0 = (window.where(F.col("k") == 0).groupBy(CTR, CLT)
          .agg(F.max("TOP_CP_CTR").alias("TOP_CP_CTR"), F.max("TOP_CL_CTR").alias("TOP_CL_CTR")))
    base = k0.join(ctr, CTR).withColumn("_started", F.col("_kc").isNull() | (F.col("_kc") >= 0))
    if set(FAMILIES["tenure"]).isdisjoint(names):
        base = base.where("_started")
    out, clients = base, None

    if by_grain["clt"]:
        lctx = _Ctx("clt", params, d, REGISTRY)
        _probe(lctx, by_grain["clt"])
        lhist = _client_history(_client_contracts(history))
        lslots = _slot_aggregate(window.where(F.col(CLT).isNotNull()), CLT, lctx.s.used)
        lbase = _bounded(lslots, lhist, CLT, lctx.s.used, "created", d)
        clients = _levelled(lbase, lctx, by_grain["clt"], [CLT])

    if rollups:
        per_client = base.where(F.col(CLT).isNotNull() & F.col("_started"))
        roll = per_client.groupBy(CLT).agg(
            F.sum("TOP_CP_CTR").cast("bigint").alias("r__NB_CP_CLT"),
            F.sum("TOP_CL_CTR").cast("bigint").alias("r__NB_CL_CLT"),
            *([F.sum("SUM_PAY_L3M_CTR").alias("r__SUM_PAY_L3M_CLT")] if "SUM_PAY_L3M_CLT" in rollups else []))
        if "SUM_PAY_L6M_CLT" in rollups:
            held = _client_contracts(history).select(CLT, CTR)
            six = (held.join(ctr.select(CTR, "SUM_PAY_L6M_CTR"), CTR)
                   .groupBy(CLT).agg(F.sum("SUM_PAY_L6M_CTR").alias("r__SUM_PAY_L6M_CLT")))
            roll = roll.join(six, CLT, "left")
        clients = roll if clients is None else clients.join(roll, CLT, "left")

    if clients is not None:
        out = out.join(stored(clients, "client_features"), CLT, "left")

    if by_grain["mix"]:
        mctx = _Ctx("mix", params, d, REGISTRY)
        out = _levelled(out, mctx, by_grain["mix"], list(out.columns))

    final = []
    for n in names:
        f = REGISTRY[n]
        c = F.col(n)
        if f.zero_when_missing:
            c = F.coalesce(c, F.lit(0).cast(f.dtype))
        final.append(c.cast(f.dtype).alias(n))
    return out.select(CTR, CLT, *final)


def family(panel: DataFrame, name: str, d="2021-06-30", params: FeatureParams = FeatureParams()) -> DataFrame:
    """One published feature group (see ``FAMILIES``)."""
    return risk_features(panel, d, FAMILIES[name], params)


def _family_from_folder(spark, folder, name):
    from livret.sources.tables import read_table
    return family(read_table(spark, folder, "risk_panel"), name)


def month_counts_job(spark, folder):
    """Feature group ``month_counts`` at the default closing date."""
    return _family_from_folder(spark, folder, "month_counts")


def balance_moves_job(spark, folder):
    """Feature group ``balance_moves`` at the default closing date."""
    return _family_from_folder(spark, folder, "balance_moves")


def monotone_runs_job(spark, folder):
    """Feature group ``monotone_runs`` at the default closing date."""
    return _family_from_folder(spark, folder, "monotone_runs")


def condition_runs_job(spark, folder):
    """Feature group ``condition_runs`` at the default closing date."""
    return _family_from_folder(spark, folder, "condition_runs")


def recency_job(spark, folder):
    """Feature group ``recency`` at the default closing date."""
    return _family_from_folder(spark, folder, "recency")


def tenure_job(spark, folder):
    """Feature group ``tenure`` at the default closing date."""
    return _family_from_folder(spark, folder, "tenure")


def peak_ratios_job(spark, folder):
    """Feature group ``peak_ratios`` at the default closing date."""
    return _family_from_folder(spark, folder, "peak_ratios")


def payment_ratios_job(spark, folder):
    """Feature group ``payment_ratios`` at the default closing date."""
    return _family_from_folder(spark, folder, "payment_ratios")


def arrears_ratios_job(spark, folder):
    """Feature group ``arrears_ratios`` at the default closing date."""
    return _family_from_folder(spark, folder, "arrears_ratios")


def income_ratios_job(spark, folder):
    """Feature group ``income_ratios`` at the default closing date."""
    return _family_from_folder(spark, folder, "income_ratios")


def trends_job(spark, folder):
    """Feature group ``trends`` at the default closing date."""
    return _family_from_folder(spark, folder, "trends")


def client_rollups_job(spark, folder):
    """Feature group ``client_rollups`` at the default closing date."""
    return _family_from_folder(spark, folder, "client_rollups")


def current_value_job(spark, folder):
    """Feature group ``current_value`` at the default closing date."""
    return _family_from_folder(spark, folder, "current_value")


def trailing_sum_job(spark, folder):
    """Feature group ``trailing_sum`` at the default closing date."""
    return _family_from_folder(spark, folder, "trailing_sum")


def trailing_max_job(spark, folder):
    """Feature group ``trailing_max`` at the default closing date."""
    return _family_from_folder(spark, folder, "trailing_max")


def trailing_mean_job(spark, folder):
    """Feature group ``trailing_mean`` at the default closing date."""
    return _family_from_folder(spark, folder, "trailing_mean")
