"""A brute-force model of the trailing-history features: plain Python loops
over the panel rows, written from the feature definitions, to test the Spark
plan against."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

LATE, ARREARS, FLOOR = 1, 2, 100


def mnum(d: dt.date) -> int:
    return d.year * 12 + d.month


def r0(x):
    if x is None:
        return None
    return Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_UP)


def pct(a, b):
    if a is None or b is None or b == 0:
        return None
    return r0(Decimal(100) * Decimal(a) / Decimal(b))


def ssum(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs, Decimal(0)) if xs else None


def smax(xs):
    xs = [x for x in xs if x is not None]
    return max(xs) if xs else None


def count(conds):
    return sum(1 for c in conds if c)


def run(conds):
    best = cur = 0
    for c in conds:
        cur = cur + 1 if c else 0
        best = max(best, cur)
    return best


def moves(x, n, rise):
    out = []
    for k in range(n - 1):
        a, b = x(k), x(k + 1)
        out.append(a is not None and b is not None and (a > b if rise else a < b))
    return out


def model(rows: list[dict], d: dt.date) -> dict:
    """rows: panel rows as dicts.  Returns {(ctr, clt): {feature: value}}."""
    dm = mnum(d)
    seen, hold = set(), []
    for r in rows:
        key = tuple(sorted((k, str(v)) for k, v in r.items()))
        if key in seen:
            continue
        seen.add(key)
        if r["CD_ROLE"] == "HOLDER" and r["DT_CLOSING"] is not None:
            k = dm - mnum(r["DT_CLOSING"])
            if k >= 0:
                hold.append({**r, "k": k})
    by_ctr, by_clt = {}, {}
    for r in hold:
        by_ctr.setdefault(r["ID_CONTRACT"], []).append(r)
        if r["ID_CLT_EXPO"] is not None:
            by_clt.setdefault(r["ID_CLT_EXPO"], []).append(r)

    def created(rs, col):
        ds = [r[col] for r in rs if r[col] is not None]
        return min(ds) if ds else None

    def slots(rs, creation):
        kc = dm - mnum(creation) if creation is not None else None
        per_k = {}
        for r in rs:
            if kc is not None and r["k"] > kc:
                continue
            per_k.setdefault(r["k"], []).append(r)

        def x(col):
            def get(k):
                vals = [r[col] for r in per_k.get(k, []) if r[col] is not None]
                return max(vals) if vals else None
            return get
        return x, per_k

    ctr_feat = {}
    for c, rs in by_ctr.items():
        cc = created(rs, "DT_CREATION_CTR")
        x, per_k = slots(rs, cc)
        bal, pay, unpaid, util = x("ENCOURS_CTR"), x("AMT_MONTH_PAY_CTR"), x("NB_TOT_IMP_CTR"), x("UTIL_CTR")
        lim, typ, out, due = x("AMT_DMA_CTR"), x("CD_PROD_TYPE_CTR"), x("AMT_OUTSTANDING_CTR"), x("AMT_PAST_DUE_CTR")
        inst, inc = x("AMT_CURRENT_MATURITY_CTR"), x("REV_TOT")
        W = lambda f, n, lo=0: [f(k) for k in range(lo, n)]
        f = {}
        f["_kc"] = dm - mnum(cc) if cc else None
        f["NB_IMP_CTR"] = r0(unpaid(0))
        for n in (3, 6, 9, 12):
            f[f"SUM_PAY_L{n}M_CTR"] = r0(ssum(W(pay, n)))
        s6 = ssum(W(pay, 6))
        f["SUM_PAY_L6M_CTR_MAJ"] = r0(s6 if s6 is not None else 0)
        f["SUM_BAL_L9M_CTR"] = r0(ssum(W(bal, 9)))
        f["NB_TOT_IMP_L6M_CTR"] = r0(ssum(W(unpaid, 6)))
        f["MAX_UTIL_L12M_CTR"] = r0(smax(W(util, 12)))
        f["MAX_BAL_L12M_CTR"] = r0(smax(W(bal, 12)))
        f["NB_MAX_RET_L3M_CTR"] = r0(smax(W(unpaid, 3)))
        late = lambda n: [v is not None and v >= LATE for v in W(unpaid, n)]
        arr = lambda n: [v is not None and v >= ARREARS for v in W(unpaid, n)]
        f["NB_MOIS_RET_L6M_CTR"] = Decimal(count(late(6)))
        f["NB_MOIS_RET_L12M_CTR"] = count(late(12))
        f["NB_MOIS_PAY_L3M_CTR"] = count([v is not None and v > 0 for v in W(pay, 3)])
        f["NB_MOIS_PAY_L6M_CTR"] = count([v is not None and v > 0 for v in W(pay, 6)])
        f["NB_ACT_SIG_L6M_CTR"] = count([v is not None and v > FLOOR for v in W(bal, 6)])
        f["NB_ACT_SIG_L12M_CTR"] = count([v is not None and v > FLOOR for v in W(bal, 12)])
        f["NB_AG_BAL_L12M_CTR"] = count(moves(bal, 12, True))
        f["NB_AGC_BAL_L3M_CTR"] = Decimal(run(moves(bal, 3, True)))
        f["NB_AGC_BAL_L6M_CTR"] = run(moves(bal, 6, True))
        f["NB_DMC_BAL_L3M_CTR"] = run(moves(bal, 3, False))
        f["UT_DIM_CS_L3M_CTR"] = Decimal(run(moves(util, 3, False)))
        f["OVERL_CONS_L12M_CTR"] = run([bal(k) is not None and lim(k) is not None and bal(k) > lim(k)
                                        and typ(k) != "CL" for k in range(12)])
        f["PAY_CONS_L3M_CTR"] = run([v is not None and v > 0 for v in W(pay, 3)])
        f["RET_CONS_L3M_CTR"] = Decimal(run(late(3)))
        pays = [r["DT_LAST_PAYMENT_CTR"] for k, rr in per_k.items() for r in rr if r["DT_LAST_PAYMENT_CTR"] is not None]
        p = dm - mnum(max(pays)) if pays else None
        f["ANC_DER_PAY_L6M_CTR"] = p if p is not None and 0 <= p < 6 else None
        f["ANC_DER_PAY_L9M_CTR"] = p if p is not None and 0 <= p < 9 else None
        first = [k for k, a in enumerate(arr(3)) if a]
        f["ANC_DER_IMP_L3M_CTR"] = Decimal(first[0]) if first else None
        f["ANC_CTR"] = dm - mnum(cc) if cc else None
        to_c = lambda v: None if v is None else Decimal(v)
        f["RT_BAL1_MAXL3M_CTR"] = pct(bal(0), smax(W(bal, 3)))
        f["RT_BAL1_MAXL12M_CTR"] = pct(bal(0), f["MAX_BAL_L12M_CTR"])
        f["RT_PAYL6M_MNS7_CTR"] = pct(ssum(W(pay, 6)), inst(6))
        f["RT_PAYL6M_BAL0_CTR"] = pct(f["SUM_PAY_L6M_CTR"], bal(0))
        f["RT_PAYL12M_BAL0_CTR"] = pct(f["SUM_PAY_L12M_CTR"], bal(0))
        f["RT_PAYL8M_BAL9_CTR"] = pct(f["SUM_PAY_L9M_CTR"], f["SUM_BAL_L9M_CTR"])
        f["RT_PAY_L6M_CTR"] = pct(f["NB_MOIS_PAY_L6M_CTR"], 6)
        f["RT_ENC_REVTOT_CTR"] = pct(bal(0), inc(0))
        f["RT_SREC_REVTOT_CTR"] = pct(due(0), inc(0))

        def u(k):
            if util(k) is not None:
                return util(k)
            if out(k) is None or due(k) is None:
                return None
            return pct(out(k) + due(k), lim(k))
        evo = None if typ(0) == "CL" or u(0) is None or u(2) is None else r0(u(0) - u(2))
        f["EVO_UTIL_L3M_CTR"] = evo
        ctr_feat[c] = f

    clt_feat = {}
    for c, rs in by_clt.items():
        cl = created(rs, "DT_CREATION_CLT")
        x, per_k = slots(rs, cl)
        bal, due, unpaid, pay = x("ENCOURS_CLT"), x("AMT_PAST_DUE_CLT"), x("NB_TOT_IMP_CLT"), x("AMT_MONTH_PAY_CLT")
        book, inst = x("AMT_BALANCE_CLT"), x("AMT_CURRENT_MATURITY_CLT")
        W = lambda f, n, lo=0: [f(k) for k in range(lo, n)]
        g = {}
        g["AMT_IMP_CLT"] = r0(due(0))
        g["NB_IMP_CLT"] = r0(unpaid(0))
        g["SUM_BAL_L3M_CLT"] = r0(ssum(W(bal, 3)))
        g["SUM_BAL_L46M_CLT"] = r0(ssum(W(bal, 6, 3)))
        g["NB_TOT_IMP_L12M_CLT"] = r0(ssum(W(unpaid, 12)))
        g["AMT_MAX_RET_L6M_CLT"] = r0(smax(W(due, 6)))
        g["MAX_BAL_L12M_CLT"] = r0(smax(W(bal, 12)))
        pos = [v for v in W(bal, 6) if v is not None and v > 0]
        g["MEAN_POS_B_L6M_CLT"] = r0(sum(pos, Decimal(0)) / len(pos)) if pos else None
        late = lambda n: [v is not None and v >= LATE for v in W(unpaid, n)]
        arr = lambda n: [v is not None and v >= ARREARS for v in W(unpaid, n)]
        g["NB_MOIS_RET_L12M_CLT"] = count(late(12))
        g["NB_MOIS_IMP_L6M_CLT"] = count(arr(6))
        g["NB_MOIS_IMP_L9M_CLT"] = count(arr(9))
        g["NB_MOIS_IMP_L12M_CLT"] = count(arr(12))
        g["NB_MOIS_PAY_L3M_CLT"] = count([v is not None and v > 0 for v in W(pay, 3)])
        g["NB_ACT_L6M_CLT"] = count([v is not None and v > 0 for v in W(bal, 6)])
        g["NB_AG_BAL_L12M_CLT"] = count(moves(bal, 12, True))
        g["NB_DM_BAL_L12M_CLT"] = count(moves(bal, 12, False))
        g["NB_AGC_BAL_L6M_CLT"] = run(moves(bal, 6, True))
        g["NB_AGC_BAL_L9M_CLT"] = run(moves(bal, 9, True))
        g["NB_AGC_BAL_L12M_CLT"] = run(moves(bal, 12, True))
        g["NB_DMC_BAL_L3M_CLT"] = run(moves(bal, 3, False))
        g["NB_DMC_BAL_L12M_CLT"] = run(moves(bal, 12, False))
        g["IMP_CONS_L3M_CLT"] = run(arr(3))
        g["IMP_CONS_L12M_CLT"] = run(arr(12))
        first = [k for k, a in enumerate(arr(12)) if a]
        g["ANC_DER_IMP_L12M_CLT"] = first[0] if first else None
        g["DT_CREATION_CLT_AVEC_HISTO"] = created(rs, "DT_CREATION_CTR")
        g["RT_BAL1_MAXL3M_CLT"] = pct(bal(0), smax(W(bal, 3)))
        g["RT_BAL1_MAXL6M_CLT"] = pct(bal(0), smax(W(bal, 6)))
        g["RT_BAL1_MAXL12M_CLT"] = pct(bal(0), g["MAX_BAL_L12M_CLT"])
        g["RT_PAYL3M_BAL4_CLT"] = pct(ssum(W(pay, 3)), bal(3))
        g["RT_SREC_BAL_L12M_CLT"] = pct(ssum(W(due, 12)), ssum(W(bal, 12)))
        both = [due(k) + inst(k) for k in range(12) if due(k) is not None and inst(k) is not None]
        g["RT1_SREC_BAL_L12M_CLT_BIS"] = pct(ssum(both) if both else None, ssum(W(bal, 12)))
        d3 = [v for v in W(due, 3) if v is not None]
        g["RT_MIMPL3_IMPL4_CLT"] = pct(sum(d3, Decimal(0)) / len(d3) if d3 else None, due(3))
        g["NB_IMPCIMP_L12M_CLT"] = pct(g["IMP_CONS_L12M_CLT"], g["NB_MOIS_IMP_L12M_CLT"])
        g["RT_BAL_L3ML6M_CLT"] = pct(g["SUM_BAL_L3M_CLT"], g["SUM_BAL_L46M_CLT"])
        g["_BOOK0"] = book(0)
        clt_feat[c] = g

    k0 = {}
    for r in hold:
        if r["k"] == 0:
            key = (r["ID_CONTRACT"], r["ID_CLT_EXPO"])
            cur = k0.setdefault(key, {"TOP_CP_CTR": r["TOP_CP_CTR"], "TOP_CL_CTR": r["TOP_CL_CTR"]})
            cur["TOP_CP_CTR"] = max(cur["TOP_CP_CTR"], r["TOP_CP_CTR"])
            cur["TOP_CL_CTR"] = max(cur["TOP_CL_CTR"], r["TOP_CL_CTR"])
    future = {k for k in k0 if (ctr_feat[k[0]]["_kc"] or 0) < 0}  # created after the closing month
    held = {}
    for r in hold:
        if r["ID_CLT_EXPO"] is not None:
            held.setdefault(r["ID_CLT_EXPO"], set()).add(r["ID_CONTRACT"])

    result = {}
    zero_clt = {"NB_MOIS_RET_L12M_CLT", "NB_MOIS_IMP_L6M_CLT", "NB_MOIS_IMP_L9M_CLT", "NB_MOIS_IMP_L12M_CLT",
                "NB_MOIS_PAY_L3M_CLT", "NB_ACT_L6M_CLT", "NB_AG_BAL_L12M_CLT", "NB_DM_BAL_L12M_CLT",
                "NB_AGC_BAL_L6M_CLT", "NB_AGC_BAL_L9M_CLT", "NB_AGC_BAL_L12M_CLT", "NB_DMC_BAL_L3M_CLT",
                "NB_DMC_BAL_L12M_CLT", "IMP_CONS_L3M_CLT", "IMP_CONS_L12M_CLT"}
    for (c, l), top in k0.items():
        f = dict(ctr_feat[c])
        g = clt_feat.get(l) if l is not None else None
        if g is None:
            g = {n: (0 if n in zero_clt else None) for n in next(iter(clt_feat.values())).keys()}
            g["DT_CREATION_CLT_AVEC_HISTO"] = None
        f.update(g)
        f["RT1_SREC_BAL_L12M_CLT"] = (f["RT1_SREC_BAL_L12M_CLT_BIS"]
                                      if f["ANC_CTR"] is not None and f["ANC_CTR"] >= 12 else None)
        if l is None:
            for n in ("NB_CP_CLT", "NB_CL_CLT", "SUM_PAY_L3M_CLT", "SUM_PAY_L6M_CLT",
                      "RT_PAYL3M_BAL0_CLT", "RT_PAYL6M_BAL0_CLT"):
                f[n] = None
        else:
            mine = [(cc, t) for (cc, ll), t in k0.items() if ll == l and (cc, ll) not in future]
            f["NB_CP_CLT"] = sum(t["TOP_CP_CTR"] for _, t in mine)
            f["NB_CL_CLT"] = sum(t["TOP_CL_CTR"] for _, t in mine)
            f["SUM_PAY_L3M_CLT"] = ssum([ctr_feat[cc]["SUM_PAY_L3M_CTR"] for cc, _ in mine])
            f["SUM_PAY_L6M_CLT"] = ssum([ctr_feat[cc]["SUM_PAY_L6M_CTR"] for cc in held.get(l, ())])
            f["RT_PAYL3M_BAL0_CLT"] = pct(f["SUM_PAY_L3M_CLT"], g["_BOOK0"])
            f["RT_PAYL6M_BAL0_CLT"] = pct(f["SUM_PAY_L6M_CLT"], g["_BOOK0"])
        result[(c, l)] = f
    return result
