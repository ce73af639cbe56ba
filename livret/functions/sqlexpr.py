"""SQL-text expressions for wide generated projections.

Building a large expression from ``Column`` objects costs one JVM call per
node; a projection of a hundred generated features has tens of thousands
of nodes.  ``Sql`` builds the same expression as SQL text in Python and
hands it to Spark once (``to_column``), where it is parsed into the same
Catalyst expression.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_text(v) -> str:
    if isinstance(v, Sql):
        return v.text
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        return f"{v}BD"
    if isinstance(v, float):
        return f"{v!r}D"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"cannot write {v!r} as SQL")


class Sql:
    """An SQL expression as text, with Column-like operators."""

    __slots__ = ("text",)
    __hash__ = None

    def __init__(self, text: str):
        self.text = text

    def __repr__(self):
        return f"Sql({self.text})"

    def _op(self, op, other, swap=False):
        a, b = self.text, lit_text(other)
        return Sql(f"({b} {op} {a})" if swap else f"({a} {op} {b})")

    def __add__(self, o): return self._op("+", o)
    def __radd__(self, o): return self._op("+", o, True)
    def __sub__(self, o): return self._op("-", o)
    def __rsub__(self, o): return self._op("-", o, True)
    def __mul__(self, o): return self._op("*", o)
    def __rmul__(self, o): return self._op("*", o, True)
    def __gt__(self, o): return self._op(">", o)
    def __lt__(self, o): return self._op("<", o)
    def __ge__(self, o): return self._op(">=", o)
    def __le__(self, o): return self._op("<=", o)
    def __eq__(self, o): return self._op("=", o)
    def __ne__(self, o): return self._op("!=", o)
    def __and__(self, o): return self._op("AND", o)
    def __or__(self, o): return self._op("OR", o)
    def __invert__(self): return Sql(f"(NOT {self.text})")

    def isNull(self): return Sql(f"({self.text} IS NULL)")
    def isNotNull(self): return Sql(f"({self.text} IS NOT NULL)")
    def cast(self, t: str): return Sql(f"CAST({self.text} AS {t})")
    def isin(self, *vals): return Sql(f"({self.text} IN ({', '.join(lit_text(v) for v in vals)}))")


def col(name: str) -> Sql:
    return Sql(f"`{name}`")


def lit(v) -> Sql:
    return Sql(lit_text(v))


def call(fn: str, *args) -> Sql:
    return Sql(f"{fn}({', '.join(lit_text(a) for a in args)})")


def coalesce(*xs) -> Sql:
    return call("coalesce", *xs)


def greatest(*xs) -> Sql:
    return xs[0] if len(xs) == 1 else call("greatest", *xs)


class _Case:
    def __init__(self, branches):
        self.branches = branches

    def when(self, cond, value) -> "_Case":
        return _Case(self.branches + [(cond, value)])

    def otherwise(self, value) -> Sql:
        return self._sql(value)

    def _sql(self, default=None) -> Sql:
        parts = " ".join(f"WHEN {lit_text(c)} THEN {lit_text(v)}" for c, v in self.branches)
        tail = f" ELSE {lit_text(default)}" if default is not None else ""
        return Sql(f"(CASE {parts}{tail} END)")

    @property
    def text(self):
        return self._sql().text


def when(cond, value) -> _Case:
    return _Case([(cond, value)])


def as_sql(x) -> Sql:
    return Sql(x.text) if isinstance(x, _Case) else (x if isinstance(x, Sql) else lit(x))


def to_column(x) -> Column:
    return F.expr(as_sql(x).text)


# --- exact integer rounding, as SQL ------------------------------------------------------

def to_int(x) -> Sql:
    return as_sql(x).cast("DECIMAL(38,0)")


def cents(x) -> Sql:
    """A money amount with at most two decimals, as integer cents."""
    return (as_sql(x) * 100).cast("DECIMAL(38,0)")


def div_half_up(num, den) -> Sql:
    """round_half_up(num / den) of integer values; NULL on NULL or den = 0."""
    n, d = to_int(num), to_int(den)
    q = Sql(f"((abs({n.text}) * 2 + abs({d.text})) div (abs({d.text}) * 2))")
    signed = when((n < 0) != (d < 0), Sql(f"(- {q.text})")).otherwise(q)
    return when(d != 0, signed.cast("DECIMAL(38,0)")).otherwise(None)


def pct(num, den, num_den=None) -> Sql:
    """100 * a / b rounded half up from integer forms of a and b; ``num_den``
    divides the numerator further (the count of a mean)."""
    denominator = to_int(den) if num_den is None else to_int(den) * to_int(num_den)
    return div_half_up(to_int(num) * 100, denominator)
