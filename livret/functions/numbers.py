"""Exact rounding and percentage helpers.

Decimal division in Spark keeps a bounded scale, so a quotient can be
rounded twice.  Ratios here are computed from integer numerators and
denominators with an exact integral division, then rounded half away from
zero once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INT38 = DecimalType(38, 0)


def _int(col: Column) -> Column:
    return col.cast(INT38)


def cents(col: Column) -> Column:
    """A money amount with at most two decimals, as an integer of cents."""
    return _int(col * 100)


def div_half_up(num: Column, den: Column) -> Column:
    """round_half_up(num / den) for integer-valued columns; NULL when either
    is NULL or den is 0."""
    n, d = _int(num), _int(den)
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * 2 + ad, ad * 2)
    negative = (n < 0) != (d < 0)
    res = F.when(negative & (q != 0), -q).otherwise(q)
    return F.when(d != 0, res.cast(INT38))


def pct(num: Column, den: Column, num_den: Column | None = None) -> Column:
    """100 * a / b rounded half up, from integer forms of a and b.

    ``num`` and ``den`` must be integers in the same unit (cents, counts);
    ``num_den`` divides the numerator further (a mean's count).
    """
    denominator = den if num_den is None else _int(den) * _int(num_den)
    return div_half_up(_int(num) * 100, denominator)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
