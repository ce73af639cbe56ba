"""Joins on paired keys of different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = {
    "inner": "inner", "left": "left", "right": "right", "full": "full",
    "semi": "left_semi", "anti": "left_anti",
}


def join_key_pairs(left: DataFrame, right: DataFrame, left_on: list[str],
                   right_on: list[str], how: str = "left") -> DataFrame:
    """Join on paired keys of different names, keeping both key sets.

    Any join type of ``JOIN_TYPES``.  NULL keys never match.  The key lists
    must have the same, non-zero length.
    """
    if not left_on or len(left_on) != len(right_on):
        raise ValueError("key lists must be non-empty and of equal length")
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for a, b in zip(left_on, right_on):
        c = F.col(f"l.{a}") == F.col(f"r.{b}")
        cond = c if cond is None else cond & c
    return l.join(r, cond, JOIN_TYPES[how])
