"""Cutting an ordered column into slices of about equal numbers of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SLICES = 50_000


def slice_of(df: DataFrame, column: str, rows: int) -> tuple[Column, int]:
    """The slice (from 0, in ascending order) of a bigint ``column``, and how many there are.

    Slices are bounded by quantiles of the whole column, so each holds about ``rows`` rows
    however the values are spread; equal values share a slice, and nulls are in slice 0.
    """
    wanted = min(MAX_SLICES, df.count() // rows + 1)
    cuts = []
    if wanted > 1:
        shares = [i / wanted for i in range(1, wanted)]
        cuts = sorted(set(df.select(F.percentile_approx(column, shares, 10 * wanted)).first()[0] or []))
    if not cuts:
        return F.lit(0), 1
    bounds, steps = F.lit(cuts), [1 << i for i in reversed(range(len(cuts).bit_length()))]
    # Binary search: how many bounds lie below the value.
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) < F.col(column), at + step).otherwise(at)), len(cuts) + 1
