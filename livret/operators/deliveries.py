"""Comparing two deliveries of a table: what was added, removed, changed or
repeated differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PANEL_KEY = ["ID_CONTRACT", "CD_ROLE", "DT_CLOSING"]


def _by_key(old: DataFrame, new: DataFrame, key: list[str], others: list[str]) -> DataFrame:
    """Numbers of rows (NB_OLD, NB_NEW) and the sorted sets of different rows (_a, _b) per
    key.  Both deliveries meet in one grouping, so each row is shuffled once.  Copies
    collapse on the map side, so a row repeated very often stays small."""
    marked = lambda delivery, is_new: delivery.select(*key, F.lit(is_new).alias("_is_new"), F.struct(*others).alias("_row"))
    rows = lambda is_new: F.sort_array(F.transform(F.filter("_rows", lambda r: r["_is_new"] == F.lit(is_new)),
                                                   lambda r: r["_row"]))
    return (marked(old, False).union(marked(new, True)).groupBy(*key)
            .agg(F.count_if(~F.col("_is_new")).alias("NB_OLD"), F.count_if("_is_new").alias("NB_NEW"),
                 F.collect_set(F.struct("_is_new", "_row")).alias("_rows"))
            .select(*key, "NB_OLD", "NB_NEW", rows(False).alias("_a"), rows(True).alias("_b")))


def delivery_diff(old: DataFrame, new: DataFrame, key: list[str] = PANEL_KEY) -> DataFrame:
    """One row per key on which the deliveries differ, with NB_OLD and NB_NEW rows.

    CHANGE is ADDED, REMOVED, CHANGED (a column outside the key differs, listed in
    CHANGED_COLUMNS in table order) or COPIES (only the numbers of rows differ).
    Values compare exactly and NULL equals only NULL, in keys too.  If different
    rows share a key, a column differs when its sets of values do, and all columns
    are listed when only their combinations differ.  Both deliveries have the
    same columns.
    """
    others = [c for c in old.columns if c not in key]
    both = _by_key(old, new, key, others)
    change = (F.when(F.col("NB_OLD") == 0, "ADDED").when(F.col("NB_NEW") == 0, "REMOVED")
              .when(F.col("_a") != F.col("_b"), "CHANGED").when(F.col("NB_OLD") != F.col("NB_NEW"), "COPIES"))
    values = lambda rows, c: F.sort_array(F.array_distinct(F.transform(rows, lambda r: r[c])))
    differing = F.filter(F.array(*[F.when(~values("_a", c).eqNullSafe(values("_b", c)), F.lit(c)) for c in others]),
                         lambda c: c.isNotNull())
    differing = F.when(F.size(differing) > 0, differing).otherwise(F.array(*map(F.lit, others)))
    none = F.array().cast("array<string>")
    return (both.withColumn("CHANGE", change).where(F.col("CHANGE").isNotNull())
            .select(*key, "CHANGE", F.when(F.col("CHANGE") == "CHANGED", differing).otherwise(none).alias("CHANGED_COLUMNS"),
                    "NB_OLD", "NB_NEW"))
