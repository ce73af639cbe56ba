"""Month-end positions: one row per contract and calendar month, and the
pre-segment the contract had at the end of that month.

``rules.closing_flags`` answers for one closing date.  Here every month of a
range is answered in one pass over the panel: each default event is spread
over the month ends at which it counts, so both sides meet on contract and
month in an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import as_date, month_end, month_start
from livret.functions.numbers import flag
from livret.operators.referentials import PRESEGMENTATION_SOURCES, Lookups, with_presegmentation
from livret.operators.rules import CF_RULES, OTHER, PD_RULES, first_match

AS_OF = "AS_OF"


def month_positions(panel: DataFrame, columns=(), first=None, last="2021-06-30") -> DataFrame:
    """The holder row of each contract and month from ``first``'s month (default:
    all) to ``last``'s: ID_CONTRACT, AS_OF (the month's last day), DT_CLOSING and
    ``columns``.  Of several closings in a month the latest counts.

    Copies of a row, and the closings of one month, are reduced on the map side.
    """
    closing = F.col("DT_CLOSING")
    rows = panel.where((F.col("CD_ROLE") == "HOLDER") & (closing <= F.lit(month_end(as_date(last)))))
    if first is not None:
        rows = rows.where(closing >= F.lit(month_start(as_date(first))))
    columns = list(dict.fromkeys(columns))
    return (rows.groupBy("ID_CONTRACT", F.last_day(closing).alias(AS_OF))
            .agg(F.max(F.struct("DT_CLOSING", *columns)).alias("_row"))
            .select("ID_CONTRACT", AS_OF, "_row.*"))


def default_states(default_event: DataFrame, lookups: Lookups, first, last) -> DataFrame:
    """TOP_DEFAUT and TOP_PLAN of the default roll-up at every month end from
    ``first``'s month to ``last``'s, one row per contract and month with events."""
    until = F.least(F.coalesce(F.date_sub("dt_record_end", 1), F.lit(month_end(as_date(last)))), F.lit(month_end(as_date(last))))
    since = F.greatest("dt_record_start", "DT_DEFAULT_START", F.lit(month_start(as_date(first))))
    events = (default_event.select("*", since.alias("_since"), until.alias("_until")).where("_since <= _until")
              .join(lookups.plan, F.col("DEFAULT_CRITERION") == F.col("_plan_code"), "left"))
    months = F.sequence(F.trunc("_since", "month"), F.trunc("_until", "month"), F.expr("INTERVAL 1 MONTH"))
    spread = events.select("*", F.explode(months).alias("_month")).withColumn(AS_OF, F.last_day("_month")).where(F.col(AS_OF) <= F.col("_until"))
    end = F.col("DT_DEFAULT_END")
    return spread.groupBy("ID_CONTRACT", AS_OF).agg(
        F.max(flag(end.isNull() | (end >= F.col("_month")))).alias("TOP_DEFAUT"),
        F.max(flag(F.col("_is_plan"))).alias("TOP_PLAN"))


def with_presegments(positions: DataFrame, default_event: DataFrame, lookups: Lookups, first, last) -> DataFrame:
    """Add PRESEGMENT_PD and PRESEGMENT_CF, each as of the row's AS_OF and from
    the events recorded by then.  ``positions`` carry ``PRESEGMENTATION_SOURCES``
    and lie between ``first`` and ``last``."""
    states = default_states(default_event, lookups, first, last)
    rows = with_presegmentation(positions, lookups).join(states, ["ID_CONTRACT", AS_OF], "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("TOP_DEFAUT", "TOP_PLAN")})
    return rows.select(*positions.columns, first_match(PD_RULES, default=OTHER).alias("PRESEGMENT_PD"),
                       first_match(CF_RULES, default=OTHER).alias("PRESEGMENT_CF"))


def segmented_positions(panel: DataFrame, default_event: DataFrame, lookups: Lookups, first, last) -> DataFrame:
    """Month-end positions from ``first`` to ``last`` with their pre-segments."""
    return with_presegments(month_positions(panel, PRESEGMENTATION_SOURCES, first, last), default_event, lookups, first, last)


def first_closing(panel: DataFrame):
    """The earliest closing date of the panel, None if it has no rows."""
    return panel.agg(F.min("DT_CLOSING")).first()[0]
