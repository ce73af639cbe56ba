"""Ordered first-match rules over flags and codes, and the closing-row
segments built from them.

A rule table is a list of ``(conditions, outputs)``: ``conditions`` maps a
column to the value it must equal (``ANY`` matches anything, NULL
included); ``outputs`` is a label or a tuple of labels.  Rules compile to
one ``CASE WHEN`` chain, so they run inside generated code.  A row that no
rule covers takes the default, or fails the job with an error naming the
row's values when no default is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livret.operators.defaults import lgd_default_scope, with_defaults
from livret.operators.referentials import PRESEGMENTATION_SOURCES, CLOSING_KEY, Lookups, closing_rows, with_presegmentation

ANY = object()


def _condition(conditions: dict) -> Column:
    cond = F.lit(True)
    for col, value in conditions.items():
        if value is ANY:
            continue
        cond = cond & (F.col(col) == F.lit(value))
    return F.coalesce(cond, F.lit(False))


def first_match(rules, default=None, fail_on_miss: bool = False, describe: list[str] | None = None) -> Column:
    """Compile ordered rules into one column (a struct when outputs are
    tuples)."""
    def out(value):
        if isinstance(value, tuple):
            return F.struct(*[F.lit(v).cast("string").alias(f"_{i}") for i, v in enumerate(value)])
        return F.lit(value).cast("string")

    expr = None
    for conditions, value in rules:
        c = _condition(conditions)
        expr = F.when(c, out(value)) if expr is None else expr.when(c, out(value))
    if fail_on_miss:
        cols = describe or []
        shown = F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])
        miss = F.raise_error(F.concat(F.lit("no rule covers ("), shown, F.lit(")")))
        return expr.otherwise(miss) if expr is not None else miss
    fallback = out(default) if default is not None else F.lit(None)
    return expr.otherwise(fallback) if expr is not None else fallback


# --- labelled code pairs ------------------------------------------------------------------

# The pair rules: (A,A) and (B,B) win, C wins against anything, (A,B) and (B,A) lose.
PAIR_RULES = [
    ({"a": "A", "b": "A"}, "gagner"),
    ({"a": "B", "b": "B"}, "gagner"),
    ({"a": "C", "b": ANY}, "gagner"),
    ({"a": "A", "b": "B"}, "perdu"),
    ({"a": "B", "b": "A"}, "perdu"),
]


def pair_rules(pairs: DataFrame, rules=PAIR_RULES, default: str | None = None) -> DataFrame:
    """Label each (a, b) pair by the first matching rule; an uncovered pair
    takes ``default`` or, without one, fails the job naming the pair."""
    label = first_match(rules, default=default, fail_on_miss=default is None, describe=["a", "b"])
    return pairs.select("a", "b", label.alias("label"))


# --- closing-row segments ------------------------------------------------------------------

# Probability-of-default pre-segment, first match wins.
PD_RULES = [
    ({"TOP_DEFAUT": 1}, "DEFAUT"),
    ({"TOP_PLAN": 1}, "PLAN"),
    ({"TOP_CARTE": 1, "TOP_ACTIVITE": 1}, "CARTE_ACTIVE"),
    ({"TOP_CARTE": 1}, "CARTE_INACTIVE"),
    ({"TOP_AMORT": 1, "TOP_AMORT_AUTO": 1}, "AMORT_AUTO"),
    ({"TOP_AMORT": 1}, "AMORT"),
]

# Conversion-factor pre-segment.
CF_RULES = [
    ({"TOP_DEFAUT": 1}, "DEFAUT"),
    ({"TOP_PLAN": 1}, "PLAN"),
    ({"TOP_CARTE": 1, "TOP_HB_ELEVE": 1}, "CARTE_HB_ELEVE"),
    ({"TOP_CARTE": 1, "TOP_HB_FAIBLE": 1}, "CARTE_HB_FAIBLE"),
    ({"TOP_CARTE": 1, "TOP_HB_NUL": 1}, "CARTE_HB_NUL"),
    ({"TOP_AMORT": 1, "TOP_HB_POSITIF": 1}, "AMORT_HB_POSITIF"),
    ({"TOP_AMORT": 1, "TOP_HB_NUL": 1}, "AMORT_HB_NUL"),
]

# Loss-given-default model routing: (score model, tree model, model).
LGD_MODEL_RULES = [
    ({"TOP_DEFAUT": 1}, (None, "ARB_DEF", "LGD_DEF")),
    ({"TOP_PLAN": 1}, (None, "ARB_PLAN", "LGD_PLAN")),
    ({"TOP_CARTE": 1, "TOP_ACTIVITE": 1}, ("SCO_CARTE_ACT", None, "LGD_CARTE_ACT")),
    ({"TOP_CARTE": 1}, ("SCO_CARTE_INA", None, "LGD_CARTE_INA")),
    ({"TOP_AMORT": 1}, ("SCO_AMORT", "ARB_AMORT", "LGD_AMORT")),
]
LGD_MODEL_DEFAULT = (None, None, "LGD_AUTRE")

# Pre-segment of defaulted exposures for the loss model.
LGDD_RULES = [
    ({"TOP_CARTE": 1, "TOP_ACTIVITE": 1}, "CARTE_ACTIVE"),
    ({"TOP_CARTE": 1}, "CARTE_INACTIVE"),
    ({"TOP_AMORT": 1, "TOP_AMORT_AUTO": 1}, "AMORT_AUTO"),
    ({"TOP_AMORT": 1}, "AMORT"),
]
OTHER = "AUTRE"


def with_segments(flags: DataFrame, pd_rules=PD_RULES, cf_rules=CF_RULES, lgd_rules=LGD_MODEL_RULES,
                  lgd_default=LGD_MODEL_DEFAULT, lgdd_rules=LGDD_RULES) -> DataFrame:
    """Add every pre-segment and the loss-model routing to rows carrying the
    presegmentation flags, the default flags and the default sequence."""
    model = first_match(lgd_rules, default=lgd_default)
    return flags.select(
        "*",
        first_match(pd_rules, default=OTHER).alias("PRESEGMENT_PD"),
        first_match(cf_rules, default=OTHER).alias("PRESEGMENT_CF"),
        model["_0"].alias("ID_MODELE_LGD_SCORE"),
        model["_1"].alias("ID_MODELE_LGD_ARBRE"),
        model["_2"].alias("ID_MODELE_LGD"),
        first_match(lgdd_rules, default=OTHER).alias("PRESEGMENT_LGDD"),
        lgd_default_scope(flags).alias("PERIMETRE_LGDD"))


def closing_flags(panel: DataFrame, default_event: DataFrame, code_list: DataFrame,
                  product_tree: DataFrame, company_label: DataFrame, d="2021-06-30") -> DataFrame:
    """Closing rows with presegmentation flags, default flags (0 when the
    contract has no event) and the latest-default sequence."""
    closing = closing_rows(panel, d, PRESEGMENTATION_SOURCES)
    lookups = Lookups.build(code_list, product_tree, company_label)
    df = with_presegmentation(closing, lookups)
    return with_defaults(df, default_event, lookups, d)


# --- jobs over a data folder ----------------------------------------------------------
# Each ``<name>_job(spark, folder)`` reads the tables it needs from ``folder`` (stored as
# ``<table>.parquet``) and applies ``<name>`` with its default parameters (closing date
# 2021-06-30 where one applies).

def _flags_from_folder(spark, folder):
    from livret.operators.referentials import read_product_tree
    from livret.sources.tables import read_table
    r = lambda n: read_table(spark, folder, n)
    return closing_flags(r("risk_panel"), r("default_event"), r("code_list"),
                         read_product_tree(spark, folder), r("company_label"))


def segment_pd_job(spark, folder):
    return with_segments(_flags_from_folder(spark, folder)).select(*CLOSING_KEY, "PRESEGMENT_PD")


def segment_cf_job(spark, folder):
    return with_segments(_flags_from_folder(spark, folder)).select(*CLOSING_KEY, "PRESEGMENT_CF")


def route_lgd_model_job(spark, folder):
    return with_segments(_flags_from_folder(spark, folder)).select(
        *CLOSING_KEY, "ID_MODELE_LGD_SCORE", "ID_MODELE_LGD_ARBRE", "ID_MODELE_LGD")


def segment_lgd_default_job(spark, folder):
    return with_segments(_flags_from_folder(spark, folder)).select(*CLOSING_KEY, "PRESEGMENT_LGDD")


def closing_segments_job(spark, folder):
    return with_segments(_flags_from_folder(spark, folder)).select(
        *CLOSING_KEY, "PRESEGMENT_PD", "PRESEGMENT_CF", "ID_MODELE_LGD", "PRESEGMENT_LGDD", "PERIMETRE_LGDD")


def segment_summary(segments: DataFrame) -> DataFrame:
    """Closing rows, total outstanding balance and defaulted rows per
    (PD pre-segment, CF pre-segment)."""
    return segments.groupBy("PRESEGMENT_PD", "PRESEGMENT_CF").agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.sum("ENCOURS_CTR").cast("decimal(38,2)").alias("encours_total"),
        F.sum("TOP_DEFAUT").cast("bigint").alias("nb_defaut"))


def segment_summary_job(spark, folder):
    return segment_summary(with_segments(_flags_from_folder(spark, folder)))
