"""Referential lookups on the closing rows of the monthly panel.

Closing rows are the distinct panel rows whose closing date falls in the
month of ``d``, one per (ID_CONTRACT, CD_ROLE, DT_CLOSING), all roles.

The referentials (code lists, product tree, company labels) hold lists of
codes.  Each is exploded and reduced to **one row per lookup key** before
the join, so a lookup can never multiply closing rows, and each reduced
table is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import as_date, in_month
from livret.functions.numbers import flag
from dataclasses import dataclass


CLOSING_KEY = ["ID_CONTRACT", "CD_ROLE", "DT_CLOSING"]
DEFAULT_AUTO = ("AUTO",)
HIGH_OFF_BALANCE = 30000


def closing_rows(panel: DataFrame, d="2021-06-30", columns: tuple[str, ...] | None = None) -> DataFrame:
    """Panel rows of d's month, one per (contract, role, closing date).
    Panel rows equal on that key are copies, so removing exact repeats
    leaves one row per key.  ``distinct`` removes copies on the map side
    first, so even a row copied very many times never lands whole in one
    task.  Only ``columns`` beside the key are read if they are given."""
    d = as_date(d)
    if columns is not None:
        panel = panel.select(*dict.fromkeys([*CLOSING_KEY, *columns]))
    return panel.where(in_month(F.col("DT_CLOSING"), d)).distinct()


def code_lists(code_list: DataFrame) -> DataFrame:
    """One row per (TOP_PRESEG, CODE); NULL codes dropped."""
    return (code_list.select("TOP_PRESEG", F.explode("LIST").alias("CODE"))
            .where(F.col("CODE").isNotNull()).distinct())


def codes_of(code_list: DataFrame, name: str) -> DataFrame:
    """The distinct codes of one list."""
    return code_lists(code_list).where(F.col("TOP_PRESEG") == name).select("CODE").distinct()


@dataclass
class Lookups:
    """The referentials reduced to one row per lookup key.  Spark broadcasts
    those that its size limit allows."""
    card: DataFrame | None = None      # _code, _in_card
    amort: DataFrame | None = None     # _code, _in_amort
    plan: DataFrame | None = None      # _plan_code, _is_plan
    levels: DataFrame | None = None    # _code, PRODNV1..3
    exact: DataFrame | None = None     # _s1, _p1, _exact
    generic: DataFrame | None = None   # _s2, _generic

    @classmethod
    def build(cls, code_list: DataFrame | None, product_tree: DataFrame | None = None,
              company_label: DataFrame | None = None) -> "Lookups":
        frames = {}
        if code_list is not None:
            frames["card"] = codes_of(code_list, "TOP_CARTE").select(F.col("CODE").alias("_code"),
                                                                     F.lit(True).alias("_in_card"))
            frames["amort"] = codes_of(code_list, "TOP_AMORT").select(F.col("CODE").alias("_code"),
                                                                      F.lit(True).alias("_in_amort"))
            frames["plan"] = codes_of(code_list, "TOP_PLAN").select(F.col("CODE").alias("_plan_code"),
                                                                    F.lit(True).alias("_is_plan"))
        if product_tree is not None:
            frames["levels"] = product_levels(product_tree).withColumnRenamed("CODE", "_code")
        if company_label is not None:
            entries = company_entries(company_label)
            frames["exact"] = (entries.where(F.col("CD_ACCOUNTING_PRODNUM").isNotNull())
                               .groupBy("SOCFIN", "CD_ACCOUNTING_PRODNUM").agg(F.min("_lab").alias("_exact"))
                               .select(F.col("SOCFIN").alias("_s1"), F.col("CD_ACCOUNTING_PRODNUM").alias("_p1"),
                                       "_exact"))
            frames["generic"] = (entries.where(F.col("CD_ACCOUNTING_PRODNUM").isNull())
                                 .groupBy("SOCFIN").agg(F.min("_lab").alias("_generic"))
                                 .select(F.col("SOCFIN").alias("_s2"), "_generic"))
        return cls(**frames)


def lookups_of(code_list, product_tree=None, company_label=None) -> Lookups:
    return code_list if isinstance(code_list, Lookups) else Lookups.build(code_list, product_tree, company_label)


def _member(df: DataFrame, col: str, marks: DataFrame, flag_name: str) -> DataFrame:
    """Add ``flag_name`` = the value of ``col`` is one of the codes."""
    return (df.join(marks, F.col(col) == F.col("_code"), "left").drop("_code")
            .withColumn(flag_name, F.coalesce(F.col(flag_name), F.lit(False))))


def not_cl(col: str = "CD_PROD_TYPE_CTR") -> Column:
    """Product type other than CL (a NULL type counts as other)."""
    return F.col(col).isNull() | (F.col(col) != "CL")


def with_product_flags(closing: DataFrame, code_list) -> DataFrame:
    """TOP_CARTE: not an amortising-loan type and the product is not in the
    card list.  TOP_AMORT: amortising-loan type or product in the
    amortising list.  Codes compare exactly.  ``code_list`` is the table or
    prepared ``Lookups``."""
    lk = lookups_of(code_list)
    df = _member(closing, "CD_PROD_COM_CTR", lk.card, "_in_card")
    df = _member(df, "CD_PROD_COM_CTR", lk.amort, "_in_amort")
    return (df.withColumn("TOP_CARTE", flag(not_cl() & ~F.col("_in_card")))
            .withColumn("TOP_AMORT", flag((F.col("CD_PROD_TYPE_CTR") == "CL") | F.col("_in_amort")))
            .drop("_in_card", "_in_amort"))


def product_levels(product_tree: DataFrame) -> DataFrame:
    """One row per product code with its three levels.  When a code is listed
    in several rows the row stored last wins: by ``_file`` and ``_row`` when
    the table was read with its storage position, else by reading order."""
    if "_row" in product_tree.columns:
        pos = F.struct(F.col("_file"), F.col("_row"))
    else:
        pos = F.monotonically_increasing_id()
    rows = product_tree.select(F.explode("CD_PROD_COM_LIST").alias("CODE"), pos.alias("_pos"),
                               F.struct("PRODNV1", "PRODNV2", "PRODNV3").alias("_lv"))
    return (rows.where(F.col("CODE").isNotNull()).groupBy("CODE")
            .agg(F.max_by("_lv", "_pos").alias("_lv"))
            .select("CODE", "_lv.PRODNV1", "_lv.PRODNV2", "_lv.PRODNV3"))


def with_product_hierarchy(closing: DataFrame, product_tree) -> DataFrame:
    """PRODNV1-3 of the row's product code (``product_tree`` is the table or
    prepared ``Lookups``)."""
    if isinstance(product_tree, Lookups):
        levels = product_tree.levels
    else:
        levels = Lookups.build(None, product_tree).levels
    return closing.join(levels, F.col("CD_PROD_COM_CTR") == F.col("_code"), "left").drop("_code")


def company_entries(company_label: DataFrame) -> DataFrame:
    return (company_label.select(F.explode("ID_SOCFIN_LIST").alias("SOCFIN"), "CD_ACCOUNTING_PRODNUM",
                                 F.struct("LIBELSOC", "LIBELRGPT").alias("_lab"))
            .where(F.col("SOCFIN").isNotNull()))


def with_company_labels(closing: DataFrame, company_label) -> DataFrame:
    """LIBELSOC and LIBELRGPT: first the entries naming both the company and
    the accounting product, else the company's entries without a product;
    the smallest LIBELSOC among several matches of one level
    (``company_label`` is the table or prepared ``Lookups``)."""
    if isinstance(company_label, Lookups):
        exact, generic = company_label.exact, company_label.generic
    else:
        lk = Lookups.build(None, None, company_label)
        exact, generic = lk.exact, lk.generic
    df = (closing.join(exact, (F.col("ID_SOCFIN") == F.col("_s1"))
                       & (F.col("CD_ACCOUNTING_PRODNUM") == F.col("_p1")), "left")
          .join(generic, F.col("ID_SOCFIN") == F.col("_s2"), "left"))
    lab = F.coalesce(F.col("_exact"), F.col("_generic"))
    return (df.withColumn("LIBELSOC", lab["LIBELSOC"]).withColumn("LIBELRGPT", lab["LIBELRGPT"])
            .drop("_s1", "_p1", "_exact", "_s2", "_generic"))


def with_off_balance_bands(closing: DataFrame, high=HIGH_OFF_BALANCE) -> DataFrame:
    """High (>= high), low (0 < x < high), positive (> 0) and nil (<= 0)
    bands of the off-balance amount; a NULL amount sets no band."""
    x = F.col("AMT_OFF_BALANCE_CTR")
    return (closing.withColumn("TOP_HB_ELEVE", flag(x >= high))
            .withColumn("TOP_HB_FAIBLE", flag((x > 0) & (x < high)))
            .withColumn("TOP_HB_POSITIF", flag(x > 0))
            .withColumn("TOP_HB_NUL", flag(x <= 0)))


def with_activity_flags(df: DataFrame, auto=DEFAULT_AUTO) -> DataFrame:
    """TOP_ACTIVITE: positive balance.  TOP_AMORT_AUTO: the group label or
    the first product level is in the automotive set (exact text).  Needs
    the company labels and product hierarchy columns."""
    auto = list(auto)
    return (df.withColumn("TOP_ACTIVITE", flag(F.col("ENCOURS_CTR") > 0))
            .withColumn("TOP_AMORT_AUTO", flag(F.col("LIBELRGPT").isin(auto) | F.col("PRODNV1").isin(auto))))


# Panel columns that the flags below are computed from.
PRODUCT_SOURCES = ("CD_PROD_TYPE_CTR", "CD_PROD_COM_CTR")
COMPANY_SOURCES = ("ID_SOCFIN", "CD_ACCOUNTING_PRODNUM")
PRESEGMENTATION_SOURCES = (*PRODUCT_SOURCES, *COMPANY_SOURCES, "ENCOURS_CTR", "AMT_OFF_BALANCE_CTR")
PRESEGMENTATION_COLUMNS = ["TOP_CARTE", "TOP_AMORT", "PRODNV1", "PRODNV2", "PRODNV3", "LIBELSOC",
                           "LIBELRGPT", "TOP_ACTIVITE", "TOP_AMORT_AUTO", "TOP_HB_ELEVE",
                           "TOP_HB_FAIBLE", "TOP_HB_POSITIF", "TOP_HB_NUL"]


def with_presegmentation(closing: DataFrame, code_list, product_tree: DataFrame | None = None,
                         company_label: DataFrame | None = None, auto=DEFAULT_AUTO) -> DataFrame:
    """All product, hierarchy, company, activity and off-balance columns
    (pass the three referentials or prepared ``Lookups``)."""
    lk = lookups_of(code_list, product_tree, company_label)
    df = with_product_flags(closing, lk)
    df = with_product_hierarchy(df, lk)
    df = with_company_labels(df, lk)
    df = with_activity_flags(df, auto)
    return with_off_balance_bands(df)


# --- jobs over a data folder ----------------------------------------------------------
# Each ``<name>_job(spark, folder)`` reads the tables it needs from ``folder`` (stored as
# ``<table>.parquet``) and applies ``<name>`` with its default parameters (closing date
# 2021-06-30 where one applies).

def _read(spark, folder, name):
    from livret.sources.tables import read_table
    return read_table(spark, folder, name)


def read_product_tree(spark, folder):
    """The product tree with each row's storage position."""
    from livret.sources.tables import table_path
    return (spark.read.parquet(table_path(folder, "product_tree"))
            .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")))


def _closing(spark, folder, *columns):
    return closing_rows(_read(spark, folder, "risk_panel"), columns=columns)


def product_flags_job(spark, folder):
    df = with_product_flags(_closing(spark, folder, *PRODUCT_SOURCES), _read(spark, folder, "code_list"))
    return df.select(*CLOSING_KEY, "TOP_CARTE", "TOP_AMORT")


def product_hierarchy_job(spark, folder):
    df = with_product_hierarchy(_closing(spark, folder, "CD_PROD_COM_CTR"), read_product_tree(spark, folder))
    return df.select(*CLOSING_KEY, "PRODNV1", "PRODNV2", "PRODNV3")


def company_labels_job(spark, folder):
    df = with_company_labels(_closing(spark, folder, *COMPANY_SOURCES), _read(spark, folder, "company_label"))
    return df.select(*CLOSING_KEY, "LIBELSOC", "LIBELRGPT")


def off_balance_bands_job(spark, folder):
    df = with_off_balance_bands(_closing(spark, folder, "AMT_OFF_BALANCE_CTR"))
    return df.select(*CLOSING_KEY, "TOP_HB_ELEVE", "TOP_HB_FAIBLE", "TOP_HB_POSITIF", "TOP_HB_NUL")


def activity_flags_job(spark, folder):
    lk = Lookups.build(_read(spark, folder, "code_list"), read_product_tree(spark, folder),
                       _read(spark, folder, "company_label"))
    df = with_activity_flags(with_company_labels(with_product_hierarchy(
        _closing(spark, folder, "CD_PROD_COM_CTR", *COMPANY_SOURCES, "ENCOURS_CTR"), lk), lk))
    return df.select(*CLOSING_KEY, "TOP_ACTIVITE", "TOP_AMORT_AUTO")


def top_presegmentation_job(spark, folder):
    df = with_presegmentation(_closing(spark, folder, *PRESEGMENTATION_SOURCES), _read(spark, folder, "code_list"),
                              read_product_tree(spark, folder), _read(spark, folder, "company_label"))
    return df.select(*CLOSING_KEY, *PRESEGMENTATION_COLUMNS)


def explode_code_lists_job(spark, folder):
    return code_lists(_read(spark, folder, "code_list"))
