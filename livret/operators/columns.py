"""Column tools: ordered renames, configured column groups and table specs,
struct flattening, and the cleaning of codes and dates in the versioned
and panel tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import SENTINEL_TEXT


def rename_columns(df: DataFrame, mapping) -> DataFrame:
    """Rename by an ordered old -> new mapping (dict or pairs).  Entries with
    an empty or identical target are dropped first; the rest apply in
    order, so a -> b then b -> c leaves c.  A missing column is ignored."""
    pairs = list(mapping.items()) if isinstance(mapping, dict) else list(mapping)
    for old, new in pairs:
        if not new or new == old or old not in df.columns:
            continue
        df = df.withColumnRenamed(old, new)
    return df


def project_column_groups(df: DataFrame, groups) -> DataFrame:
    """Apply each group's renames, then select the renamed columns of all
    groups in order (a column listed twice appears twice)."""
    out = df
    names = []
    for group in groups:
        out = rename_columns(out, group)
        names.extend(new for old, new in (group.items() if isinstance(group, dict) else group))
    return out.select(*[F.col(n) for n in names])


def project_table_spec(read, spec: dict) -> DataFrame:
    """Read ``spec['nameTable']`` of ``spec['database']`` with ``read(database, table)``
    and select the comma-separated ``spec['listReadCol']`` in order; a missing column fails."""
    cols = [c.strip() for c in spec["listReadCol"].split(",") if c.strip()]
    return read(spec["database"], spec["nameTable"]).select(*cols)


def stack_databases(read, specs: list[dict]) -> DataFrame:
    """The rows of every spec's table under each other, each marked with its ``database``.

    Specs are those of ``project_table_spec``, listing the same columns.  Repeated
    rows stay; a missing database, table or column fails.
    """
    if not specs:
        raise ValueError("no database to read")
    tables = [project_table_spec(read, s).select(F.lit(s["database"]).alias("database"), "*") for s in specs]
    return reduce(DataFrame.unionByName, tables)


def flatten_structs(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column by its fields (a NULL struct gives NULLs)."""
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


# --- versioned-table cleaning ------------------------------------------------------------------

DEFAULT_ORIGINAL_REFERENCE_SOURCES = ("LEA",)


def normalize_contracts(contract_version: DataFrame, sources=DEFAULT_ORIGINAL_REFERENCE_SOURCES) -> DataFrame:
    """Trim the application, type and base product codes; the facility id is
    the original reference for the listed source systems (when present),
    else the source reference."""
    app = F.trim("cd_app_orig")
    facility = F.when(app.isin(list(sources)) & F.col("ref_ctr_orig").isNotNull(),
                      F.col("ref_ctr_orig")).otherwise(F.col("ref_ctr_src"))
    return contract_version.select("id_ctr", "dt_valid_start", "dt_valid_end", app.alias("cd_app_orig"),
                                   F.trim("cd_type_prod").alias("cd_type_prod"),
                                   F.trim("cd_base_prod").alias("cd_base_prod"), facility.alias("id_facility"))


# Sex code by normalised title; company clients get none.
TITLE_SEX = {"M": "1", "MME": "2", "MLLE": "2"}
COMPANY_TYPES = ("PM",)


def normalize_clients(client_version: DataFrame, title_sex=TITLE_SEX, company_types=COMPANY_TYPES) -> DataFrame:
    """Sex code from the trimmed, upper-cased title (none for companies),
    the local client id, and the group id: the risk group for companies,
    else the national id."""
    title = F.upper(F.trim("cd_title"))
    company = F.upper(F.trim("cd_clt_type")).isin(list(company_types))
    sex = None
    for t, code in title_sex.items():
        sex = F.when(title == t, F.lit(code)) if sex is None else sex.when(title == t, F.lit(code))
    sex = F.when(F.coalesce(company, F.lit(False)), F.lit(None).cast("string")).otherwise(sex)
    group = F.when(F.coalesce(company, F.lit(False)), F.col("ref_clt_group_risk")).otherwise(F.col("ref_nat_id"))
    return client_version.select("id_clt", "dt_valid_start", "dt_valid_end", sex.alias("cd_customer_sex"),
                                 F.col("ref_clt_src").alias("id_clt_local"), group.alias("id_clt_group"))


ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
DMY_SHAPE = r"^(\d{2})/(\d{2})/(\d{4})$"


def iso_date_text(raw: Column) -> Column:
    """Keep yyyy-MM-dd text, rewrite dd/MM/yyyy to it, else NULL.  Only the
    shape is checked here."""
    return (F.when(raw.rlike(ISO_SHAPE), raw)
            .when(raw.rlike(DMY_SHAPE), F.regexp_replace(raw, DMY_SHAPE, "$3-$2-$1")))


def normalize_dates(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Clean a text date column: ``iso`` (shape-checked), ``shape_ok`` and
    ``calendar_ok`` (a real calendar date, so month 13 fails)."""
    iso = iso_date_text(F.col(column))
    return df.select(*keep, F.col(column).alias("raw"), iso.alias("iso"),
                     iso.isNotNull().alias("shape_ok"),
                     F.coalesce(F.try_to_date(iso, "yyyy-MM-dd").isNotNull(), F.lit(False)).alias("calendar_ok"))


def closing_dates(panel: DataFrame) -> DataFrame:
    """Closing dates moved to their month end; missing payment and creation
    dates set to the sentinel 0001-01-01."""
    sentinel = F.to_date(F.lit(SENTINEL_TEXT))
    return panel.select("ID_CONTRACT", "CD_ROLE", F.last_day("DT_CLOSING").alias("DT_CLOSING"),
                        F.coalesce("DT_LAST_PAYMENT_CTR", sentinel).alias("DT_LAST_PAYMENT_CTR"),
                        F.coalesce("DT_CREATION_CTR", sentinel).alias("DT_CREATION_CTR"))


# --- jobs over a data folder ----------------------------------------------------------
# Each ``<name>_job(spark, folder)`` reads the tables it needs from ``folder`` (stored as
# ``<table>.parquet``) and applies ``<name>`` with its default parameters (closing date
# 2021-06-30 where one applies).

def _read(spark, folder, name):
    from livret.sources.tables import read_table
    return read_table(spark, folder, name)


# Renames of the client table: ordered, chained, empty and identical targets ignored.
CLIENT_RENAMES = [("nom", "name"), ("name", "full_name"), ("email", ""), ("commentaire", "commentaire"),
                  ("no_client", "id")]

# Column groups of the panel export: keys, amounts, dates.
PANEL_GROUPS = [
    {"ID_CONTRACT": "id_contract", "CD_ROLE": "cd_role", "DT_CLOSING": "dt_closing"},
    {"ENCOURS_CTR": "bal", "AMT_PAST_DUE_CTR": "due"},
    {"DT_CREATION_CTR": "dt_creation"},
]

# The client table as listed in the column-list configuration.
CLIENT_SPEC = {"database": "bank", "nameTable": "client", "listReadCol": "no_client,nom,email"}


def rename_columns_job(spark, folder):
    return rename_columns(_read(spark, folder, "client"), CLIENT_RENAMES)


def project_column_groups_job(spark, folder):
    return project_column_groups(_read(spark, folder, "risk_panel"), PANEL_GROUPS)


def project_table_spec_job(spark, folder):
    folders = {"bank": folder}
    return project_table_spec(lambda database, table: _read(spark, folders[database], table), CLIENT_SPEC)


def normalize_contracts_job(spark, folder):
    return normalize_contracts(_read(spark, folder, "contract_version"))


def normalize_clients_job(spark, folder):
    return normalize_clients(_read(spark, folder, "client_version"))


def closing_dates_job(spark, folder):
    return closing_dates(_read(spark, folder, "risk_panel"))
