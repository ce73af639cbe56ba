"""Valid-time tables: point-in-time filters, version de-duplication and
loan-case assembly.

Versions are valid on the half-open interval ``[dt_valid_start,
dt_valid_end)``.  Two spellings of "still open" exist: a NULL end and the
marker ``9999-12-31``.  The filters differ on purpose in how they treat a
NULL end and the start date; each says which rule it applies.

Every filter compares with date literals so the predicates reach the Parquet
scan.  "First version per key" is an aggregate of ``min(struct(...))`` -- a
deterministic whole-row pick with map-side partial aggregation -- rather
than a window, so a key with very many versions never lands whole in one
task.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import OPEN_END, as_date

START, END = "dt_valid_start", "dt_valid_end"


def _d(d) -> Column:
    return F.lit(as_date(d))


def valid_as_of(df: DataFrame, d="2021-06-30", start: str = START, end: str = END) -> DataFrame:
    """start <= d and (end > d or end is NULL)."""
    return df.where((F.col(start) <= _d(d)) & ((F.col(end) > _d(d)) | F.col(end).isNull()))


def valid_as_of_strict(df: DataFrame, d="2021-06-30") -> DataFrame:
    """start <= d < end; NULL ends are dropped."""
    return df.where((F.col(START) <= _d(d)) & (F.col(END) > _d(d)))


def valid_starting_on(df: DataFrame, d="2021-06-30") -> DataFrame:
    """start = d and end > d; NULL ends are dropped."""
    return df.where((F.col(START) == _d(d)) & (F.col(END) > _d(d)))


def valid_not_expired(df: DataFrame, d="2021-06-30") -> DataFrame:
    """end > d, whatever the start; NULL ends are dropped."""
    return df.where(F.col(END) > _d(d))


def valid_ending_on(df: DataFrame, e=OPEN_END) -> DataFrame:
    """end = e; a NULL end never matches."""
    return df.where(F.col(END) == _d(e))


def bitemporal_as_of(events: DataFrame, d="2021-06-30") -> DataFrame:
    """Default events recorded and in force at d (valid_as_of on both the
    record interval and the default interval)."""
    recorded = valid_as_of(events, d, "dt_record_start", "dt_record_end")
    return valid_as_of(recorded, d, "DT_DEFAULT_START", "DT_DEFAULT_END")


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One whole row per key: the smallest by ``order`` and then by the
    remaining columns (a deterministic tie-break)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def dedup_new_versions(contract_version: DataFrame, d="2021-06-30") -> DataFrame:
    """Versions starting on d, one row per (id_ctr, start, end)."""
    return first_per_key(valid_starting_on(contract_version, d), ["id_ctr", START, END], [])


def dedup_active_versions(relation_version: DataFrame, d="2021-06-30") -> DataFrame:
    """Relation versions active at d (strict rule), the earliest per
    (id_ctr, id_clt) by start then end."""
    return first_per_key(valid_as_of_strict(relation_version, d), ["id_ctr", "id_clt"], [START, END])


CONTRACT_ATTRS = ["cd_app_orig", "ref_ctr_src", "ref_ctr_orig", "cd_type_prod", "cd_base_prod"]
CLIENT_ATTRS = ["cd_title", "cd_clt_type", "ref_clt_src", "ref_clt_group_risk", "ref_nat_id"]
LOAN_CASE_COLUMNS = (["id_ctr", "id_clt", "cd_role", "ctr_valid_start", "ctr_valid_end",
                      "clt_valid_start", "clt_valid_end"] + CONTRACT_ATTRS + CLIENT_ATTRS)


def _contracts(df: DataFrame) -> DataFrame:
    return df.select("id_ctr", F.col(START).alias("ctr_valid_start"),
                     F.col(END).alias("ctr_valid_end"), *CONTRACT_ATTRS)


def _clients(df: DataFrame) -> DataFrame:
    return df.select("id_clt", F.col(START).alias("clt_valid_start"),
                     F.col(END).alias("clt_valid_end"), *CLIENT_ATTRS)


def loan_case_overlap(contract_version: DataFrame, relation_version: DataFrame,
                      client_version: DataFrame, e=OPEN_END, contracts=None) -> DataFrame:
    """Loan cases: contract and relation versions ending on ``e``, each joined
    to every client version overlapping the contract version.

    Overlap is strict (touching intervals do not match) and a NULL end never
    matches.  ``contracts`` optionally restricts the contract ids (a list or
    a one-column DataFrame); exact repeated input rows count once.
    """
    ctr = valid_ending_on(contract_version, e).distinct()
    rel = valid_ending_on(relation_version, e).distinct().select("id_ctr", "id_clt", "cd_role")
    if contracts is not None:
        if isinstance(contracts, DataFrame):
            if not contracts.isEmpty():
                keys = contracts.select(F.col(contracts.columns[0]).alias("id_ctr"))
                ctr = ctr.join(keys, "id_ctr", "left_semi")
        elif len(contracts):
            ctr = ctr.where(F.col("id_ctr").isin(list(contracts)))
    clt = _clients(client_version.distinct())
    cases = _contracts(ctr).join(rel, "id_ctr")
    overlap = ((F.col("clt_valid_start") < F.col("ctr_valid_end"))
               & (F.col("ctr_valid_start") < F.col("clt_valid_end")))
    return cases.join(clt, "id_clt").where(overlap).select(*LOAN_CASE_COLUMNS)


def loan_case_as_of(contract_version: DataFrame, relation_version: DataFrame,
                    client_version: DataFrame, d="2021-06-30") -> DataFrame:
    """Loan cases as of d: contract and client versions starting on d, and
    the earliest relation version active at d per contract-client pair."""
    ctr = _contracts(valid_starting_on(contract_version, d).distinct())
    clt = _clients(valid_starting_on(client_version, d).distinct())
    rel = dedup_active_versions(relation_version, d).select("id_ctr", "id_clt", "cd_role")
    return ctr.join(rel, "id_ctr").join(clt, "id_clt").select(*LOAN_CASE_COLUMNS)


# --- jobs over a data folder ----------------------------------------------------------
# Each ``<name>_job(spark, folder)`` reads the tables it needs from ``folder`` (stored as
# ``<table>.parquet``) and applies ``<name>`` with its default parameters (closing date
# 2021-06-30 where one applies).

def _versions(spark, folder, name):
    from livret.sources.tables import read_table
    return read_table(spark, folder, name)


def valid_as_of_job(spark, folder):
    return valid_as_of(_versions(spark, folder, "contract_version"))


def valid_as_of_strict_job(spark, folder):
    return valid_as_of_strict(_versions(spark, folder, "contract_version"))


def valid_starting_on_job(spark, folder):
    return valid_starting_on(_versions(spark, folder, "contract_version"))


def valid_not_expired_job(spark, folder):
    return valid_not_expired(_versions(spark, folder, "contract_version"))


def valid_ending_on_job(spark, folder):
    return valid_ending_on(_versions(spark, folder, "contract_version"))


def bitemporal_as_of_job(spark, folder):
    return bitemporal_as_of(_versions(spark, folder, "default_event"))


def dedup_new_versions_job(spark, folder):
    return dedup_new_versions(_versions(spark, folder, "contract_version"))


def dedup_active_versions_job(spark, folder):
    return dedup_active_versions(_versions(spark, folder, "relation_version"))


def loan_case_as_of_job(spark, folder):
    return loan_case_as_of(_versions(spark, folder, "contract_version"),
                           _versions(spark, folder, "relation_version"),
                           _versions(spark, folder, "client_version"))


VERSION_TABLES = ["contract_version", "relation_version", "client_version"]


def loan_case_overlap_job(spark, folder):
    """Loan cases ending on the open-end marker, the version tables read
    through a registry of the folder."""
    from livret.sources.registry import TableRegistry
    registry = TableRegistry.for_folder(folder, VERSION_TABLES)
    return loan_case_overlap(*[registry.read(spark, t) for t in VERSION_TABLES])
