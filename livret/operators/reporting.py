"""Reporting over the bank tables: clients, advisors, accounts and the
advisor assignments.

Tables: ``client(no_client, nom, email, commentaire)``,
``commercial(no_commercial, nom)``, ``compte(no_compte, solde, no_client)``
and ``portefeuille(no_commercial, no_client, date_attribution)``.

Scale notes.  One owner may hold a large share of the accounts and one
advisor is assigned every client, so per-owner and per-advisor results are
aggregated before any join (map-side partial aggregation absorbs hot keys)
and "row with the group maximum" uses an aggregate joined back on
(key, maximum) rather than a window over the whole group.  Names are
compared through ``name_key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from livret.functions.dates import as_date, complete_months
from livret.functions.numbers import cents, div_half_up
from livret.functions.text import initial_key, name_key
from livret.operators.joins import join_key_pairs
from livret.sources.tables import read_table

MONEY_TOTAL = DecimalType(20, 2)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# --- projections and filters -------------------------------------------------

def project_columns(client: DataFrame) -> DataFrame:
    """Client names and emails, as stored."""
    return client.select("nom", "email")


def assignment_dates(portefeuille: DataFrame) -> DataFrame:
    """Every assignment date, repeats kept."""
    return portefeuille.select("date_attribution")


def filter_compare(compte: DataFrame, x=2000) -> DataFrame:
    """Accounts whose balance is at least ``x``."""
    return compte.where(F.col("solde") >= F.lit(x).cast("decimal(10,2)"))


def filter_between(compte: DataFrame, lo=1500, hi=2000) -> DataFrame:
    """Accounts whose balance lies in [lo, hi]."""
    return compte.where(F.col("solde").between(F.lit(lo).cast("decimal(10,2)"),
                                               F.lit(hi).cast("decimal(10,2)")))


def filter_name_prefix(client: DataFrame, letter: str = "d") -> DataFrame:
    """Clients whose lower-cased name starts with ``letter``."""
    return client.where(F.lower("nom").startswith(letter.lower()))


def filter_name_contains(client: DataFrame, letter: str = "d") -> DataFrame:
    """Clients whose lower-cased name contains ``letter``."""
    return client.where(F.lower("nom").contains(letter.lower()))


def filter_null(client: DataFrame) -> DataFrame:
    """Clients without a comment (empty text is a comment)."""
    return client.where(F.col("commentaire").isNull()).select("no_client", "nom")


def filter_in_list(compte: DataFrame, clients) -> DataFrame:
    """Accounts of the listed clients; an empty list keeps every account.

    ``clients`` is a Python list or a one-column DataFrame of client numbers
    (a semi join, so a long list is never shipped through the driver).
    """
    if isinstance(clients, DataFrame):
        if clients.isEmpty():
            return compte
        keys = clients.select(F.col(clients.columns[0]).alias("no_client"))
        return compte.join(keys, "no_client", "left_semi").select(*compte.columns)
    if not clients:
        return compte
    return compte.where(F.col("no_client").isin(list(clients)))


def smallest_clients(client: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` smallest client numbers (a top-n report)."""
    return client.select("no_client").orderBy("no_client").limit(n)


def filter_initial(client: DataFrame, initials=("t", "h")) -> DataFrame:
    """Clients whose name starts with one of ``initials``, ignoring case and
    accents; a leading space does not match."""
    return (client.where(initial_key("nom").isin([i.lower() for i in initials]))
            .select("no_client", "nom"))


# --- scalar functions as column jobs -----------------------------------------

def string_length(client: DataFrame) -> DataFrame:
    """Email length in UTF-8 bytes."""
    return client.select("no_client", "email",
                         F.octet_length("email").cast("int").alias("email_bytes"))


def string_concat(client: DataFrame, sep: str = " => ") -> DataFrame:
    """Name and email joined, once skipping NULLs, once propagating them."""
    return client.select(
        "no_client",
        F.concat_ws(sep, "nom", "email").alias("client_ws"),
        F.concat(F.col("nom"), F.lit(sep), F.col("email")).alias("client_cat"))


def optional_suffix(client: DataFrame) -> DataFrame:
    """Name followed by `` (comment)`` when there is a comment."""
    suffix = F.coalesce(F.concat(F.lit(" ("), F.col("commentaire"), F.lit(")")), F.lit(""))
    return client.select("no_client", F.concat(F.col("nom"), suffix).alias("label"))


def assignment_age(portefeuille: DataFrame, as_of: str | dt.date = "2021-06-30") -> DataFrame:
    """Days and complete months from each assignment date to ``as_of``."""
    ref = F.lit(as_date(as_of))
    return portefeuille.select(
        "date_attribution",
        F.datediff(ref, F.col("date_attribution")).cast("int").alias("nb_jours"),
        complete_months(F.col("date_attribution"), ref).cast("int").alias("nb_mois"))


def format_dates(portefeuille: DataFrame) -> DataFrame:
    """Assignment dates as dd/MM/yy."""
    return portefeuille.select("date_attribution",
                               F.date_format("date_attribution", "dd/MM/yy").alias("date_text"))


# --- aggregations --------------------------------------------------------------

def distinct_rows(portefeuille: DataFrame) -> DataFrame:
    """Distinct assignment dates."""
    return portefeuille.select("date_attribution").distinct()


def count_non_null(client: DataFrame) -> DataFrame:
    return client.agg(F.count(F.lit(1)).alias("nb_clients"),
                      F.count("commentaire").alias("nb_commentaires"))


def count_distinct(compte: DataFrame) -> DataFrame:
    return compte.agg(F.count("no_client").alias("nb_comptes"),
                      F.count_distinct("no_client").alias("nb_clients"))


def total_balance(compte: DataFrame) -> DataFrame:
    return compte.agg(F.sum("solde").cast(MONEY_TOTAL).alias("encours_total"))


def _format_cents(c: Column) -> Column:
    return F.format_number((c / 100).cast("decimal(38,2)"), 2)


def balance_stats(compte: DataFrame) -> DataFrame:
    """Minimum, mean, maximum and population deviation of balances; mean and
    deviation rounded half up to cents and written like ``1,750.00``.

    The mean is rounded exactly from integer cents; the deviation comes from
    the population variance in double precision.
    """
    agg = compte.agg(F.min("solde").alias("minimum"), F.max("solde").alias("maximum"),
                     F.sum(cents(F.col("solde"))).alias("s"), F.count("solde").alias("n"),
                     F.stddev_pop(F.col("solde").cast("double")).alias("sd"))
    mean_cents = div_half_up(F.col("s"), F.col("n"))
    sd_cents = F.floor(F.col("sd") * 100 + F.lit(0.5)).cast("decimal(38,0)")
    return agg.select("minimum", _format_cents(mean_cents).alias("moyenne"), "maximum",
                      _format_cents(sd_cents).alias("ecart_type"))


def group_count(portefeuille: DataFrame) -> DataFrame:
    """Assignment rows per advisor."""
    return portefeuille.groupBy("no_commercial").agg(F.count(F.lit(1)).alias("nb_clients"))


def advisor_client_counts(commercial: DataFrame, portefeuille: DataFrame) -> DataFrame:
    """Every advisor with its number of assignment rows, zero included."""
    counts = group_count(portefeuille)
    return (commercial.join(counts, "no_commercial", "left")
            .select("no_commercial", "nom",
                    F.coalesce(F.col("nb_clients"), F.lit(0)).cast("bigint").alias("nb_clients")))


def _owner_totals(compte: DataFrame) -> DataFrame:
    """Per owner: number of account rows and total balance."""
    return compte.groupBy("no_client").agg(F.count(F.lit(1)).alias("nb_comptes"),
                                           F.sum("solde").cast(MONEY_TOTAL).alias("solde_total"))


def client_balances(client: DataFrame, compte: DataFrame) -> DataFrame:
    """Every client with its account count and total balance (0 if none)."""
    totals = _owner_totals(compte)
    return (client.join(totals, "no_client", "left")
            .select("no_client", "nom",
                    F.coalesce(F.col("nb_comptes"), F.lit(0)).cast("bigint").alias("nb_comptes"),
                    F.coalesce(F.col("solde_total"), F.lit(0).cast(MONEY_TOTAL))
                    .cast(MONEY_TOTAL).alias("solde_total")))


def _client_totals(client: DataFrame, compte: DataFrame) -> DataFrame:
    """Known clients that own accounts, with their name key and total."""
    return (_owner_totals(compte).join(client.select("no_client", "nom"), "no_client")
            .withColumn("nom_key", name_key("nom")))


def balance_by_name(client: DataFrame, compte: DataFrame) -> DataFrame:
    """Total balance per name key; namesakes merge."""
    return (_client_totals(client, compte).groupBy("nom_key")
            .agg(F.sum("solde_total").cast(MONEY_TOTAL).alias("solde_total")))


def stats_of_totals(compte: DataFrame) -> DataFrame:
    """Minimum, mean (6 decimals, half up) and maximum of per-owner totals."""
    totals = _owner_totals(compte)
    agg = totals.agg(F.min("solde_total").alias("minimum"), F.max("solde_total").alias("maximum"),
                     F.sum(cents(F.col("solde_total"))).alias("s"), F.count("solde_total").alias("n"))
    # mean in millionths: cents * 10^4 / n, rounded once
    mean = div_half_up(F.col("s") * 10000, F.col("n")).cast("decimal(38,0)") / F.lit(1000000)
    return agg.select(F.col("minimum").cast(MONEY_TOTAL).alias("minimum"),
                      mean.cast("decimal(24,6)").alias("moyenne"),
                      F.col("maximum").cast(MONEY_TOTAL).alias("maximum"))


def having_above_average(client: DataFrame, compte: DataFrame) -> DataFrame:
    """Name totals reaching the mean of per-client totals."""
    per_client = _client_totals(client, compte)
    names = per_client.groupBy("nom_key").agg(F.sum("solde_total").cast(MONEY_TOTAL).alias("solde_total"))
    return names.where(at_least_mean(F.col("solde_total"), per_client, "solde_total"))


def column_domain(df: DataFrame, column: str, excluded=()) -> DataFrame:
    """Distinct non-NULL values of ``column`` minus ``excluded``, descending."""
    c = F.col(column)
    out = df.select(c.alias("value")).where(F.col("value").isNotNull())
    if excluded:
        out = out.where(~F.col("value").isin(list(excluded)))
    return out.distinct().orderBy(F.col("value").desc())


# --- joins and subqueries ---------------------------------------------------------

def join_inner(compte: DataFrame, client: DataFrame) -> DataFrame:
    """Accounts with their owner's name."""
    return compte.join(client.select("no_client", "nom"), "no_client").select(
        "no_compte", "solde", "no_client", "nom")


def assignments_with_advisor(portefeuille: DataFrame, commercial: DataFrame) -> DataFrame:
    """Assignments with their advisor's name."""
    return portefeuille.join(commercial.select("no_commercial", "nom"),
                             "no_commercial")


def join_filtered(client: DataFrame, portefeuille: DataFrame, advisor=1) -> DataFrame:
    """Number and email of the clients assigned to ``advisor``, one row per
    matching assignment."""
    p = portefeuille.where(F.col("no_commercial") == F.lit(advisor)).select("no_client")
    return client.join(p, "no_client").select("no_client", "email")


def join_bridge(client: DataFrame, portefeuille: DataFrame, commercial: DataFrame) -> DataFrame:
    """Advisor, date and client name for clients without a comment."""
    c = client.where(F.col("commentaire").isNull()).select("no_client", F.col("nom").alias("client_nom"))
    adv = commercial.select("no_commercial", F.col("nom").alias("advisor_nom"))
    return (c.join(portefeuille, "no_client").join(adv, "no_commercial")
            .select("advisor_nom", "date_attribution", "client_nom"))


def at_least_mean(value: Column, df: DataFrame, column: str) -> Column:
    """``value >= mean(df[column])`` compared exactly, as
    ``value * count >= sum`` (the mean's decimal quotient is never rounded)."""
    stats = df.agg(F.struct(F.sum(column).alias("s"), F.count(column).alias("n")).alias("t")).scalar()
    return value * stats.getField("n") >= stats.getField("s")


def _name_literal(name) -> Column:
    return name if isinstance(name, Column) else F.lit(name)


def single_match(df: DataFrame, key_col: str, name) -> Column:
    """Scalar subquery: the ``key_col`` of the one row of ``df`` whose name
    matches ``name``.  No match gives NULL; several fail the query."""
    return (df.where(name_key("nom") == name_key(_name_literal(name)))
            .select(key_col).scalar())


def unique_name(df: DataFrame, key_col: str) -> Column:
    """Scalar subquery: the name of the smallest key whose name no other row
    shares (a default lookup parameter)."""
    keyed = df.select(key_col, "nom", name_key("nom").alias("k"))
    singles = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n"),
                                     F.min(key_col).alias(key_col)).where("n = 1")
    return (singles.agg(F.min(key_col).alias(key_col))
            .join(keyed, key_col).select("nom").scalar())


def lookup_scalar(client: DataFrame, portefeuille: DataFrame, name=None) -> DataFrame:
    """Assignments of the one client named ``name``; fails if several."""
    name = unique_name(client, "no_client") if name is None else name
    c = single_match(client, "no_client", name)
    return portefeuille.where(F.col("no_client") == c).select("no_commercial", "date_attribution")


def lookup_scalar_accounts(client: DataFrame, compte: DataFrame, name=None) -> DataFrame:
    """Accounts of the one client named ``name``; fails if several."""
    name = unique_name(client, "no_client") if name is None else name
    return compte.where(F.col("no_client") == single_match(client, "no_client", name))


def join_semi(client: DataFrame, portefeuille: DataFrame, advisor=1) -> DataFrame:
    """Clients assigned to ``advisor``, each once."""
    p = portefeuille.where(F.col("no_commercial") == F.lit(advisor)).select("no_client")
    return client.join(p, "no_client", "left_semi")


def advisors_of_client(commercial: DataFrame, portefeuille: DataFrame, no_client=1) -> DataFrame:
    """Advisors having client ``no_client``, each once."""
    p = portefeuille.where(F.col("no_client") == F.lit(no_client)).select("no_commercial")
    return commercial.join(p, "no_commercial", "left_semi")


def join_semi_nested(client: DataFrame, portefeuille: DataFrame, commercial: DataFrame,
                     name=None) -> DataFrame:
    """Clients of the one advisor named ``name`` (default: advisor 1's name);
    fails if several advisors bear it."""
    if name is None:
        name = commercial.where(F.col("no_commercial") == 1).select("nom").scalar()
    a = single_match(commercial, "no_commercial", name)
    p = portefeuille.where(F.col("no_commercial") == a).select("no_client")
    return client.join(p, "no_client", "left_semi")


def above_average_balance(compte: DataFrame) -> DataFrame:
    """Accounts with balance at least the mean balance."""
    return compte.where(at_least_mean(F.col("solde"), compte, "solde"))


def join_fanout(client: DataFrame, compte: DataFrame, portefeuille: DataFrame,
                name=None) -> DataFrame:
    """Each account of the named client with each of its assignments."""
    name = unique_name(client, "no_client") if name is None else name
    c = single_match(client, "no_client", name)
    accounts = compte.where(F.col("no_client") == c)
    assigned = portefeuille.where(F.col("no_client") == c).select("no_client", "no_commercial")
    return accounts.join(assigned, "no_client").select("no_compte", "solde", "no_commercial")


def join_semi_tuple(client: DataFrame, portefeuille: DataFrame, name=None) -> DataFrame:
    """Clients sharing an (advisor, date) pair with the named client."""
    name = unique_name(client, "no_client") if name is None else name
    c = single_match(client, "no_client", name)
    pairs = portefeuille.where(F.col("no_client") == c).select("no_commercial", "date_attribution")
    return (portefeuille.join(pairs, ["no_commercial", "date_attribution"], "left_semi")
            .select("no_client").distinct())


def join_anti(commercial: DataFrame, portefeuille: DataFrame) -> DataFrame:
    """Advisors with no assignment."""
    return commercial.join(portefeuille.select("no_commercial"), "no_commercial", "left_anti")


def division_by_count(commercial: DataFrame, portefeuille: DataFrame) -> DataFrame:
    """Advisors whose assignment-row count equals the number of distinct
    assigned clients (no assignments: no advisor)."""
    n = portefeuille.agg(F.count_distinct("no_client")).scalar()
    counts = group_count(portefeuille).where(F.col("nb_clients") == n)
    return commercial.join(counts, "no_commercial", "left_semi").select("no_commercial", "nom")


def division_not_exists(commercial: DataFrame, portefeuille: DataFrame) -> DataFrame:
    """Advisors assigned to every client of the assignment table (all
    advisors when there are no assignments)."""
    pairs = portefeuille.select("no_commercial", "no_client").distinct()
    covered = pairs.groupBy("no_commercial").agg(F.count(F.lit(1)).alias("n"))
    total = portefeuille.agg(F.count_distinct("no_client")).scalar()
    return (commercial.join(covered, "no_commercial", "left")
            .where(F.coalesce(F.col("n"), F.lit(0)) == total)
            .select("no_commercial", "nom"))


def compte_client_pairs(compte: DataFrame, client: DataFrame, how: str = "left") -> DataFrame:
    """Accounts joined to clients on the owner, both keys kept."""
    j = join_key_pairs(compte, client.select("no_client", "nom", "email"),
                       ["no_client"], ["no_client"], how)
    if how in ("semi", "anti"):
        return j
    return j.select(F.col("l.no_compte"), F.col("l.solde"),
                    F.col("l.no_client").alias("no_client_left"),
                    F.col("r.no_client").alias("no_client_right"),
                    F.col("r.nom"), F.col("r.email"))


# --- top rows per group and sorts ------------------------------------------------

def largest_account(compte: DataFrame) -> DataFrame:
    """Each owner's highest-balance accounts, ties kept."""
    top = compte.groupBy("no_client").agg(F.max("solde").alias("solde"))
    return compte.join(top, ["no_client", "solde"], "left_semi").select("no_client", "no_compte", "solde")


def latest_assignments(portefeuille: DataFrame) -> DataFrame:
    """Each client's assignments on its latest date, ties kept."""
    last = portefeuille.groupBy("no_client").agg(F.max("date_attribution").alias("date_attribution"))
    return portefeuille.join(last, ["no_client", "date_attribution"], "left_semi")


def current_advisor(portefeuille: DataFrame, commercial: DataFrame) -> DataFrame:
    """Each client's latest assignment(s) with the advisor's name."""
    adv = commercial.select("no_commercial", F.col("nom").alias("advisor_nom"))
    return (latest_assignments(portefeuille).join(adv, "no_commercial")
            .select("no_client", "no_commercial", "date_attribution", "advisor_nom"))


def client_advisor_card(portefeuille: DataFrame, client: DataFrame, commercial: DataFrame) -> DataFrame:
    """Each client's name, email and comment with its latest advisor(s) and the date.

    Ties on the latest date and repeated assignments stay; assignments of unknown
    clients or advisors are left out.
    """
    card = client.select("no_client", F.col("nom").alias("nom_client"), "email", "commentaire")
    advisor = commercial.select("no_commercial", F.col("nom").alias("nom_commercial"))
    return (latest_assignments(portefeuille).join(card, "no_client").join(advisor, "no_commercial")
            .select("no_client", "nom_client", "email", "commentaire", "no_commercial", "nom_commercial", "date_attribution"))


def namesake_assignments(portefeuille: DataFrame, client: DataFrame, name: str | None = None) -> DataFrame:
    """Advisor and date of every assignment of every client bearing ``name``.

    Names compare by ``name_key``.  By default the name is that of the smallest client
    number whose name another client shares; without one there are no rows.
    """
    keyed = client.select("no_client", name_key("nom").alias("_name"))
    if name is None:
        shared = keyed.groupBy("_name").agg(F.count(F.lit(1)).alias("_n"), F.min("no_client").alias("_first")).where("_n > 1")
        wanted = shared.agg(F.min_by("_name", "_first").alias("_name"))
    else:
        wanted = client.sparkSession.range(1).select(name_key(F.lit(name)).alias("_name"))
    bearers = keyed.join(wanted, "_name", "left_semi")
    return portefeuille.join(bearers, "no_client", "left_semi").select("no_commercial", "date_attribution")


def sort_single(client: DataFrame, portefeuille: DataFrame) -> DataFrame:
    """Clients with their assignments, by name (case, accents and trailing
    spaces ignored); the key columns after the name keep a much-repeated
    name from landing in one range partition."""
    return (client.select("no_client", "nom").join(portefeuille, "no_client")
            .orderBy(name_key("nom"), "no_client", "no_commercial", "date_attribution")
            .select("no_client", "nom", "no_commercial", "date_attribution"))


def sort_multi(client: DataFrame, portefeuille: DataFrame, commercial: DataFrame) -> DataFrame:
    """Advisor name, client name and date, by advisor then client name."""
    adv = commercial.select("no_commercial", F.col("nom").alias("advisor_nom"))
    # key columns after the names spread a much-repeated name over range partitions
    return (portefeuille.join(client.select("no_client", F.col("nom").alias("client_nom")), "no_client")
            .join(adv, "no_commercial")
            .orderBy(name_key("advisor_nom"), name_key("client_nom"), "date_attribution", "no_client",
                     "no_commercial")
            .select("advisor_nom", "client_nom", "date_attribution"))


# --- jobs over a data folder ----------------------------------------------------------
# Each ``<name>_job(spark, folder)`` reads the tables it needs from ``folder`` (stored as
# ``<table>.parquet``) and applies ``<name>`` with its default parameters (closing date
# 2021-06-30 where one applies).

def project_columns_job(spark, folder):
    return project_columns(read_table(spark, folder, "client"))


def filter_compare_job(spark, folder):
    return filter_compare(read_table(spark, folder, "compte"))


def filter_between_job(spark, folder):
    return filter_between(read_table(spark, folder, "compte"))


def filter_name_prefix_job(spark, folder):
    return filter_name_prefix(read_table(spark, folder, "client"))


def filter_name_contains_job(spark, folder):
    return filter_name_contains(read_table(spark, folder, "client"))


def filter_null_job(spark, folder):
    return filter_null(read_table(spark, folder, "client"))


def filter_in_list_job(spark, folder):
    client, compte = _tables(spark, folder, "client", "compte")
    return filter_in_list(compte, smallest_clients(client, 3))


def filter_initial_job(spark, folder):
    return filter_initial(read_table(spark, folder, "client"))


def string_length_job(spark, folder):
    return string_length(read_table(spark, folder, "client"))


def string_concat_job(spark, folder):
    return string_concat(read_table(spark, folder, "client"))


def optional_suffix_job(spark, folder):
    return optional_suffix(read_table(spark, folder, "client"))


def assignment_age_job(spark, folder):
    return assignment_age(read_table(spark, folder, "portefeuille"))


def format_dates_job(spark, folder):
    return format_dates(read_table(spark, folder, "portefeuille"))


def distinct_rows_job(spark, folder):
    return distinct_rows(read_table(spark, folder, "portefeuille"))


def count_non_null_job(spark, folder):
    return count_non_null(read_table(spark, folder, "client"))


def count_distinct_job(spark, folder):
    return count_distinct(read_table(spark, folder, "compte"))


def total_balance_job(spark, folder):
    return total_balance(read_table(spark, folder, "compte"))


def balance_stats_job(spark, folder):
    return balance_stats(read_table(spark, folder, "compte"))


def group_count_job(spark, folder):
    return group_count(read_table(spark, folder, "portefeuille"))


def advisor_client_counts_job(spark, folder):
    return advisor_client_counts(*_tables(spark, folder, "commercial", "portefeuille"))


def client_balances_job(spark, folder):
    return client_balances(*_tables(spark, folder, "client", "compte"))


def balance_by_name_job(spark, folder):
    return balance_by_name(*_tables(spark, folder, "client", "compte"))


def stats_of_totals_job(spark, folder):
    return stats_of_totals(read_table(spark, folder, "compte"))


def having_above_average_job(spark, folder):
    return having_above_average(*_tables(spark, folder, "client", "compte"))


def column_domain_job(spark, folder):
    return column_domain(read_table(spark, folder, "risk_panel"), "CD_PROD_COM_CTR", ["P9001"])


def join_inner_job(spark, folder):
    return join_inner(*_tables(spark, folder, "compte", "client"))


def join_filtered_job(spark, folder):
    return join_filtered(*_tables(spark, folder, "client", "portefeuille"))


def join_bridge_job(spark, folder):
    return join_bridge(*_tables(spark, folder, "client", "portefeuille", "commercial"))


def lookup_scalar_job(spark, folder):
    return lookup_scalar(*_tables(spark, folder, "client", "portefeuille"))


def join_semi_job(spark, folder):
    return join_semi(*_tables(spark, folder, "client", "portefeuille"))


def join_semi_nested_job(spark, folder):
    return join_semi_nested(*_tables(spark, folder, "client", "portefeuille", "commercial"))


def above_average_balance_job(spark, folder):
    return above_average_balance(read_table(spark, folder, "compte"))


def join_fanout_job(spark, folder):
    return join_fanout(*_tables(spark, folder, "client", "compte", "portefeuille"))


def join_semi_tuple_job(spark, folder):
    return join_semi_tuple(*_tables(spark, folder, "client", "portefeuille"))


def join_anti_job(spark, folder):
    return join_anti(*_tables(spark, folder, "commercial", "portefeuille"))


def division_by_count_job(spark, folder):
    return division_by_count(*_tables(spark, folder, "commercial", "portefeuille"))


def division_not_exists_job(spark, folder):
    return division_not_exists(*_tables(spark, folder, "commercial", "portefeuille"))


def join_key_pairs_job(spark, folder):
    compte, client = _tables(spark, folder, "compte", "client")
    return compte_client_pairs(compte, client, "left")


def largest_account_job(spark, folder):
    return largest_account(read_table(spark, folder, "compte"))


def current_advisor_job(spark, folder):
    return current_advisor(*_tables(spark, folder, "portefeuille", "commercial"))


def client_advisor_card_job(spark, folder):
    return client_advisor_card(*_tables(spark, folder, "portefeuille", "client", "commercial"))


def namesake_assignments_job(spark, folder):
    return namesake_assignments(*_tables(spark, folder, "portefeuille", "client"))


def sort_single_job(spark, folder):
    return sort_single(*_tables(spark, folder, "client", "portefeuille"))


def sort_multi_job(spark, folder):
    return sort_multi(*_tables(spark, folder, "client", "portefeuille", "commercial"))


def advisors_of_client_job(spark, folder):
    """Advisors having client 1, each once."""
    return advisors_of_client(*_tables(spark, folder, "commercial", "portefeuille"))


def client_accounts_by_name_job(spark, folder):
    """Accounts of the one client bearing the default lookup name."""
    return lookup_scalar_accounts(*_tables(spark, folder, "client", "compte"))


def assignment_advisors_job(spark, folder):
    """Every assignment with its advisor's name."""
    return assignments_with_advisor(*_tables(spark, folder, "portefeuille", "commercial")).select(
        "no_commercial", "no_client", "date_attribution", "nom")


def advisor_portfolio(commercial: DataFrame, portefeuille: DataFrame, compte: DataFrame) -> DataFrame:
    """Every advisor with the clients it currently advises (its assignments
    on each client's latest date), their account rows and total balance;
    zeros when none.  Owner totals are aggregated before the join and the
    per-advisor sums are partial aggregates, so the advisor assigned to
    every client costs no single task its whole portfolio."""
    current = latest_assignments(portefeuille).select("no_commercial", "no_client").distinct()
    per_client = _owner_totals(compte)
    sums = (current.join(per_client, "no_client", "left").groupBy("no_commercial")
            .agg(F.count(F.lit(1)).alias("nb_clients"),
                 F.sum(F.coalesce(F.col("nb_comptes"), F.lit(0))).alias("nb_comptes"),
                 F.sum("solde_total").alias("solde_total")))
    return commercial.join(sums, "no_commercial", "left").select(
        "no_commercial", "nom",
        F.coalesce(F.col("nb_clients"), F.lit(0)).cast("bigint").alias("nb_clients"),
        F.coalesce(F.col("nb_comptes"), F.lit(0)).cast("bigint").alias("nb_comptes"),
        F.coalesce(F.col("solde_total"), F.lit(0)).cast("decimal(20,2)").alias("solde_total"))


def advisor_portfolio_job(spark, folder):
    return advisor_portfolio(*_tables(spark, folder, "commercial", "portefeuille", "compte"))
