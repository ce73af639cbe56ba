"""Where the bank's exposure lies at closing: by risk group, by product level
and by client.

A client's contracts are summed up per client before anything else is joined
or grouped, so a client with very many contracts is one row from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livret.functions.dates import OPEN_END, as_date
from livret.operators.columns import normalize_clients
from livret.operators.positions import month_positions
from livret.operators.referentials import with_product_hierarchy
from livret.operators.temporal import valid_as_of

AMOUNTS = {"ENCOURS": "ENCOURS_CTR", "AMT_PAST_DUE": "AMT_PAST_DUE_CTR"}


def _total(name: str) -> Column:
    return F.sum(F.coalesce(name, F.lit(0))).cast("decimal(38,2)")


def _share(part: str, total: Column) -> Column:
    return F.when(total != 0, F.col(part).cast("double") / total.cast("double"))


def client_exposures(panel: DataFrame, d) -> DataFrame:
    """NB_CONTRACTS, ENCOURS and AMT_PAST_DUE of every client in d's month, from
    its holder rows; each contract counts once, at its latest closing."""
    rows = month_positions(panel.where(F.col("ID_CLT_EXPO").isNotNull()), ("ID_CLT_EXPO", *AMOUNTS.values()), d, d)
    return rows.groupBy("ID_CLT_EXPO").agg(F.count(F.lit(1)).alias("NB_CONTRACTS"),
                                           *[_total(c).alias(name) for name, c in AMOUNTS.items()])


def client_groups(client_version: DataFrame, d) -> DataFrame:
    """The group id of each client with a version valid at d: of several, that of
    the latest start, then the latest end (NULL is latest), then the smallest."""
    versions = normalize_clients(valid_as_of(client_version, d))
    end = F.col("dt_valid_end")
    best = F.struct((-F.unix_date("dt_valid_start")).alias("_start"), end.isNotNull().alias("_ends"),
                    (-F.unix_date(F.coalesce(end, F.lit(OPEN_END)))).alias("_end"),
                    F.col("id_clt_group").isNull().alias("_none"), "id_clt_group")
    return versions.groupBy("id_clt").agg(F.min(best).alias("_v")).select("id_clt", "_v.id_clt_group")


def group_exposure(panel: DataFrame, client_version: DataFrame, d="2021-06-30") -> DataFrame:
    """Closing exposure per risk group and its share of the bank's total.

    A client without a valid version or group is a group of its own.  The share
    is NULL if the total is 0.
    """
    d = as_date(d)
    clients = client_exposures(panel, d)
    groups = client_groups(client_version, d)
    total = clients.select(F.sum("ENCOURS")).scalar()
    return (clients.join(groups, F.col("ID_CLT_EXPO") == F.col("id_clt"), "left")
            .groupBy(F.coalesce("id_clt_group", "ID_CLT_EXPO").alias("ID_GROUP"))
            .agg(F.count(F.lit(1)).alias("NB_CLIENTS"), F.sum("NB_CONTRACTS").alias("NB_CONTRACTS"),
                 *[F.sum(c).cast("decimal(38,2)").alias(c) for c in AMOUNTS])
            .withColumn("SHARE", _share("ENCOURS", total)))


PRODUCT_LEVELS = ["PRODNV1", "PRODNV2", "PRODNV3"]


def exposure_subtotals(panel: DataFrame, product_tree: DataFrame, d="2021-06-30") -> DataFrame:
    """Closing exposure per product level with subtotals: LEVEL 3 rows per lowest
    level, 2 and 1 above it, 0 for the whole bank (no row if the month has none).
    Unknown products form a group of NULL names, which LEVEL tells from a subtotal."""
    rows = with_product_hierarchy(month_positions(panel, ("CD_PROD_COM_CTR", "ID_CLT_EXPO", *AMOUNTS.values()), d, d), product_tree)
    # Summed up per product and client first, so that subtotals start from few rows.
    held = rows.groupBy(*PRODUCT_LEVELS, "ID_CLT_EXPO").agg(F.count(F.lit(1)).alias("_n"), *[_total(c).alias(n) for n, c in AMOUNTS.items()])
    level = len(PRODUCT_LEVELS) - F.bit_count(F.grouping_id())
    return (held.rollup(*PRODUCT_LEVELS)
            .agg(level.cast("int").alias("LEVEL"), F.sum("_n").alias("NB_CONTRACTS"),
                 F.count_distinct("ID_CLT_EXPO").alias("NB_CLIENTS"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in AMOUNTS])
            .select("LEVEL", *PRODUCT_LEVELS, "NB_CONTRACTS", "NB_CLIENTS", *AMOUNTS))


def largest_exposures(panel: DataFrame, d="2021-06-30", n: int = 100) -> DataFrame:
    """The clients with the ``n`` largest balances in d's month, all those tied at
    the last place included, with their position and share of the bank's total.

    Only the ``n`` largest balances are ranked; every client with one of them
    then takes its place, so neither a full sort nor one large window is needed.
    """
    clients = client_exposures(panel, as_date(d))
    total = clients.select(F.sum("ENCOURS")).scalar()
    top = clients.select("ENCOURS").orderBy(F.desc("ENCOURS")).limit(n)
    places = (top.select("ENCOURS", F.rank().over(Window.orderBy(F.desc("ENCOURS"))).cast("bigint").alias("POSITION")).distinct())
    return clients.join(places, "ENCOURS").select("ID_CLT_EXPO", "POSITION", "NB_CONTRACTS", "ENCOURS",
                                                  _share("ENCOURS", total).alias("SHARE"))


def _read(spark, folder, name):
    from livret.sources.tables import read_table
    return read_table(spark, folder, name)


def group_exposure_job(spark, folder):
    """Exposure per risk group at 2021-06-30 from a data folder."""
    return group_exposure(_read(spark, folder, "risk_panel"), _read(spark, folder, "client_version"))


def exposure_subtotals_job(spark, folder):
    """Exposure by product level at 2021-06-30 from a data folder."""
    from livret.operators.referentials import read_product_tree
    return exposure_subtotals(_read(spark, folder, "risk_panel"), read_product_tree(spark, folder))


def largest_exposures_job(spark, folder):
    """The hundred largest client exposures at 2021-06-30 from a data folder."""
    return largest_exposures(_read(spark, folder, "risk_panel"))
