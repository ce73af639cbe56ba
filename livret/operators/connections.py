"""Groups of clients tied together through shared contracts, and the clients
that another member's default may pull along."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import as_date
from livret.functions.numbers import flag
from livret.operators.defaults import _instant, events_as_of
from livret.operators.temporal import valid_as_of
from livret.session import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "near")


def reachable_minimum(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable from it, itself included)
    of every node on an edge.

    ``edges`` has the columns ``high`` and ``low``, with high > low.  Each pass first
    hangs the larger neighbours of every node under the smallest one, then does
    the same with the smaller neighbours.  Chains shorten by a factor each time, until
    every group is a star around its smallest node.  A node's neighbours are never
    listed, only their minimum is joined back, so one with very many is no burden.
    """
    edges = stored(edges.distinct(), "client_links")
    while True:
        around = _both_ways(edges)
        least = around.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        hung = (around.where("near > node").join(least, "node")
                .select(F.col("near").alias("high"), "low").distinct())
        parent = hung.groupBy("high").agg(F.min("low").alias("parent"))
        rest = hung.join(parent, "high").where("low > parent").select(F.col("low").alias("high"), F.col("parent").alias("low"))
        passed = stored(rest.union(parent).distinct(), "client_links")
        done = passed.count() == edges.count() and passed.subtract(edges).isEmpty()
        edges = passed
        if done:
            return edges.toDF("node", "root").union(edges.select("low", "low").distinct())


def connected_clients(relation_version: DataFrame, default_event: DataFrame, d="2021-06-30") -> DataFrame:
    """Every client with a contract link valid at d: its group (named by its smallest
    client), the group's clients and contracts, whether a contract of its own is in
    default at d, and whether only another member's is.

    Clients linked to one contract are connected, whatever their role, and so is
    everyone on a chain of such links.
    """
    d = as_date(d)
    links = valid_as_of(relation_version, d).select("id_ctr", "id_clt").distinct()
    first = links.groupBy("id_ctr").agg(F.min("id_clt").alias("low"))
    edges = links.join(first, "id_ctr").where("id_clt > low").select(F.col("id_clt").alias("high"), "low")
    roots = reachable_minimum(edges)
    in_default = (events_as_of(default_event, d).where(_instant(d))
                  .select(F.col("ID_CONTRACT").alias("id_ctr"), F.lit(1).alias("_default")).distinct())
    clients = (links.join(in_default, "id_ctr", "left").groupBy("id_clt")
               .agg(F.coalesce(F.max("_default"), F.lit(0)).alias("TOP_DEFAUT"))
               .join(roots, F.col("id_clt") == F.col("node"), "left")
               .select("id_clt", F.coalesce("root", "id_clt").alias("ID_GROUP"), "TOP_DEFAUT"))
    # A contract lies in one group: that of its smallest client.
    contracts = (first.join(roots, F.col("low") == F.col("node"), "left")
                 .groupBy(F.coalesce("root", "low").alias("ID_GROUP")).agg(F.count(F.lit(1)).alias("NB_CONTRACTS")))
    groups = (clients.groupBy("ID_GROUP").agg(F.count(F.lit(1)).alias("NB_CLIENTS"), F.max("TOP_DEFAUT").alias("_hit"))
              .join(contracts, "ID_GROUP"))
    return clients.join(groups, "ID_GROUP").select(
        "id_clt", "ID_GROUP", "NB_CLIENTS", "NB_CONTRACTS", "TOP_DEFAUT",
        flag((F.col("TOP_DEFAUT") == 0) & (F.col("_hit") == 1)).alias("TOP_CONTAGION"))


def connected_clients_job(spark, folder):
    """Connected clients at 2021-06-30 from a data folder."""
    from livret.sources.tables import read_table
    return connected_clients(read_table(spark, folder, "relation_version"), read_table(spark, folder, "default_event"))
