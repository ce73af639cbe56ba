"""The monthly credit-risk snapshot at a closing date.

One row per closing row (contract, client, role) of d's month:

1. trailing-history features of the contract and its client
   (``operators.features``), attached on (contract, client);
2. product, hierarchy, company, activity and off-balance flags
   (``operators.referentials``);
3. the default roll-up and the latest-default sequence
   (``operators.defaults``), zero-filled for contracts without events;
4. the twelve-month financing movements;
5. the PD, CF and LGD pre-segments and model routing (``operators.rules``).

Holder rows carry the features; other roles of the same contract and
client get them too, since features belong to the contract and client.
Every stage is a join on the contract or client key of a per-key result,
so the snapshot is as wide as its features and as long as the closing
month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livret.functions.dates import as_date
from livret.operators import features as feat
from livret.operators.defaults import with_defaults, with_movements
from livret.operators.referentials import Lookups, closing_rows, with_presegmentation
from livret.operators.rules import with_segments

SNAPSHOT_KEY = ["ID_CONTRACT", "ID_CLT_EXPO", "CD_ROLE", "DT_CLOSING"]


def risk_snapshot(panel: DataFrame, default_event: DataFrame, code_list: DataFrame,
                  product_tree: DataFrame, company_label: DataFrame, d="2021-06-30",
                  params: feat.FeatureParams = feat.FeatureParams()) -> DataFrame:
    d = as_date(d)
    closing = closing_rows(panel, d)
    lookups = Lookups.build(code_list, product_tree, company_label)
    df = with_presegmentation(closing, lookups)
    df = with_defaults(df, default_event, lookups, d)
    df = with_movements(df, panel, d)
    df = with_segments(df)
    features = feat.risk_features(panel, d, feat.ALL_FEATURES, params)
    # joined on the contract (reusing the closing rows' partitioning); the
    # client, NULL included, is checked on the contract's few matched rows
    same_client = F.coalesce(df["ID_CLT_EXPO"].eqNullSafe(F.col("_fl")), F.lit(False))
    out = df.join(features.withColumnRenamed("ID_CONTRACT", "_fc").withColumnRenamed("ID_CLT_EXPO", "_fl"),
                  (df["ID_CONTRACT"] == F.col("_fc")) & same_client, "left")
    return out.drop("_fc", "_fl")


def risk_snapshot_job(spark, folder):
    """The snapshot at the default closing date from a data folder."""
    from livret.operators.referentials import read_product_tree
    from livret.sources.tables import read_table
    r = lambda n: read_table(spark, folder, n)
    return risk_snapshot(r("risk_panel"), r("default_event"), r("code_list"),
                         read_product_tree(spark, folder), r("company_label"))
