"""Constraint audit, key assignment and schema tools."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from livret.operators import quality
from livret.operators.quality_sql import CONSTRAINT_AUDIT
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_constraint_audit_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    tables = {t: spark.read.parquet(f"{path}/{t}.parquet") for t in quality.TABLES}
    compare(quality.constraint_audit(tables), path, CONSTRAINT_AUDIT)


def test_violating_rows_flag_each_rule(spark):
    # made-up bank rows: a duplicate key, a missing owner, a NULL, an over-long name
    client = spark.createDataFrame([(1, "a", "x", None), (1, "b", "y", None), (2, "c" * 46, "z", None),
                                    (3, "d", None, "ok"), (4, "e", "w", "")],
                                   "no_client bigint, nom string, email string, commentaire string")
    commercial = spark.createDataFrame([(1, "m")], "no_commercial bigint, nom string")
    compte = spark.createDataFrame([(10, Decimal("5.00"), 1), (11, Decimal("5.00"), 9)],
                                   "no_compte bigint, solde decimal(10,2), no_client bigint")
    port = spark.createDataFrame([(1, 4, None), (2, 4, None)],
                                 "no_commercial bigint, no_client bigint, date_attribution date")
    bad = quality.violating_rows({"client": client, "commercial": commercial, "compte": compte,
                                  "portefeuille": port})
    counts = {t: df.where("_bad").count() for t, df in bad.items()}
    assert counts == {"client": 4, "commercial": 0, "compte": 1, "portefeuille": 2}


def test_assign_keys_laws(spark, small):
    c = spark.read.parquet(f"{small}/client.parquet")
    existing = c.where(F.col("no_client") % 2 == 1)
    new = c.where(F.col("no_client") % 2 == 0).drop("no_client").repartition(3)
    new = new.unionByName(new.limit(2))  # repeats get separate keys
    out = quality.assign_keys(existing, new, "no_client")
    m = existing.agg(F.max("no_client")).first()[0]
    n = new.count()
    keys = sorted(r[0] for r in out.select("no_client").collect())
    assert keys == list(range(m + 1, m + n + 1))
    assert sorted(map(tuple, out.drop("no_client").collect()), key=str) == \
        sorted(map(tuple, new.collect()), key=str)


def test_schema_drift_and_conform(spark, small):
    c = spark.read.parquet(f"{small}/client.parquet")
    key = F.when(F.col("no_client") % 97 == 0, F.lit("n/a")).otherwise(F.col("no_client").cast("string"))
    stored = c.select(key.alias("NO_CLIENT"), "nom", "email", F.lit("export").alias("source"))
    drift = {r["field"]: r.asDict() for r in quality.schema_drift(c.schema, stored).collect()}
    bad = c.where(F.col("no_client") % 97 == 0).count()
    assert drift["no_client"]["failing_rows"] == bad and drift["no_client"]["status"] == "both"
    assert drift["commentaire"]["status"] == "declared_only" and drift["source"]["status"] == "stored_only"
    conformed = quality.conform_schema(c.schema, stored)
    assert conformed.columns == ["no_client", "nom", "email"]
    assert dict(conformed.dtypes)["no_client"] == "bigint"
    assert conformed.where("no_client IS NULL").count() == bad


def test_apply_layout_types_and_metadata(spark):
    raw = spark.createDataFrame([(" 0000000042 ", "Dupont   ", "   "), ("x", " Émery", "a@b")],
                                "NO_CLIENT string, NOM string, EMAIL string")
    layout = [("NO_CLIENT", "numero client", "n", 10), ("NOM", "nom", "c", 45), ("EMAIL", "email", "c", 45)]
    out = quality.apply_layout(raw, layout)
    assert out.dtypes == [("no_client", "bigint"), ("nom", "string"), ("email", "string")]
    assert [tuple(r) for r in out.collect()] == [(42, "Dupont", None), (None, "Émery", "a@b")]
    assert out.schema["nom"].metadata == {"comment": "nom", "maxLength": 45}
    short = quality.apply_layout(raw, [("NO_CLIENT", "n", "n", 9)])
    assert short.dtypes == [("no_client", "int")]


def test_assign_keys_from_empty(spark):
    existing = spark.createDataFrame([], "k bigint, v string")
    new = spark.createDataFrame([("a",), ("b",), ("a",)], "v string")
    out = quality.assign_keys(existing, new, "k")
    assert sorted(r["k"] for r in out.collect()) == [1, 2, 3]


def test_empty_list_frame_keeps_all_accounts(spark, small):
    from livret.operators.reporting import filter_in_list
    accounts = spark.read.parquet(f"{small}/compte.parquet")
    assert filter_in_list(accounts, accounts.select("no_client").limit(0)).count() == accounts.count()
