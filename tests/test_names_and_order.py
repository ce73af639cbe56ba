"""Names compared without accents, sorted listings, lookups by an ambiguous name, and
values of readers and flags, on rows made for the tests and on the small tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from livret.operators import columns, referentials, reporting, risk_sql
from livret.sources import text
from livret.streaming import panel_ingest
from tests.oracle import compare

CLIENT = "no_client bigint, nom string, email string, commentaire string"
ASSIGNED = "no_commercial bigint, no_client bigint, date_attribution date"
DAY = dt.date(2020, 1, 1)


def test_listings_are_sorted_by_name(spark):
    names = ["zoé", "Éa", "eb", "Zoe", "ec ", "a"]
    client = spark.createDataFrame([(i, n, None, None) for i, n in enumerate(names)], CLIENT)
    assigned = spark.createDataFrame([(i % 2, i, DAY) for i in range(len(names))], ASSIGNED)
    advisor = spark.createDataFrame([(0, "ö"), (1, "N")], "no_commercial bigint, nom string")
    assert [r.nom for r in reporting.sort_single(client, assigned).collect()] == ["a", "Éa", "eb", "ec ", "zoé", "Zoe"]
    assert [(r.advisor_nom, r.client_nom) for r in reporting.sort_multi(client, assigned, advisor).collect()] == [
        ("N", "a"), ("N", "Éa"), ("N", "Zoe"), ("ö", "eb"), ("ö", "ec "), ("ö", "zoé")]


def test_ambiguous_names_fail(spark):
    client = spark.createDataFrame([(1, "Léa", None, None), (2, "lea ", None, None), (3, "Max", None, None)], CLIENT)
    assigned = spark.createDataFrame([(1, 1, DAY), (2, 3, DAY)], ASSIGNED)
    accounts = spark.createDataFrame([(9, Decimal(5), 1)], "no_compte bigint, solde decimal(10,2), no_client bigint")
    advisor = client.selectExpr("no_client AS no_commercial", "nom")
    jobs = {"scalar": lambda n: reporting.lookup_scalar(client, assigned, n),
            "nested": lambda n: reporting.join_semi_nested(client, assigned, advisor, n),
            "fanout": lambda n: reporting.join_fanout(client, accounts, assigned, n),
            "tuple": lambda n: reporting.join_semi_tuple(client, assigned, n)}
    for name, job in jobs.items():
        job("Max").collect()
        with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
            job("LEA").collect()


def test_inferred_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,amount,name\n7,1.50,a\n,-2.25,\n")
    rows = text.read_delimited_inferred(spark, str(tmp_path / "t.csv"))
    assert rows.dtypes == [("n", "bigint"), ("amount", "double"), ("name", "string")]
    assert list(map(tuple, rows.collect())) == [(7, 1.5, "a"), (None, -2.25, None)]


def test_flattened_values(spark):
    rows = spark.createDataFrame([(1, ("a", 2)), (2, None), (3, (None, 4))], "id int, s struct<x:string,y:int>")
    flat = columns.flatten_structs(rows, "s")
    assert flat.columns == ["id", "x", "y"]
    assert sorted(map(tuple, flat.collect())) == [(1, "a", 2), (2, None, None), (3, None, 4)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_activity_flags(spark, folder, request):
    path = request.getfixturevalue(folder)
    compare(referentials.activity_flags_job(spark, path), path, risk_sql.ACTIVITY_FLAGS)


def test_nothing_ingested_yet(spark, small, tmp_path):
    schema = spark.read.parquet(f"{small}/risk_panel.parquet").schema
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    spark.createDataFrame([], schema).write.parquet(landing)
    panel_ingest.start_panel_ingest(spark, landing, target, str(tmp_path / "progress"), schema).awaitTermination()
    got = panel_ingest.read_ingested(spark, target, schema)
    assert got.count() == 0 and got.columns == schema.names


def test_first_load_does_not_list_its_months(spark, small, tmp_path, monkeypatch):
    panel = spark.read.parquet(f"{small}/risk_panel.parquet").limit(300).localCheckpoint()
    undated = panel.limit(2).withColumn("DT_CLOSING", F.lit(None).cast("date"))
    target = str(tmp_path / "target")
    publish = panel_ingest._publish_batch(target, panel.schema)
    publish(panel.limit(0), 0)
    assert panel_ingest.read_ingested(spark, target, panel.schema).count() == 0
    with monkeypatch.context() as m:
        m.setattr(type(panel), "collect", lambda df: pytest.fail("scanned for its months"))
        publish(panel.union(panel).union(undated), 1)
    publish(panel.limit(0), 2)
    publish(panel, 3)  # nothing new
    got = panel_ingest.read_ingested(spark, target, panel.schema)
    expected = panel.union(undated).withColumn("DT_CLOSING", F.last_day("DT_CLOSING")).distinct()
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_a_month_is_ingested_into_one_file(spark, small, tmp_path):
    panel = spark.read.parquet(f"{small}/risk_panel.parquet")
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    panel.repartition(4).write.parquet(landing)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # as on tables too large for their tasks to be merged
    try:
        panel_ingest.start_panel_ingest(spark, landing, target, str(tmp_path / "checkpoint"), panel.schema).awaitTermination()
    finally:
        spark.conf.set(setting, "true")
    months = panel.selectExpr("last_day(DT_CLOSING)").distinct().count()
    assert len(list((tmp_path / "target").rglob("part-*.parquet"))) == months
