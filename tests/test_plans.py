"""The validated reload, the monthly panel partition and the two streams."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from livret.operators.defaults import ROLLUP_COLUMNS, default_rollup
from livret.operators.quality import TABLES
from livret.plans import bank_reload as reload
from livret.plans import monthly_panel
from livret.sources.text import write_bank_export
from livret.streaming.default_rollup import current_rollup, start_default_rollup
from livret.streaming.panel_ingest import read_ingested, start_panel_ingest


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reload_publishes_all_or_nothing(spark, small, odd):
    base = _scratch()
    root = f"{base}/bank"
    r = lambda t: spark.read.parquet(f"{small}/{t}.parquet")
    client = r("client").where("email IS NOT NULL AND char_length(nom) <= 45 AND char_length(email) <= 45 "
                               "AND coalesce(char_length(commentaire), 0) <= 255").dropDuplicates(["no_client"])
    known = client.select("no_client")
    clean = {
        "client": client,
        "commercial": r("commercial").dropDuplicates(["no_commercial"]),
        "compte": r("compte").join(known, "no_client", "left_semi").dropDuplicates(["no_compte"]),
        "portefeuille": (r("portefeuille").join(known, "no_client", "left_semi")
                         .join(r("commercial").select("no_commercial"), "no_commercial", "left_semi")
                         .dropDuplicates(["no_commercial", "no_client"])),
    }
    for t in TABLES:
        clean[t] = clean[t].select(*r(t).columns)
        write_bank_export(clean[t], f"{base}/ok/{t}")
    out = {r["table_name"]: r for r in reload.bank_reload(spark, {t: f"{base}/ok/{t}" for t in TABLES},
                                                           root).collect()}
    assert all(r["published"] and r["violations"] == 0 for r in out.values())
    first = reload.current_version(spark, root)
    # the literal text NULL reads back as NULL (a known limit of the export dialect)
    as_read = clean["client"].withColumn("commentaire", F.when(F.col("commentaire") != "NULL", F.col("commentaire")))
    assert _multiset(reload.read_published(spark, root, "client")) == _multiset(as_read)

    for t in TABLES:  # the odd tables repeat keys: validation must fail
        write_bank_export(spark.read.parquet(f"{odd}/{t}.parquet"), f"{base}/bad/{t}")
    out = {r["table_name"]: r for r in reload.bank_reload(spark, {t: f"{base}/bad/{t}" for t in TABLES},
                                                           root).collect()}
    assert not any(r["published"] for r in out.values())
    assert sum(r["violations"] for r in out.values()) > 0
    assert reload.current_version(spark, root) == first
    assert _multiset(reload.read_published(spark, root, "client")) == _multiset(as_read)


def test_monthly_partition_rerun_keeps_other_months(spark, odd):
    target = f"{_scratch()}/panel"
    panel = spark.read.parquet(f"{odd}/risk_panel.parquet")
    monthly_panel.publish_month(panel, target, "2021-05-31")
    monthly_panel.publish_month(panel, target, "2021-06-30")
    monthly_panel.publish_month(panel, target, "2021-06-30")
    may = monthly_panel.read_month(spark, target, "2021-05-31", panel.columns)
    june = monthly_panel.read_month(spark, target, "2021-06-30", panel.columns)
    expected = (panel.where("DT_CLOSING BETWEEN '2021-06-01' AND '2021-06-30'")
                .withColumn("DT_CLOSING", F.last_day("DT_CLOSING")).distinct())
    assert _multiset(june) == _multiset(expected)
    assert may.count() == monthly_panel.clean_month(panel, "2021-05-31").count() > 0
    assert june.dtypes == panel.dtypes


def test_panel_stream_survives_restart(spark, odd):
    base = _scratch()
    landing, target, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    panel = spark.read.parquet(f"{odd}/risk_panel.parquet")
    early = F.col("DT_CLOSING") < F.lit(dt.date(2020, 7, 1))
    panel.where(early).write.mode("append").parquet(landing)
    start_panel_ingest(spark, landing, target, ck, panel.schema).awaitTermination()
    panel.where(~early).write.mode("append").parquet(landing)
    panel.where(F.year("DT_CLOSING") == 2019).write.mode("append").parquet(landing)  # repeats
    start_panel_ingest(spark, landing, target, ck, panel.schema).awaitTermination()
    start_panel_ingest(spark, landing, target, ck, panel.schema).awaitTermination()  # nothing new
    got = read_ingested(spark, target, panel.schema)
    expected = panel.withColumn("DT_CLOSING", F.last_day("DT_CLOSING")).distinct()
    assert _multiset(got) == _multiset(expected)


def test_rollup_stream_equals_batch(spark, odd):
    base = _scratch()
    landing, target, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    events = spark.read.parquet(f"{odd}/default_event.parquet")
    codes = spark.read.parquet(f"{odd}/code_list.parquet")
    late = F.col("DT_DEFAULT_START") >= F.lit(dt.date(2020, 1, 1))
    events.where(late).write.mode("append").parquet(landing)
    start_default_rollup(spark, landing, target, ck, events.schema, codes).awaitTermination()
    events.where(~late).write.mode("append").parquet(landing)
    events.where(late).write.mode("append").parquet(landing)
    start_default_rollup(spark, landing, target, ck, events.schema, codes).awaitTermination()
    got = current_rollup(spark, target).select(*ROLLUP_COLUMNS)
    assert _multiset(got) == _multiset(default_rollup(events, codes))
