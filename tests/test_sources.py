"""Readers and sinks: exact round trips on the tables and on odd rows."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from livret.sources import sinks, text
from livret.sources.registry import TableRegistry


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_bank_export_round_trip(spark, odd):
    base = _scratch()
    for t in ("client", "compte", "portefeuille", "commercial"):
        src = spark.read.parquet(f"{odd}/{t}.parquet")
        text.write_bank_export(src, f"{base}/{t}")
        back = text.read_bank_export(spark, f"{base}/{t}", text.BANK_SCHEMAS[t])
        expected = src
        if t == "client":  # the literal text NULL reads back as NULL (a known limit of the dialect)
            expected = src.withColumn("commentaire", F.when(F.col("commentaire") != "NULL", F.col("commentaire")))
        assert _multiset(back) == _multiset(expected.select(*back.columns))


def test_bank_export_handles_quotes_and_last_line(spark):
    path = os.path.join(_scratch(), "client.txt")
    with open(path, "w") as f:  # made-up export lines, the last without a newline
        f.write("1, 'Dupont', 'd@x.fr', 'l''ami, dit ''Jo''  '\n2, 'Tintin', 't@x.fr', NULL")
    rows = text.read_bank_export(spark, path, text.BANK_SCHEMAS["client"]).collect()
    assert [tuple(r) for r in rows] == [(1, "Dupont", "d@x.fr", "l'ami, dit 'Jo'  "), (2, "Tintin", "t@x.fr", None)]


def test_typed_header(spark):
    path = os.path.join(_scratch(), "c.csv")
    with open(path, "w") as f:
        f.write("1,10.5,7,x\n2,abc,3000000000,y\n")
    df = text.read_with_typed_header(spark, path, "a:Long,b:DOUBLE,c:Int,d:Weird")
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "int"), ("d", "string")]
    assert [tuple(r) for r in df.collect()] == [(1, 10.5, 7, "x"), (2, None, None, "y")]


def test_stored_json_schema_keeps_lengths(spark):
    path = os.path.join(_scratch(), "d.json")
    with open(path, "w") as f:
        f.write(json.dumps({"no_client": 1, "name": {"nom": "x" * 50, "email": "e"}}) + "\n")
    schema = json.dumps({"type": "struct", "fields": [
        {"name": "no_client", "type": "long", "nullable": False, "metadata": {}},
        {"name": "name", "type": {"type": "struct", "fields": [
            {"name": "nom", "type": "varchar(45)", "nullable": True, "metadata": {}},
            {"name": "email", "type": "varchar(45)", "nullable": True, "metadata": {}}]},
         "nullable": True, "metadata": {}},
        {"name": "commentaire", "type": "varchar(255)", "nullable": True, "metadata": {}}]})
    df = text.read_with_stored_schema(spark, path, schema)
    assert df.columns == ["no_client", "name", "commentaire"]
    row = df.first()
    assert row["name"]["nom"] == "x" * 50 and row["commentaire"] is None
    assert df.schema["commentaire"].metadata["maxLength"] == 255


def test_registry_merges_and_declares(spark, small):
    root = _scratch()
    panel = spark.read.parquet(f"{small}/risk_panel.parquet")
    old = panel.where("DT_CLOSING < '2020-01-01'").drop("MVT_OUTSTANDING")
    old.write.parquet(f"{root}/in/panel")
    panel.where("DT_CLOSING >= '2020-01-01'").write.mode("append").parquet(f"{root}/in/panel")
    reg = TableRegistry(root, {"risk_panel": "in/panel"}, {"out": "out/missing"},
                        {"risk_panel": panel.schema, "out": panel.schema})
    back = reg.read(spark, "risk_panel")
    assert back.columns == panel.columns and back.count() == panel.count()
    assert back.where("DT_CLOSING < '2020-01-01' AND MVT_OUTSTANDING IS NOT NULL").count() == 0
    assert reg.read(spark, "out").count() == 0
    try:
        reg.read(spark, "nope")
        raise AssertionError("unknown name must fail")
    except KeyError:
        pass


def test_fixed_width_rejects_overflow(spark, odd):
    base = _scratch()
    client = spark.read.parquet(f"{odd}/client.parquet")
    lines = sinks.fixed_width_lines(client, sinks.CLIENT_FIXED_WIDTH, keep=["no_client"])
    rejected = sinks.write_fixed_width(lines, f"{base}/fw", 3)
    written = spark.read.text(f"{base}/fw")
    accepted = lines.where("NOT rejected")
    assert len([f for f in os.listdir(f"{base}/fw") if f.startswith("part-")]) <= 3
    assert _multiset(written) == _multiset(accepted.select(F.col("line").alias("value")))
    assert accepted.where("char_length(line) != 357").count() == 0
    too_long = client.where("char_length(nom) > 45 OR char_length(email) > 45 OR char_length(commentaire) > 255")
    assert rejected == lines.where("rejected").count() == too_long.count()


def test_named_csv_round_trip(spark, odd):
    base = _scratch()
    compte = spark.read.parquet(f"{odd}/compte.parquet")
    names = sinks.write_named_csv(compte.repartition(3), f"{base}/csv", "compte")
    assert names == [f"compte_{i:05d}.csv" for i in range(len(names))]
    counts = sinks.file_row_counts(spark, f"{base}/csv", "compte_*.csv")
    assert counts.agg(F.sum("rows")).first()[0] == compte.count()
    back = spark.read.schema(compte.schema).option("header", "true").csv(f"{base}/csv/compte_*.csv")
    assert _multiset(back) == _multiset(compte)
    sinks.write_named_csv(compte, f"{base}/csv", "compte", single_file=True)
    assert sorted(f for f in os.listdir(f"{base}/csv") if f.endswith(".csv")) == ["compte_00000.csv"]


def test_json_referential_arrays(spark, small):
    path = os.path.join(_scratch(), "ref")
    os.makedirs(path)
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{small}/code_list.parquet").collect()]
    with open(os.path.join(path, "code_list.json"), "w") as f:
        f.write(json.dumps(rows, indent=4))
    tree = [{"CD_PROD_COM_LIST": ["P1", "P1"], "PRODNV1": "X", "PRODNV2": "Y", "PRODNV3": None}]
    with open(os.path.join(path, "tree.json"), "w") as f:
        f.write(json.dumps(tree, indent=2))
    got = text.read_json_documents(spark, os.path.join(path, "code_list.json"), text.REFERENTIAL_SCHEMAS["code_list"])
    assert sorted((r["TOP_PRESEG"], tuple(r["LIST"])) for r in got.collect()) == \
        sorted((r["TOP_PRESEG"], tuple(r["LIST"])) for r in rows)
    t = text.read_json_documents(spark, os.path.join(path, "tree.json"), text.REFERENTIAL_SCHEMAS["product_tree"])
    assert [tuple(r) for r in t.collect()] == [(["P1", "P1"], "X", "Y", None)]


def test_stringify_rows_blanks_null_text(spark):
    # made-up client rows with NULL, the text null, the text NULL and spaces
    df = spark.createDataFrame([(1, "null", None, "NULL"), (2, " x ", "Null", "")],
                               "no_client bigint, nom string, email string, commentaire string")
    out = sinks.stringify_rows(df, "no_client", ["no_client", "nom", "email", "commentaire"]).collect()
    assert [r["fields"] for r in out] == [["1", "", "", "NULL"], ["2", " x ", "Null", ""]]


def test_table_spec_reads_its_own_database(spark):
    from livret.operators.columns import project_table_spec
    tables = {(d, "client"): spark.createDataFrame([(d, 1)], "nom string, no_client int") for d in ("bank", "archive")}
    spec = {"database": "archive", "nameTable": "client", "listReadCol": "no_client, nom"}
    found = project_table_spec(lambda *name: tables[name], spec)
    assert [tuple(r) for r in found.collect()] == [(1, "archive")]
