"""Row numbering by ranges equals a plain window row number."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from livret.operators.ranking import ranged_row_number


def test_ranged_row_number_equals_window(spark):
    rows = [("g", i % 3, None if i % 5 == 0 else i % 4, i) for i in range(200)]
    rows += [("h", 1, 1, i) for i in range(7)] + [(None, 0, None, 1)]
    df = spark.createDataFrame(rows, "g string, a int, b int, u int")
    got = ranged_row_number(df, ["g"], [F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("u").asc()], "rn")
    w = Window.partitionBy("g").orderBy(F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("u"))
    exp = df.withColumn("rn", F.row_number().over(w))
    assert sorted(map(tuple, got.select("g", "a", "b", "u", "rn").collect()), key=str) == \
        sorted(map(tuple, exp.select("g", "a", "b", "u", "rn").collect()), key=str)


def test_parts_of_large_groups_are_numbered_without_another_shuffle(spark):
    rows = [(None if i % 3 else "g", 1 if i % 2 else None, i) for i in range(3000)] + [(f"s{i}", 1, i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, h int, u int")
    exp = df.withColumn("rn", F.row_number().over(Window.partitionBy("g", "h").orderBy(F.col("u").desc())))
    # Several parts, although the rows are few, and no join that is broadcast for its size.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = ranged_row_number(df, ["g", "h"], [F.col("u").desc()], "rn")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert ranged_row_number(df.where("u < 0"), ["g", "h"], [F.col("u").desc()], "rn").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
