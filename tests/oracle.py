"""Running expected-result SQL in DuckDB over the same Parquet tables and
comparing results with Spark's as multisets."""

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return format(Decimal(v).normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def norm_row(row):
    return tuple(norm(v) for v in row)


def spark_rows(df):
    return [norm_row(tuple(r)) for r in df.collect()]


def compare(df, folder, sql, ordered: bool = False):
    cols, expected = duck(folder, sql)
    got = spark_rows(df)
    exp = [norm_row(r) for r in expected]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if ordered:
        assert got == exp
    else:
        g, e = Counter(got), Counter(exp)
        missing, extra = e - g, g - e
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
