"""Data quality on the bank tables and schema tools.

* ``constraint_audit``: violations per declared rule (keys, references,
  NOT NULL, lengths).
* ``violating_rows``: per table, the rows that break at least one rule.
* ``assign_keys``: dense new keys after the current maximum, without a
  global ordering pass.
* ``schema_drift``, ``conform_schema``, ``apply_layout``: compare, cast and
  type tables against declared schemas or a layout.

Duplicate keys are found with grouped counts (partial aggregation, so a hot
key costs no more than any other); references with anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructField, StructType

from livret.session import shared_dir

# Declared rules of the four bank tables.
PRIMARY_KEYS = {
    "client": ["no_client"],
    "commercial": ["no_commercial"],
    "compte": ["no_compte"],
    "portefeuille": ["no_commercial", "no_client"],
}
FOREIGN_KEYS = [  # (rule, table, column, target table, target column)
    ("fk_compte_client", "compte", "no_client", "client", "no_client"),
    ("fk_portefeuille_client", "portefeuille", "no_client", "client", "no_client"),
    ("fk_portefeuille_commercial", "portefeuille", "no_commercial", "commercial", "no_commercial"),
]
NULLABLE = {"client": ["commentaire"]}
MAX_LENGTHS = {"client": {"nom": 45, "email": 45, "commentaire": 255}}
TABLES = ["client", "commercial", "compte", "portefeuille"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _null_condition(df: DataFrame, table: str) -> Column:
    return _any([F.col(c).isNull() for c in df.columns if c not in NULLABLE.get(table, [])])


def _length_condition(table: str) -> Column:
    return _any([F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in MAX_LENGTHS.get(table, {}).items()])


def _rule(name: str, table: str, count: Column, df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("rule"), F.lit(table).alias("table_name"), "violations")


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: rule, table_name, violations (0 when clean)."""
    parts = []
    for t in TABLES:
        keys = PRIMARY_KEYS[t]
        dup = (tables[t].where(_any([F.col(k).isNull() for k in keys]) == F.lit(False))
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        parts.append(_rule(f"pk_{t}", t, F.sum("n"), dup))
    for rule, t, col, target, tcol in FOREIGN_KEYS:
        ref = tables[target].select(F.col(tcol).alias("_ref")).distinct()
        missing = tables[t].join(ref, F.col(col) == F.col("_ref"), "left_anti")
        parts.append(_rule(rule, t, F.count(F.lit(1)), missing))
    for t in TABLES:
        parts.append(_rule(f"notnull_{t}", t, F.count_if(_null_condition(tables[t], t)), tables[t]))
    parts.append(_rule("length_client", "client", F.count_if(_length_condition("client")), tables["client"]))
    return reduce(DataFrame.unionByName, parts)


def violating_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, its rows with ``_bad`` = the row breaks at least one rule."""
    out = {}
    for t in TABLES:
        df = tables[t]
        keys = PRIMARY_KEYS[t]
        dups = (df.where(~_any([F.col(k).isNull() for k in keys])).groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select(*[F.col(k).alias(f"_d_{k}") for k in keys], F.lit(True).alias("_dup")))
        flagged = df.join(dups, [F.col(k) == F.col(f"_d_{k}") for k in keys], "left")
        bad = F.coalesce(F.col("_dup"), F.lit(False)) | _null_condition(df, t) | _length_condition(t)
        for i, (rule, table, col, target, tcol) in enumerate(FOREIGN_KEYS):
            if table != t:
                continue
            ref = tables[target].select(F.col(tcol).alias(f"_r{i}")).distinct().withColumn(f"_ok{i}", F.lit(True))
            flagged = flagged.join(ref, F.col(col) == F.col(f"_r{i}"), "left")
            bad = bad | F.col(f"_ok{i}").isNull()
        out[t] = flagged.select(*[F.col(c) for c in df.columns], bad.alias("_bad"))
    return out


# --- keys ----------------------------------------------------------------------------------

def assign_keys(existing: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Give the rows of ``new`` the keys m+1 .. m+n, m the largest key of
    ``existing`` (0 when empty), without sorting all rows.

    Each row gets (partition index, position in partition) from
    ``monotonically_increasing_id``; the ids are checkpointed to the shared
    folder so a recomputation after a lost executor sees the same ids.
    Partition sizes give each partition's offset.
    """
    spark = new.sparkSession
    shared_dir(spark)
    ids = new.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    ids = ids.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    from pyspark.sql import Window
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_part", "_offset")
    start = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    keyed = ids.join(offsets, "_part").withColumn(key, start + F.col("_offset") + F.col("_pos") + 1)
    return keyed.select(key, *[c for c in new.columns if c != key])


# --- schemas -------------------------------------------------------------------------------

def _by_lower(schema: StructType) -> dict[str, StructField]:
    return {f.name.lower(): f for f in schema.fields}


def schema_drift(declared: StructType, stored: DataFrame) -> DataFrame:
    """One row per field of either schema: declared and stored types,
    status and the stored rows whose non-NULL value would fail the cast to
    the declared type.  Names compare without regard to case."""
    decl, have = _by_lower(declared), _by_lower(stored.schema)
    names = [f.name.lower() for f in declared.fields] + [f.name.lower() for f in stored.schema.fields
                                                         if f.name.lower() not in decl]
    counts, rows = [], []
    for n in names:
        d, s = decl.get(n), have.get(n)
        status = "both" if d and s else ("declared_only" if d else "stored_only")
        if d and s and d.dataType != s.dataType:
            c = F.col(s.name)
            counts.append(F.count_if(c.isNotNull() & c.try_cast(d.dataType).isNull()).alias(f"_f{len(counts)}"))
            failing = F.col(f"_f{len(counts) - 1}")
        else:
            failing = F.lit(0)
        rows.append(F.struct(F.lit((d or s).name).alias("field"),
                             F.lit(d.dataType.simpleString() if d else None).cast("string").alias("declared_type"),
                             F.lit(s.dataType.simpleString() if s else None).cast("string").alias("stored_type"),
                             F.lit(status).alias("status"), failing.cast("bigint").alias("failing_rows")))
    agg = stored.agg(*(counts or [F.count(F.lit(1)).alias("_rows")]))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def conform_schema(declared: StructType, stored: DataFrame) -> DataFrame:
    """The fields present in both schemas, in declared order: a stored text
    field takes the declared type (values that fail become NULL), any other
    stored field keeps its type."""
    have = _by_lower(stored.schema)
    cols = []
    for f in declared.fields:
        s = have.get(f.name.lower())
        if s is None:
            continue
        c = F.col(s.name)
        if isinstance(s.dataType, StringType) and not isinstance(f.dataType, StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return stored.select(*cols)


def layout_type(fmt: str, length: int) -> DataType:
    """``n``: int up to 9 digits, bigint from 10; everything else text."""
    if fmt == "n":
        return IntegerType() if int(length) <= 9 else LongType()
    return StringType()


def apply_layout(raw: DataFrame, layout) -> DataFrame:
    """Trim and type a raw all-text table by a layout of (name, comment,
    format, length) rows, in layout order.  Names are lower-cased, empty
    values become NULL, numbers that do not parse become NULL, and text
    fields keep their length and comment as metadata.

    ``layout`` is a list of rows or a DataFrame; as column metadata it is
    bounded by the number of columns and read on the driver.
    """
    if isinstance(layout, DataFrame):
        layout = [tuple(r) for r in layout.collect()]
    cols = []
    for name, comment, fmt, length in layout:
        length = int(float(length))
        text = F.trim(F.col(name))
        value = F.when(text != "", text)
        dtype = layout_type(fmt, length)
        meta = {"comment": comment}
        if fmt == "c":
            meta["maxLength"] = length
        out = value if isinstance(dtype, StringType) else value.try_cast(dtype)
        cols.append(out.alias(name.lower(), metadata=meta))
    return raw.select(*cols)


def constraint_audit_job(spark, folder):
    """Audit of the four bank tables of a data folder."""
    from livret.sources.tables import read_table
    return constraint_audit({t: read_table(spark, folder, t) for t in TABLES})
