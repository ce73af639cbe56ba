"""Delimited and JSON text: the bank's export dialect, header-inferred
files, JSON referentials, stored JSON schemas and compact typed headers."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, StringType, StructField,
                               StructType)

# Declared schemas of the four bank tables (column order of the exports).
BANK_SCHEMAS = {
    "client": "no_client BIGINT, nom STRING, email STRING, commentaire STRING",
    "commercial": "no_commercial BIGINT, nom STRING",
    "compte": "no_compte BIGINT, solde DECIMAL(10,2), no_client BIGINT",
    "portefeuille": "no_commercial BIGINT, no_client BIGINT, date_attribution DATE",
}


# --- the bank's export dialect --------------------------------------------------

def read_bank_export(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Headerless lines ``1, 'Dupont', 'a@b.fr', NULL``: values separated by a
    comma and a space, text, amounts and dates in single quotes (an embedded
    quote doubled), a bare ``NULL`` for missing values.

    Known limit: a quoted ``'NULL'`` also reads as NULL.
    """
    return (spark.read.schema(schema)
            .option("header", "false").option("sep", ",").option("quote", "'")
            .option("escape", "'").option("ignoreLeadingWhiteSpace", "true")
            .option("nullValue", "NULL").option("mode", "FAILFAST")
            .csv(path))


def _export_value(col: Column, dtype: DataType) -> Column:
    text = col.cast("string")
    if isinstance(dtype, (StringType, DateType, DecimalType)):
        text = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def bank_export_lines(df: DataFrame) -> DataFrame:
    """One text line per row in the export dialect (column ``value``)."""
    parts = [_export_value(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(", ", *parts).alias("value"))


def write_bank_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as export-dialect text files (replacing ``path``)."""
    bank_export_lines(df).write.mode("overwrite").text(path)


# --- header-inferred delimited text ------------------------------------------------

def read_delimited_inferred(spark: SparkSession, path: str, sep: str = ",",
                            widen_integers: bool = True) -> DataFrame:
    """Comma-separated text with a header line; types inferred from values.

    Whole numbers are widened to bigint: inference only sees the values at
    hand, and identifiers outgrow the 32-bit range.  Inference reads the
    data an extra time; production jobs should pass a schema instead.
    """
    df = spark.read.option("header", "true").option("inferSchema", "true").option("sep", sep).csv(path)
    if not widen_integers:
        return df
    return df.select(*[F.col(f.name).cast("bigint").alias(f.name)
                       if f.dataType.simpleString() in ("int", "smallint", "tinyint") else F.col(f.name)
                       for f in df.schema.fields])


# --- JSON referentials -------------------------------------------------------------

REFERENTIAL_SCHEMAS = {
    "code_list": "TOP_PRESEG STRING, LIST ARRAY<STRING>",
    "product_tree": "CD_PROD_COM_LIST ARRAY<STRING>, PRODNV1 STRING, PRODNV2 STRING, PRODNV3 STRING",
    "company_label": ("ID_SOCFIN_LIST ARRAY<STRING>, CD_ACCOUNTING_PRODNUM STRING, "
                      "LIBELSOC STRING, LIBELRGPT STRING"),
}


def read_json_documents(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Multi-line JSON (a document or an array of objects per file) under a
    declared schema."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


# --- stored JSON schemas -------------------------------------------------------------

_CHAR_TYPE = re.compile(r"^\s*(var)?char\((\d+)\)\s*$", re.IGNORECASE)


def _strip_char_types(node):
    """Replace varchar(n)/char(n) by string, keeping n as field metadata."""
    if isinstance(node, dict):
        if node.get("type") == "struct" and "fields" in node:
            return {**node, "fields": [_strip_char_types(f) for f in node["fields"]]}
        if "name" in node and "type" in node:
            out = dict(node)
            t = node["type"]
            if isinstance(t, str) and _CHAR_TYPE.match(t):
                m = _CHAR_TYPE.match(t)
                out["type"] = "string"
                meta = dict(node.get("metadata") or {})
                meta["maxLength"] = int(m.group(2))
                meta["sqlType"] = t.strip().lower()
                out["metadata"] = meta
            else:
                out["type"] = _strip_char_types(t)
            return out
        if node.get("type") == "array":
            return {**node, "elementType": _strip_char_types(node["elementType"])}
        if node.get("type") == "map":
            return {**node, "keyType": _strip_char_types(node["keyType"]),
                    "valueType": _strip_char_types(node["valueType"])}
        return node
    if isinstance(node, str) and _CHAR_TYPE.match(node):
        return "string"
    return node


def schema_from_json(text: str) -> StructType:
    """A StructType from Spark's JSON schema form; varchar and char lengths
    become ``maxLength`` field metadata on string fields."""
    return StructType.fromJson(_strip_char_types(json.loads(text)))


def read_with_stored_schema(spark: SparkSession, path: str, schema_json: str,
                            fmt: str = "json") -> DataFrame:
    """Read ``path`` under a stored JSON schema; values are never cut to a
    declared length (``constraint_audit`` reports over-long values)."""
    schema = schema_from_json(schema_json)
    return spark.read.schema(schema).format(fmt).load(path)


# --- compact typed headers --------------------------------------------------------------

_HEADER_TYPES = {"int": "int", "integer": "int", "long": "bigint", "bigint": "bigint",
                 "double": "double", "string": "string"}


def parse_typed_header(spec: str) -> StructType:
    """``"a:Int,b:Double,c:String"`` as a nullable schema; unknown type names
    become string."""
    fields = []
    for item in spec.split(","):
        name, _, tname = item.strip().partition(":")
        ddl = _HEADER_TYPES.get(tname.strip().lower(), "string")
        fields.append(StructField(name.strip(), StructType.fromDDL(f"x {ddl}").fields[0].dataType, True))
    return StructType(fields)


def read_with_typed_header(spark: SparkSession, path: str, spec: str, sep: str = ",") -> DataFrame:
    """Headerless delimited text under a typed header spec.  A value that
    does not fit its type (text in a number, a number beyond int range)
    becomes NULL; the job does not fail."""
    schema = parse_typed_header(spec)
    raw = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    df = spark.read.schema(raw).option("header", "false").option("sep", sep).csv(path)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
