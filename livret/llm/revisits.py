"""Not-modified revisits of a web archive, resolved to the responses they stand for.

A revisit says that a page had not changed since an earlier fetch.  It is matched as of
its time to the latest earlier full response of the same canonical URL, accepted only if
their validators agree, and given that response's headers, updated by those that a
not-modified answer may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livret.llm.slices import slice_of

#: Headers of a not-modified answer that replace the stored ones.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
SLICE_RECORDS = 20_000


def canonical_url(url: Column) -> Column:
    """``url`` without fragment and default port, scheme and host in lower case, and with a path."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(bare, F.length(site) + 1, F.lit(2 ** 31 - 1))
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(site, F.when(rest.startswith("/") | (site == ""), rest).otherwise(F.concat(F.lit("/"), rest)))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merge_headers(stored: Column, fresh: Column) -> Column:
    """``stored`` with the permitted headers of ``fresh`` in place of its own."""
    allowed = F.filter(fresh, lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url`` (canonical), ``fetched``, ``outcome``, ``refers_to``,
    ``headers`` and ``payload_digest``.

    ``records`` has ``record_id``, ``kind`` (response or revisit), ``url``, ``fetched`` (timestamp),
    ``headers`` (array of name and value) and ``payload_digest``; other columns and kinds are
    ignored.  ``outcome`` is ``resolved``, ``changed`` (validators differ or are missing on
    either side) or ``unknown`` (no earlier response, or no URL or time); only resolved rows
    refer to a response.  Entity tags decide where both sides have one, weak ones count as
    strong, and modification dates decide otherwise.  Of responses at one time the largest
    ``record_id`` counts.  Repeated revisits stay.
    """
    events = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "kind", canonical_url(F.col("url")).alias("url"), "fetched", F.unix_micros("fetched").alias("at"),
        F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>")).alias("headers"), "payload_digest")
    # A URL may hold a large part of all records, so its history is cut by time.
    events = events.withColumn("slice", slice_of(events.select("at"), "at", SLICE_RECORDS)[0])
    response = F.when((F.col("kind") == "response") & F.col("at").isNotNull() & F.col("url").isNotNull(),
                      F.struct("record_id", "headers", "payload_digest"))
    age = F.when(response.isNotNull(), F.struct("at", "record_id"))
    within = Window.partitionBy("url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    latest = (events.where("kind = 'response' AND at IS NOT NULL AND url IS NOT NULL").groupBy("url", "slice")
              .agg(F.max_by(response, age).alias("response"), F.max(age).alias("age")))
    # Slices without a response have no row here, so revisits look up the slice they follow.
    asked = events.where("kind = 'revisit'").select("url", "slice").distinct()
    carried = (latest.join(asked, ["url", "slice"], "full")
               .select("url", "slice", F.max_by("response", "age").over(earlier).alias("carried")))
    found = (events.withColumn("near", F.max_by(response, age).over(within)).where("kind = 'revisit'")
             .join(carried, ["url", "slice"], "left")
             .withColumn("response", F.when(F.col("at").isNotNull(), F.coalesce("near", "carried"))))

    def validator(headers: Column, name: str) -> Column:
        return F.regexp_replace(header(headers, name), "^W/", "")

    stored, fresh = F.col("response.headers"), F.col("headers")
    same = F.coalesce(validator(stored, "etag") == validator(fresh, "etag"),
                      header(stored, "last-modified") == header(fresh, "last-modified"), F.lit(False))
    outcome = F.when(F.col("response").isNull(), "unknown").when(same, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched", "outcome", F.when(resolved, F.col("response.record_id")).alias("refers_to"),
        F.when(resolved, merge_headers(stored, fresh)).otherwise(fresh).alias("headers"),
        F.when(resolved, F.col("response.payload_digest")).alias("payload_digest"))
