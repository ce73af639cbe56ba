"""Document fingerprints that are Merkle trees, in Spark's own functions only.

A text is cut at blank lines into sections, at line ends into paragraphs, and these
into short pieces; nothing is left out.  A paragraph's first pieces are the shortest, so that
a short paragraph has several too.  Each node digests its children, so equal roots
mean equal texts, and unequal branches say where two texts differ.  A fingerprint is
``root:section/section``, a section ``paragraph,paragraph`` and a paragraph its pieces'
digests, 8 hexadecimal digits each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livret.llm.slices import slice_of
from livret.sources.tables import read_table

PIECE_CHARS = 32
#: Pieces of 4, 4, 8 and 16 characters come first; the others have ``PIECE_CHARS``.
PIECE = (r"(?s)\A.{1,4}|(?<=\A.{4}).{1,4}|(?<=\A.{8}).{1,8}|(?<=\A.{16}).{1,16}|" + f".{{1,{PIECE_CHARS}}}")
#: Documents that one window holds when neighbours are looked up.
WINDOW_DOCUMENTS = 2000


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text."""
    def pieces(paragraph: Column) -> Column:
        return F.transform(F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))

    tree = F.transform(F.split(text, r"(?<=\n\n)(?!\n)"), lambda section: F.transform(
        F.split(section, r"(?<=\n)"), lambda p: F.struct(F.sha2(p, 256).alias("digest"), pieces(p).alias("pieces"))))
    return _written(tree)


def _written(tree: Column) -> Column:
    def hexed(digest: Column) -> Column:
        return F.lpad(F.hex(digest), 16, "0")

    def section_text(section: Column) -> Column:
        return F.array_join(F.transform(section, lambda paragraph: F.array_join(
            F.transform(paragraph["pieces"], lambda piece: F.right(hexed(piece), F.lit(8))), "")), ",")

    def digest(section: Column) -> Column:
        return F.sha2(F.array_join(section["digest"], ""), 256)

    # One pass over the tree: each section's own digest, then its branches.
    sections = F.transform(tree, lambda s: F.struct(digest(s).alias("digest"), section_text(s).alias("branches")))
    return F.transform(F.array(sections), lambda s: F.concat(
        F.left(F.sha2(F.array_join(s["digest"], ""), 256), F.lit(32)), F.lit(":"),
        F.lower(F.array_join(s["branches"], "/"))))[0]


def likeness(left: Column, right: Column) -> Column:
    """Share of pieces that two fingerprints have in common, 0 to 1; 1 if the roots are equal."""
    def pieces(value: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.substring_index(value, ":", -1), F.lit("[0-9a-f]{8}"), F.lit(0)))

    def share(both: Column) -> Column:
        return F.coalesce(F.try_divide(2 * F.size(F.array_intersect(both["l"], both["r"])),
                                       F.size(both["l"]) + F.size(both["r"])), F.lit(0.0))

    compared = F.transform(F.array(F.struct(pieces(left).alias("l"), pieces(right).alias("r"))), share)[0]
    return F.when(F.substring_index(left, ":", 1) == F.substring_index(right, ":", 1), 1.0).otherwise(compared)


def edited_paragraphs(left: Column, right: Column) -> Column:
    """Places (section, paragraph; from 0) where the trees differ, skipping equal branches."""
    def differing(a: Column, b: Column) -> Column:
        last = F.greatest(F.size(a), F.size(b)) - 1
        return F.filter(F.sequence(F.lit(0), last), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))

    def branches(value: Column, mark: str) -> Column:
        return F.split(F.coalesce(value, F.lit("")), mark)

    a, b = (branches(F.substring_index(v, ":", -1), "/") for v in (left, right))
    found = F.flatten(F.transform(differing(a, b), lambda s: F.transform(
        differing(branches(F.get(a, s), ","), branches(F.get(b, s), ",")),
        lambda p: F.struct(s.alias("section"), p.alias("paragraph")))))
    return F.when(F.substring_index(left, ":", 1) == F.substring_index(right, ":", 1), F.slice(found, 1, 0)).otherwise(found)


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` of the document that follows in descending
    ``doc_id`` order; after the last comes the first.

    Rows without ``doc_id`` come last; equal ids are ordered by text.  The order is cut at
    quantiles of ``doc_id`` into windows, and the first document of each is also lent to
    the window before it, so no window grows with the table.
    """
    ids = documents.select("doc_id")
    window, n_windows = slice_of(ids, "doc_id", WINDOW_DOCUMENTS)
    tops = {r["window"]: r["top"] for r in ids.groupBy(window.alias("window")).agg(F.max("doc_id").alias("top")).collect()
            if r["top"] is not None}
    order = sorted(tops)
    before = dict(zip(order, order[1:] + order[:1]))
    first_ids = F.lit([tops.get(i, -1) for i in range(n_windows)]).cast("array<bigint>")
    lenders = F.lit([before.get(i, 0) for i in range(n_windows)])
    own = F.struct(F.col("window"), F.lit(False).alias("lent"))
    lent = F.struct(F.get(lenders, F.col("window")).alias("window"), F.lit(True).alias("lent"))
    placed = documents.withColumn("window", window).withColumn("place", F.explode(
        F.when(F.col("doc_id") == F.get(first_ids, F.col("window")), F.array(own, lent)).otherwise(F.array(own))))
    following = Window.partitionBy("place.window").orderBy("place.lent", F.desc_nulls_last("doc_id"), "text")
    return (placed.select("*", *(F.lead(c).over(following).alias(f"next_{c}") for c in columns))
            .where("NOT place.lent").drop("window", "place"))


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited text, and how alike they are.

    The edited text has its last half replaced by the start of the next document.  A null
    text counts as empty; repeated rows stay; other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_chars", F.length("text").cast("bigint")).withColumn("fingerprint", fingerprint(F.col("text")))
    half = F.expr("CAST(n_chars DIV 2 AS INT)")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    # The edited text is computed once, before the expressions that use it.
    changed = with_next(texts, ["text", "fingerprint"]).select(
        "doc_id", "n_chars", "fingerprint", "next_fingerprint", F.explode(F.array(edited)).alias("edited"))
    changed = changed.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint",
        F.explode(F.array(fingerprint(F.col("edited")))).alias("edited_fingerprint"))
    return changed.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(likeness(F.col("fingerprint"), F.col("next_fingerprint")), F.lit(0.0)).alias("near_next"))


def merkle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_fingerprints(read_table(spark, folder, "documents"))
