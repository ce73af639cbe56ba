"""Turn raw documents into packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, passages that
an earlier document already has are cut out, and what is left is tokenized and packed.
Each stage takes the documents that its predecessor kept, as written to the shared
folder, and uses only the columns in ``COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livret.llm import packing, repeats, simhash, toxicity
from livret.llm.staging import staged
from livret.llm.word_tokens import default_tokenizer
from livret.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below their language's threshold, by what all labels show; a null text counts as empty."""
    docs = docs.select(COLUMNS)
    scored = toxicity.score_documents(docs, *toxicity.fit(docs, read_table(spark, sf_dir, "labels"), hold_out=False))
    return scored.where("NOT rejected").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has.

    A text that loses words is what is left of it, joined by spaces, and may be empty;
    the others stay as they are.
    """
    cut = repeats.remove_repeats(docs.select(COLUMNS))
    changed = F.col("n_removed") > 0
    return cut.withColumns({
        "text": F.when(changed, F.col("kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length("kept").cast("bigint")).otherwise(F.col("n_chars"))}).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their places in the training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
