"""Preparation of a document table for training: five stages, each written before the next.

Every stage takes (spark, documents, folder of the tables) and returns the rows
it keeps with the columns of `documents`; the last returns token ids. Empty tables
pass through all stages. Repeated rows and null texts are allowed: the first stage
drops documents whose language cannot be told, and near-duplicate removal keeps one of equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import language_id, passage_leaks, piece_codec, simhash_links, site_lines
from depotline.sources.state import cut_lineage


def _like(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """`changed` with the columns of `documents`, the character count kept true to the text."""
    return changed.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in documents.columns))


def known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told: they have a letter and are not ambiguous."""
    model = language_id.fit(documents)
    if model is None:  # no labelled row to learn from
        return documents.where(F.col("text").rlike(r"\p{L}"))
    return documents.where(~language_id.identify(F.col("text"), model)["ambiguous"])  # undetermined texts are, too


def without_boilerplate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across their site."""
    return _like(documents, site_lines.drop_boilerplate(documents, removed=None))


def without_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One row of every near-duplicate group: the first with the smallest id, or without one if none has an id.

    Rows are told apart by a number of their own, as ids may repeat or be missing.
    """
    # Written, so that a row keeps its number.
    rows = cut_lineage(documents.withColumn("_row", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = simhash_links.near_duplicate_groups(rows.select(order.alias("place"), "text"), key="place")
    first = groups.where("place._row = component_id._row").select("place._row")
    return rows.join(first, "_row", "left_semi").drop("_row")


def without_benchmark(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return _like(documents, passage_leaks.find_passages(documents, benchmark).where("size(leaks) = 0"))


def tokenized(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """`doc_id` and the piece ids of every document."""
    return documents.select("doc_id", piece_codec.encode(F.col("text"), piece_codec.load_model(spark)).alias("token_ids"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table in `folder`."""
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        documents = cut_lineage(stage(spark, documents, folder))
    return documents
