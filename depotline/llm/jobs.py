"""Runnable jobs over a corpus folder: each takes a session and the folder of its tables.

The tables are `documents` (doc_id, text, lang, source), `benchmark` (item_id,
text), `pages` (page_id, url), `embeddings` (vec_id, embedding) and `labels`
(doc_id, quality, toxic). Every job reads its whole tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import (
    language_id, passage_leaks, piece_codec, pseudonyms, quality_sampling, repeated_passages, simhash_links, site_lines,
    toxicity, url_rules, vector_search,
)

#: Sites and sections of the crawl to keep or leave out: verdict, host, path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, told by a hash, is never learned from.

    Columns: doc_id, held_out, lang_pred (`und` for texts without a letter), score, ambiguous.
    """
    documents = _read(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit(documents.where("not held_out"))
    found = documents.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def site_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its site's boilerplate lines: doc_id, text, lines_removed."""
    return site_lines.drop_boilerplate(_read(spark, folder, "documents").select("doc_id", "source", "text")).drop("source")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint (hex), component_id."""
    groups = simhash_links.near_duplicate_groups(_read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per benchmark passage found in a document: doc_id, item_id, edits, start, end."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    found = passage_leaks.find_passages(documents, _read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item_id").cast("long").alias("item_id"), "leak.edits", "leak.start", "leak.end")


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    model = piece_codec.load_model(spark)
    tokens = _read(spark, folder, "documents").select("doc_id", piece_codec.encode(F.col("text"), model).alias("ids"))
    decoded = tokens.withColumn("decoded", piece_codec.decode(F.col("ids"), model))
    written = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(written).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page URL judged by the crawl's language rules: page_id, host, path, rule, verdict."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all: query_id, rank, vec_id, score."""
    return vector_search.top_products(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for training by likeness to good ones: doc_id, log_ratio, rank.

    As large a share is drawn as the labels call good: of high quality and not toxic.
    """
    labels = _read(spark, folder, "labels").withColumn("good", (F.col("quality") == 1) & (F.col("toxic") == 0))
    share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0] or 0.0
    return quality_sampling.resample(_read(spark, folder, "documents"), labels.where("good"), share)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a fifth of them, told by a hash, is never learned from.

    Columns: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.5 on).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _read(spark, folder, "documents")
    model = toxicity.fit(documents, _read(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms: doc_id, text, values.

    The key comes from the setting spark.depotline.pseudonymKey. Without it, a random
    key is drawn for this result and then forgotten: equal values are still linked
    within the result, but not with other results, and nobody can undo it.
    """
    setting = spark.conf.get("spark.depotline.pseudonymKey", None)
    key = setting.encode() if setting else secrets.token_bytes(32)
    found = _read(spark, folder, "documents").select("doc_id", pseudonyms.pseudonymize(F.col("text"), key).alias("found"))
    return found.select("doc_id", "found.text", "found.values")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after the removal of repeated 200-byte strings: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = repeated_passages.remove_repeats(_read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
