"""Choice of training texts by importance resampling.

Two generative models count hashed word n-grams: one over texts known to be
good, one over the whole corpus. The log ratio of a text's probability under both
is its importance weight. Adding Gumbel noise to the weights and taking the k
highest sums draws k texts without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.ranking import global_row_number
from depotline.llm.arrow_text import blocks, text_bytes

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
_random = np.random.default_rng(11)
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_CODES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
CASE = np.arange(256, dtype=np.uint8)
CASE[65:91] += 32


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and word pairs, and the text that each belongs to."""
    inside = ~SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    words = np.add.reduceat(np.where(inside, BYTE_CODES[CASE[data]] * PLACE_CODES[place & 63], 0), starts)
    text = np.searchsorted(offsets, starts, "right") - 1
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])[text[:-1] == text[1:]]
    hashed = np.concatenate([words, pairs]) * np.uint64(0xD6E8FEB86659FD93)
    return (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([text, text[:-1][text[:-1] == text[1:]]])


def fit_weights(texts: DataFrame, text: str, is_target: str, prior: float = 10.0, least_deviation: float = 2.0) -> np.ndarray:
    """Per bucket, log P(good) - log P(corpus), from counts over every row; the driver gets one row per bucket.

    Both models start from `prior` n-grams drawn alike, so that rare ones say little. A bucket whose count
    in good texts is within `least_deviation` standard deviations of the expected one weighs 0: summed over
    long texts, such chance differences would hide the few words that tell.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            target = np.asarray(batch.column(1).fill_null(False).to_numpy(zero_copy_only=False), bool)
            for a, b in blocks(offsets, 1 << 20):
                found, owner = word_buckets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                total[0] += np.bincount(found, minlength=BUCKETS)
                total[1] += np.bincount(found[target[a:b][owner]], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], ["bucket", "corpus", "target"])

    counts = texts.select(text, is_target).mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow()
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[counts["bucket"].to_numpy()] = counts["corpus"].to_numpy()
    target[counts["bucket"].to_numpy()] = counts["target"].to_numpy()
    if not target.sum():
        return np.zeros(BUCKETS, np.float32)
    ratio = target.sum() / corpus.sum()
    expected = ratio * corpus
    weights = np.log((target + prior * ratio) / (expected + prior * ratio))
    return np.where(np.abs(target - expected) > least_deviation * np.sqrt(expected + 1), weights, 0).astype(np.float32)


def log_ratio(text: Column, weights: np.ndarray) -> Column:
    """The log importance weight of each text; 0 for null and empty texts."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_bytes(texts)
            out = np.zeros(len(texts))
            for a, b in blocks(offsets, 1 << 20):
                found, owner = word_buckets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                out[a:b] = np.bincount(owner, weights[found], minlength=b - a)
            yield pa.array(out)

    return score(text)


def resample(
    documents: DataFrame, good: DataFrame, share: float, key: str = "doc_id", text: str = "text", good_rows: int = 20_000, seed: int = 1,
) -> DataFrame:
    """The chosen rows of `documents`: key, log_ratio and rank, `share` of all rows.

    `good` lists the keys of texts known to be good; at most `good_rows` of them, picked
    by hash, teach the target model. Without any, all weights are 0 and the
    draw is uniform. Noise comes from a hash of the key and `seed`, so a rerun draws the same.
    """
    taught = good.select(F.col(key).alias("_good")).distinct().orderBy(F.xxhash64("_good"), "_good").limit(good_rows)
    marked = documents.select(key, text).join(F.broadcast(taught), F.col(key) == F.col("_good"), "left").select(key, text, F.col("_good").isNotNull().alias("_target"))
    weights = fit_weights(marked, text, "_target")
    uniform = (F.xxhash64(key, F.lit(seed)).cast("double") + 2.0**63 + 1024) / (2.0**64 + 4096)
    scored = documents.select(F.col(key), log_ratio(F.col(text), weights).alias("log_ratio")).withColumn("_draw", F.col("log_ratio") - F.log(-F.log(uniform)))
    ranked = global_row_number(scored, [F.desc("_draw"), F.col(key)], "rank")
    return ranked.where(F.col("rank") <= F.lit(round(share * documents.count()))).select(key, "log_ratio", "rank")
