"""Removal of boilerplate lines by how often they recur within their own site.

Per host, the pages that contain a line are divided by all pages of the host.
Lines above a ratio are menus, footers and notices and are dropped from every
page. Near copies count as one page, so many copies of a page do not make its
lines boilerplate. They are found by sketches: the hashes of a page's short
passages are dealt to bins, and the smallest of each bin is kept. The share of
bins in which two sketches agree estimates the share of passages in common.
Pages may also have much in common because a long menu surrounds a few words of
their own. So the lines that two pages do not share must be alike as well: a copy
holds an edited form of the other's line, another page holds something else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.components import connected_components
from depotline.llm.arrow_text import blocks, text_bytes
from depotline.sources.state import cut_lineage

BINS = 32
#: Bins are looked up in bands: near copies agree in all bins of one band at least.
BANDS = 8
BAND_BYTES = 2 * BINS // BANDS
#: Up to so many 8-byte page keys go to every task, so that only the texts of near copies are moved. Beyond, all texts are shuffled.
MOST_BROADCAST_PAGES = 1_000_000
#: Masks that keep the first 0 to 8 bytes of a word.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def sketches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of `BINS` 2-byte values per text; 0 marks an empty bin.

    A passage is the 16 bytes from the start of a word, or from any character of
    three bytes or more, as many scripts put no spaces between words.
    """
    space = data <= 32
    begins = ~space
    begins[1:] &= space[:-1]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[filled] = ~space[filled]
    starts = np.flatnonzero(begins | (data >= 0xE0))
    texts = np.searchsorted(offsets, starts, "right") - 1
    left = offsets[texts + 1] - starts
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    words = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    low = words[starts] & FIRST_BYTES[np.minimum(left, 8)]
    high = words[starts + 8 * (left > 8)] & FIRST_BYTES[np.clip(left - 8, 0, 8)]
    hashes = low * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> np.uint64(32) ^ high) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
    hashes ^= hashes >> np.uint64(32)
    smallest = np.full((len(offsets) - 1) * BINS, np.iinfo(np.uint64).max)
    np.minimum.at(smallest, texts * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    values = np.maximum(smallest >> np.uint64(5) & np.uint64(0xFFFF), np.uint64(1))
    return np.where(smallest == np.iinfo(np.uint64).max, 0, values).astype("<u2").reshape(-1, BINS)


def _sketch(text: Column) -> Column:
    @F.arrow_udf("binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_bytes(texts)
            rows = [sketches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in blocks(offsets, 1 << 20)]
            yield pa.array([row.tobytes() for part in rows for row in part], pa.binary())

    return sketch(text)


def _alike(one: Column, other: Column, min_share: float) -> Column:
    """Whether two sketches agree in `min_share` of the bins that either fills."""

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(side.to_pylist()), "<u2").reshape(-1, BINS) for side in (a, b))
        return pa.array(((x == y) & (x > 0)).sum(1) >= min_share * ((x | y) > 0).sum(1))

    return alike(one, other)


def _own_words(text: Column, other: Column) -> Column:
    """The different words in the lines of `text` that `other` lacks; scripts without spaces give single characters."""
    own = F.array_except(F.transform(_lines(text), F.trim), F.transform(_lines(other), F.trim))
    words = F.split(F.array_join(own, " "), r"\s+|(?<=[\u2E80-\uFFFF])", -1)
    return F.array_distinct(F.filter(words, lambda word: word != ""))


def _copies(pages: DataFrame, texts: DataFrame, min_share: float, min_own_share: float) -> DataFrame:
    """`node` and `component` of the pages (`page`, `sketch`) that have near copies; `texts` holds their `text`."""
    different = pages.select("page", "sketch").distinct()
    parts = [F.substring("sketch", BAND_BYTES * i + 1, BAND_BYTES) for i in range(BANDS)]
    keys = F.array(*[F.when(part != F.lit(bytes(BAND_BYTES)), F.xxhash64(F.lit(i), part)) for i, part in enumerate(parts)])
    bands = cut_lineage(different.select("page", F.explode(F.array_compact(keys)).alias("band")))
    # Comparing with one page per band keeps the pairs as few as the pages.
    first = bands.groupBy("band").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "first")
    pairs = bands.join(first, "band").where("page != first").select("page", "first").distinct()
    other = different.select(F.col("page").alias("first"), F.col("sketch").alias("first_sketch"))
    near = pairs.join(different, "page").join(other, "first").where(_alike(F.col("sketch"), F.col("first_sketch"), min_share))
    near = cut_lineage(near.select("page", "first"))
    needed = cut_lineage(near.select("page").union(near.select("first")).distinct())
    if needed.count() <= MOST_BROADCAST_PAGES:
        needed = F.broadcast(needed)
    texts = cut_lineage(texts.join(needed, "page", "left_semi").dropDuplicates(["page"]))
    both = near.join(texts, "page").join(texts.select(F.col("page").alias("first"), F.col("text").alias("first_text")), "first")
    both = both.select("page", "first", _own_words(F.col("text"), F.col("first_text")).alias("a"), _own_words(F.col("first_text"), F.col("text")).alias("b"))
    links = both.where(F.size(F.array_intersect("a", "b")) >= min_own_share * F.size(F.array_union("a", "b")))
    return connected_components(links, "page", "first")


def boilerplate(documents: DataFrame, text: str = "text", host: str = "source", max_ratio: float = 0.05, min_pages: int = 2, min_share: float = 0.7, min_own_share: float = 0.5) -> DataFrame:
    """One row per host (`host`) that has boilerplate, with its line keys (`keys`).

    A line is boilerplate on more than `max_ratio` of the host's pages and on
    `min_pages` at least: on a single page nothing recurs. A host's list is short:
    a page with n lines can hold no more than n / max_ratio such lines on average.
    Rows without a host form one host.
    Pages that share `min_share` of their passages, and `min_own_share` of the words in lines
    that only one of them has, are near copies and count once.
    """
    pages = documents.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).alias("text")).where("text is not null")
    lines = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _line_key))
    page = F.xxhash64("text").alias("page")
    pages = cut_lineage(pages.select("host", lines.alias("lines"), _sketch(F.col("text")).alias("sketch"), page))
    texts = documents.select(F.col(text).alias("text")).where("text is not null").select(page, "text")
    copies = cut_lineage(_copies(pages, texts, min_share, min_own_share))
    grouped = pages.join(copies, pages["page"] == copies["node"], "left").select("host", F.coalesce("component", "page").alias("page"), "lines")
    # A null line key counts the page itself, so one aggregate serves both counts.
    counts = (
        grouped.select("host", "page", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "lines")).alias("line")).distinct()
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages"))
        .where((F.col("pages") >= min_pages) | F.col("line").isNull())
    )
    totals = counts.where("line is null").select("host", F.col("pages").alias("all_pages"))
    common = counts.where("line is not null").join(totals, "host").where(F.col("pages") > max_ratio * F.col("all_pages"))
    return common.groupBy("host").agg(F.collect_list("line").alias("keys"))


def drop_boilerplate(
    documents: DataFrame, text: str = "text", host: str = "source",
    max_ratio: float = 0.05, min_pages: int = 2, removed: str | None = "lines_removed",
) -> DataFrame:
    """All rows and columns of `documents`, with boilerplate lines cut from `text`, and their number in `removed`.

    Null and empty texts stay as they are, with 0 lines removed. A page of nothing but
    boilerplate becomes empty. A column already named as `removed` is replaced; with None, no number is added.
    """
    # Written first: Spark then knows its size and moves the texts only if it is large.
    found = cut_lineage(boilerplate(documents, text, host, max_ratio, min_pages))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    row = F.col("row")
    joined = rows.join(found, F.coalesce(row[host].cast("string"), F.lit("")) == F.col("host"), "left")
    lines = _lines(row[text])
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("keys", _line_key(x)))
    cut = F.col("keys").isNotNull() & row[text].isNotNull()
    joined = joined.withColumn("kept", F.when(cut, kept))
    columns = [F.when(cut, F.array_join("kept", "\n")).otherwise(row[c]).alias(c) if c == text else row[c].alias(c) for c in documents.columns if c != removed]
    return joined.select(*columns, *([F.when(cut, F.size(lines) - F.size("kept")).otherwise(0).alias(removed)] if removed else []))
