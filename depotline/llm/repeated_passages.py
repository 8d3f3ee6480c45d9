"""Removal of passages that occur more than once in a corpus, byte by byte.

A byte goes if it lies in a string of `length` bytes that also starts anywhere
else. The work is cut so that no task needs more than a bounded part of the corpus:

1. Every string of `length` bytes has an anchor, its gram with the lowest hash, and
   equal strings have equal anchors at the same place. The strings that share one
   anchor form its context, about 280 bytes.
2. Contexts are counted by hash. A context that occurs twice is repeated as a whole.
   One whose anchor gram occurs nowhere else has no repeated string.
3. The few contexts in between are gathered by gram, one copy of each. A suffix
   array over their 8-byte words, counted from the anchor, decides them: strings
   repeat if their words are neighbours in its order and the bytes beside them agree.
   Grams with very many different contexts have the hashes of their strings counted
   by Spark instead, which needs no group in one place.

Hashes of contexts have 64 bits; two different strings are taken for equal with a chance of
about pairs / 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrow_text import blocks, ranges, text_bytes
from depotline.llm.lyndon_suffixes import suffix_order
from depotline.sources.state import cut_lineage

GRAM = 40
WORD = 8
PLACE_BITS = 28
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
RUNS = "array<struct<low: int, high: int>>"


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i up to 2^bits."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        power = np.full(1 << bits, base, np.uint64)
        power[0] = 1
        out.append(np.multiply.accumulate(power))
    return out[0], out[1]


class RollingHash:
    """64-bit hashes of any stretches of a byte sequence, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(max(int(len(data) + 1).bit_length(), 22))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * power[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mixed ^ (mixed >> np.uint64(29))

    def grams(self, size: int) -> np.ndarray:
        mixed = (self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size]
        return mixed ^ (mixed >> np.uint64(29))


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def find_contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Per anchor: text, first string's start in it, number of further strings, place of the anchor after
    the first start, gram hash and context hash."""
    lengths = np.diff(offsets)
    long_texts = np.flatnonzero(lengths >= length)
    if not len(long_texts):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    rolling, width = RollingHash(data), length - GRAM + 1
    grams = rolling.grams(GRAM)
    keys = _mix(grams) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)  # lowest key of every `width` neighbours, from both ends of fixed rows
    forward = np.minimum.accumulate(rows, 1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(backward[: len(keys) - width + 1], forward[width - 1 : len(keys)])
    starts = ranges(offsets[long_texts], lengths[long_texts] - length + 1)
    anchor = (lowest[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    change = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, last = starts[change], starts[np.concatenate([change[1:] - 1, [len(starts) - 1]])]
    place, more = anchor[change] - first, last - first
    whole = _mix(rolling(first, last + length) + _mix((place << 20 | more).astype(np.uint64)))
    text = np.searchsorted(offsets, first, "right") - 1
    return text, first - offsets[text], more, place, grams[anchor[change]].view(np.int64), whole.view(np.int64)


def repeated_strings(contexts: list[bytes], places: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """Per context, the runs (first, last) of starts whose strings also start elsewhere among `contexts`."""
    sizes = np.array([len(c) for c in contexts], np.int64)
    lead = places % WORD
    words = (sizes - lead) // WORD
    data = np.frombuffer(b"".join(contexts), np.uint8)
    begins = np.cumsum(sizes) - sizes
    spots = np.repeat(begins + lead, words) + WORD * ranges(np.zeros(len(words), np.int64), words)
    letters = np.ndarray((len(data) - WORD + 1,), ">u8", data, strides=(1,))[spots].astype(np.uint64)
    ranks = np.unique(letters, return_inverse=True)[1] + len(contexts)
    ends = np.cumsum(words)
    symbols = np.insert(ranks, ends, np.arange(len(contexts)))  # each context ends in a symbol of its own
    order = suffix_order(symbols)
    # Neighbours in the order that share all full words of a string form a cluster.
    full = (length - WORD + 1) // WORD
    alike = np.arange(len(order) - 1)
    for i in range(full):  # ends match nothing, so no comparison runs past the last one
        alike = alike[symbols[order[alike] + i] == symbols[order[alike + 1] + i]]
    begun = np.ones(len(order), np.int64)
    begun[alike + 1] = 0
    cluster = np.empty(len(order), np.int64)
    cluster[order] = np.cumsum(begun)
    # Strings of one cluster repeat each other if the few bytes before and after these words are equal, too.
    counts = sizes - length + 1
    owner, start = np.repeat(np.arange(len(contexts)), counts), ranges(np.zeros(len(counts), np.int64), counts)
    word = -((lead[owner] - start) // WORD)  # the first word that begins in the string
    of = cluster[(ends - words + np.arange(len(contexts)))[owner] + word]
    shared = np.bincount(cluster)[of] > 1
    owner, start, of = owner[shared], start[shared], of[shared]
    before = lead[owner] + WORD * word[shared] - start
    beside = np.arange(length - full * WORD)
    places_beside = (begins[owner] + start)[:, None] + beside + np.where(beside < before[:, None], 0, full * WORD)
    packed = np.zeros((len(owner), 2 * WORD), np.uint8)
    packed[:, : len(beside)] = data[places_beside]
    keys = np.column_stack([(of * WORD + before).astype(np.uint64), packed.view(np.uint64)])
    by_key = np.lexsort(keys.T)
    twin = np.flatnonzero((keys[by_key[1:]] == keys[by_key[:-1]]).all(1))
    again = np.zeros(len(owner), bool)
    again[by_key[twin]] = again[by_key[twin + 1]] = True
    out: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for i, s in zip(owner[again].tolist(), start[again].tolist()):
        runs = out[i]
        if runs and runs[-1][1] == s - 1:
            runs[-1] = runs[-1][0], s
        else:
            runs.append((s, s))
    return out


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 200, most_contexts: int = 2_000) -> DataFrame:
    """All rows and columns of `documents`, with `kept` (binary), `n_bytes`, `n_removed` and `n_spans`.

    Texts are UTF-8 bytes, null is empty, and strings are judged on the input.
    Equal rows repeat each other. `n_spans` counts unbroken removed runs.
    Grams with over `most_contexts` different contexts are resolved by counting
    string hashes in Spark.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    rest = [c for c in documents.columns if c not in added]
    # Equal rows have equal keys, and then also equal repeats.
    texts = documents.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text", F.length("text")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            keys = np.asarray(batch.column("key"))
            for a, b in blocks(offsets, 1 << 21):
                owner, start, more, place, gram, whole = find_contexts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
                columns = [pa.array(keys[a:b][owner]), pa.array(start.astype(np.int32)), pa.array(more.astype(np.int16)), pa.array(place.astype(np.int16)), pa.array(gram), pa.array(whole)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "more", "place", "gram", "context"])

    places = cut_lineage(texts.select("key", "text").mapInArrow(scan, "key long, start int, more short, place short, gram long, context long"))
    counted = places.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "start", "more", "place")).alias("at"))
    grams = counted.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    counted = counted.join(grams, "gram", "left").where("times > 1 or contexts > 1")
    counted = cut_lineage(counted.select("gram", "context", "times", "contexts", "at.*"))
    whole = counted.where("times > 1").select("gram", "context", F.array(F.struct(F.lit(0).alias("low"), F.col("more").cast("int").alias("high"))).alias("runs"))
    open_contexts = _context_texts(counted.where("contexts > 1"), texts, length)
    few = _resolve_by_suffixes(open_contexts.where(F.col("contexts") <= most_contexts), length)
    many = _resolve_by_counting(open_contexts.where(F.col("contexts") > most_contexts), length)
    decided = whole.unionByName(few).unionByName(many)
    spans = places.join(decided, ["gram", "context"]).select("key", F.explode("runs").alias("run"), "start")
    spans = spans.select("key", F.struct((F.col("start") + F.col("run.low")).alias("low"), (F.col("start") + F.col("run.high") + length).alias("high")).alias("span"))
    per_text = spans.groupBy("key").agg(F.collect_set("span").alias("spans"))
    joined = texts.join(per_text, "key", "left").withColumn("result", _cut(F.col("text"), F.col("spans")))
    return joined.select(*(F.col("row")[c].alias(c) for c in rest), *(F.col("result")[c].alias(c) for c in added))


def _context_texts(contexts: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Contexts with their bytes, cut from one text that holds each."""
    wanted = contexts.groupBy("key").agg(F.collect_list(F.struct("gram", "context", "times", "contexts", "place", "start", "more")).alias("wanted"))
    found = texts.select("key", F.col("text").cast("binary").alias("bytes")).dropDuplicates(["key"]).join(wanted, "key")
    each = found.select("bytes", F.explode("wanted").alias("w")).select("w.*", F.substring("bytes", F.col("w.start") + 1, F.col("w.more") + length).alias("bytes"))
    return cut_lineage(each.select("gram", "context", "times", "contexts", "place", "bytes"))


def _resolve_by_suffixes(contexts: DataFrame, length: int) -> DataFrame:
    groups = contexts.groupBy("gram").agg(F.collect_list(F.struct("context", "times", "place", "bytes")).alias("members"))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            gram = np.repeat(np.asarray(batch.column("gram")), np.asarray(members.value_lengths()))
            fields = members.flatten()
            context, times = np.asarray(fields.field("context")), np.asarray(fields.field("times"))
            bytes_, places = fields.field("bytes").to_pylist(), np.asarray(fields.field("place"), np.int64)
            edges = np.concatenate([[0], np.cumsum(np.asarray(members.value_lengths(), np.int64))])
            for a, b in blocks(edges, 2_000):  # whole groups, about so many contexts at once
                some = slice(int(edges[a]), int(edges[b]))
                runs = repeated_strings(bytes_[some], places[some], length)
                use = [i for i, r in enumerate(runs) if r and times[some][i] == 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[some][use]), pa.array(context[some][use]), pa.array([[{"low": x, "high": y} for x, y in runs[i]] for i in use], pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())])))],
                    ["gram", "context", "runs"],
                )

    return groups.mapInArrow(resolve, f"gram long, context long, runs {RUNS}")


def _resolve_by_counting(contexts: DataFrame, length: int) -> DataFrame:
    @F.arrow_udf("array<long>")
    def string_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for piece in batch.to_pylist():
                starts = np.arange(len(piece) - length + 1)
                out.append(RollingHash(np.frombuffer(piece, np.uint8))(starts, starts + length).view(np.int64))
            yield pa.array(out, pa.list_(pa.int64()))

    strings = cut_lineage(contexts.select("gram", "context", "times", F.posexplode(string_hashes(F.col("bytes"))).alias("low", "string")))
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    found = strings.where("times = 1").join(again, "string").select("gram", "context", F.struct("low", F.col("low").alias("high")).alias("run"))
    return found.groupBy("gram", "context").agg(F.collect_list("run").alias("runs"))


def _cut(text: Column, spans: Column) -> Column:
    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            out = []
            for piece, own in zip(texts.to_pylist(), found.to_pylist()):
                data, kept, end, removed, runs = piece.encode("utf-8", "surrogatepass"), [], 0, 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in own or ()):
                    if low > end or not runs:
                        kept.append(data[end:low])
                        runs, removed, end = runs + 1, removed + high - low, high
                    elif high > end:
                        removed, end = removed + high - end, high
                out.append((b"".join([*kept, data[end:]]), len(data), removed, runs))
            columns = zip(*out) if out else [()] * 4
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["kept", "n_bytes", "n_removed", "n_spans"])

    return cut(text, spans)
