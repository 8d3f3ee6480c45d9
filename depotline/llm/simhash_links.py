"""Near-duplicate groups from SimHash fingerprints, found through a covering code.

A fingerprint holds the majority of each bit over the hashes of a text's word
shingles. Texts link when their fingerprints differ in few bits. The anchors are
the words of a Hamming code on 63 bits with a free 64th bit: every 64-bit value
has an anchor within 1 bit. Two fingerprints within 2 bits have a value between
them that is within 1 bit of both, and its anchor is then within 2 bits of both.
So each fingerprint goes to all anchors within 2 bits, 33 at most, and is compared
only with others of the same anchor. An anchor can never meet more than the 2,081
values within 2 bits of it, so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.components import connected_components
from depotline.sources.state import cut_lineage

SHINGLE_SEED = 42
MAX_DISTANCE = 2


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of one text; 0 if it has no words.

    Words are separated by ASCII white space and A-Z count as a-z. A text shorter
    than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[shingle_words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.arrow_udf("long")
    def digest(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return digest(text)


def _flips() -> list[np.ndarray]:
    """For each syndrome, the bit patterns that lead from a value to its anchors within 2 bits."""
    bit = np.concatenate([[0], 1 << np.arange(63, dtype=np.uint64)]).astype(np.uint64)
    top = np.uint64(1 << 63)
    out = []
    for syndrome in range(64):
        places = np.arange(64)
        other = places ^ syndrome
        pairs = bit[places[places < other]] ^ bit[other[places < other]]
        out.append(np.concatenate([pairs if syndrome else np.zeros(1, np.uint64), [bit[syndrome] ^ top]]))
    return out


FLIPS = _flips()
#: Bits of the value whose parity gives each bit of the syndrome.
PARITY = [np.uint64(sum(1 << (p - 1) for p in range(1, 64) if p >> k & 1)) for k in range(6)]


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in `values`, anchor) for every anchor within 2 bits of each unsigned value."""
    syndromes = sum((np.bitwise_count(values & mask).astype(np.int64) & 1) << k for k, mask in enumerate(PARITY))
    at, found = [], []
    for syndrome in np.unique(syndromes):
        own = np.flatnonzero(syndromes == syndrome)
        at.append(np.repeat(own, len(FLIPS[syndrome])))
        found.append((values[own][:, None] ^ FLIPS[syndrome]).ravel())
    return np.concatenate([np.empty(0, np.int64), *at]).astype(np.int64), np.concatenate([np.empty(0, np.uint64), *found]).astype(np.uint64)


def _links_within(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all values connected by steps of `max_distance` bits: one fewer than they are."""
    rest = np.sort(values)
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            value = waiting.pop()
            near = np.bitwise_count(rest ^ value) <= max_distance
            for other in rest[near]:
                yield value, other
                waiting.append(other)
            rest = rest[~near]


def fingerprint_links(fingerprints: DataFrame, column: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (`a`, `b`) that connect exactly the distinct fingerprints reachable by near steps."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"anchors are within reach for distances up to {MAX_DISTANCE}")

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            at, found = anchors(values)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(values[at].view(np.int64))], ["anchor", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            values = np.asarray(groups.flatten()).view(np.uint64)
            sizes = np.asarray(groups.value_lengths(), np.int64)
            ends = np.cumsum(sizes)
            two = ends[sizes == 2]
            near = two[np.bitwise_count(values[two - 2] ^ values[two - 1]) <= max_distance]
            more = [link for end, size in zip(ends[sizes > 2], sizes[sizes > 2]) for link in _links_within(values[end - size : end], max_distance)]
            a = np.concatenate([values[near - 2], np.array([x for x, _ in more], np.uint64)])
            b = np.concatenate([values[near - 1], np.array([x for _, x in more], np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    distinct = fingerprints.select(F.col(column).cast("long").alias("value")).where("value is not null").distinct()
    near_anchor = distinct.mapInArrow(replicate, "anchor long, value long")
    groups = near_anchor.groupBy("anchor").agg(F.collect_list("value").alias("values")).where("size(values) > 1")
    return groups.select("values").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: `key`, `fingerprint` (long) and `component_id`.

    `component_id` is the smallest key reachable over links, the document's own
    included. Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows each keep their row.
    """
    own = cut_lineage(documents.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    values = own.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    nodes = connected_components(fingerprint_links(values, "fingerprint", max_distance), "a", "b")
    linked = values.join(nodes, values["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    classes = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    members = linked.join(classes, "component").select("fingerprint", "component_id")
    return own.join(members, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
