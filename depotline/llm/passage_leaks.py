"""Search of benchmark passages in documents, up to a share of edits.

By the q-gram lemma, a copy of an m-byte passage with at most k edits keeps at
least m + 1 - q (k + 1) of its q-grams, all within k + 1 neighbouring diagonals
(place in the text minus place in the passage). Shared q-grams are therefore
counted in bands of 2 (k + 1) diagonals, each overlapping the next by half, and
only bands that reach the count are aligned, inside their band. Texts are
compared in lower case with single spaces; bytes are UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrow_text import blocks, ranges, text_bytes

Q = 8
FILTER_BITS = 22
FAR = 1 << 40
PASSAGES_AT_ONCE = 8 << 20


def normalized(text: str | None) -> bytes:
    return " ".join(text.lower().split()).encode("utf-8", "replace") if text else b""


def _grams(data: np.ndarray) -> np.ndarray:
    """The q bytes from each place as one number."""
    return np.ndarray((max(len(data) - Q + 1, 0),), "<u8", np.ascontiguousarray(data), strides=(1,)).copy() if len(data) >= Q else np.empty(0, np.uint64)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


class PassageIndex:
    """The q-grams of a bounded set of passages."""

    def __init__(self, passages: list[bytes], edit_share: float):
        self.passages = passages
        self.lengths = np.array([len(p) for p in passages], np.int64)
        # Short passages get a smaller budget, so that the lemma still promises a q-gram.
        self.budgets = np.minimum((self.lengths * edit_share).astype(np.int64), self.lengths // Q - 1)
        self.least = self.lengths + 1 - Q * (self.budgets + 1)
        usable = [i for i, p in enumerate(passages) if len(p) >= Q]
        grams = np.concatenate([np.empty(0, np.uint64), *(_grams(np.frombuffer(passages[i], np.uint8)) for i in usable)]).astype(np.uint64)
        counts = np.array([len(passages[i]) - Q + 1 for i in usable], np.int64)
        owner, place = np.repeat(np.array(usable, np.int64), counts), ranges(np.zeros(len(usable), np.int64), counts)
        order = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.counts = np.unique(grams[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[_slots(self.grams)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, passage, edits, start, end) of every copy within budget; texts must not touch."""
        if not len(self.grams) or len(data) < Q:
            return []
        grams = _grams(data)
        at = np.flatnonzero(self.filter[_slots(grams)])
        found = np.searchsorted(self.grams, grams[at])
        same = self.grams[np.minimum(found, len(self.grams) - 1)] == grams[at]
        at, found = at[same], found[same]
        hits = ranges(self.first[found], self.counts[found])
        at, owner = np.repeat(at, self.counts[found]), self.owner[hits]
        diagonal = at - self.place[hits] + self.lengths.max()
        candidates = set()
        for half in (0, 1):
            step = self.budgets[owner] + 1
            band = (diagonal + half * step) // (2 * step)
            keys = owner << 40 | band
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            counts = np.diff(starts, append=len(keys))
            enough = counts >= self.least[owner[order[starts]]]
            for start, n in zip(starts[enough], counts[enough]):
                shared = np.bincount(self.place[hits[order[start : start + n]]])
                passage = int(owner[order[start]])
                if np.count_nonzero(shared) < self.least[passage]:  # one q-gram of the passage, met often
                    continue
                low = int(band[order[start]] * 2 * step[order[start]] - half * step[order[start]] - self.lengths.max())
                # A band crosses all texts that its hits lie in; a copy brings enough hits of its own.
                texts, own = np.unique(np.searchsorted(offsets, at[order[start : start + n]], "right") - 1, return_counts=True)
                for text in texts[own >= self.least[passage]]:
                    candidates.add((int(text), passage, low))
        return self._align(data, offsets, sorted(candidates))

    def _align(self, data: np.ndarray, offsets: np.ndarray, candidates: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
        """Align each candidate's passage inside its band, side by side, row by row."""
        out = []
        candidates.sort(key=lambda c: self.lengths[c[1]])
        for part in (candidates[i : i + 512] for i in range(0, len(candidates), 512)):
            text, passage, low = np.array(part, np.int64).T
            m, width = self.lengths[passage], 2 * (self.budgets[passage] + 1)
            letters = np.zeros((len(part), int(m.max())), np.uint8)
            for row, p in enumerate(passage):
                letters[row, : m[row]] = np.frombuffer(self.passages[p], np.uint8)
            columns = np.arange(int(width.max()))
            edit = 1 << 20  # the low bits carry the column where the copy starts
            cost = np.where(columns < width[:, None], columns, FAR)
            left, right = offsets[text][:, None], offsets[text + 1][:, None] - 1
            final = np.empty_like(cost)
            for i in range(letters.shape[1]):
                place = low[:, None] + columns + i
                inside = (place >= left) & (place < right)
                letter = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
                step = cost + np.where(letter == letters[:, i : i + 1], 0, edit)
                step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + edit)
                cost = np.minimum.accumulate(step - columns * edit, 1) + columns * edit
                cost[columns >= width[:, None]] = FAR
                final[m == i + 1] = cost[m == i + 1]
            best = final.argmin(1)
            value = final[np.arange(len(part)), best]
            for row in np.flatnonzero(value // edit <= self.budgets[passage]):
                start, end = low[row] + value[row] % edit, low[row] + best[row] + m[row]
                out.append((int(text[row]), int(passage[row]), int(value[row] // edit), int(start - left[row, 0]), int(end - left[row, 0])))
        return self._distinct(out)

    @staticmethod
    def _distinct(copies: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
        """Of overlapping copies of one passage, the one with the fewest edits."""
        kept: dict[tuple[int, int], list] = {}
        for copy in sorted(set(copies), key=lambda c: (c[2], c)):
            others = kept.setdefault(copy[:2], [])
            if all(copy[4] <= o[3] or copy[3] >= o[4] for o in others):
                others.append(copy)
        return sorted(c for others in kept.values() for c in others)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", edit_share: float = 0.1,
) -> DataFrame:
    """`documents` with `leaks`: an array of (item_id, edits, start, end) per document, mostly empty.

    A leak is a place where a whole passage occurs with edits for at most
    `edit_share` of its bytes; start and end count bytes of the normalized text.
    Passages under 8 bytes and null passages are not searched. Null texts have no
    leaks. Passages travel to the tasks; beyond `PASSAGES_AT_ONCE` bytes they go in
    parts, with one scan of the documents for each.
    """
    passages = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PASSAGES_AT_ONCE + 1
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "leaks"]
    found = []
    for part in range(parts):
        rows = passages.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()
        found.append(_search(rows, edit_share)(F.col(text)))
    return documents.select(*columns, F.concat(*found).alias("leaks"))


def _search(rows: list, edit_share: float):
    names, passages = [r["item"] for r in rows], [normalized(r["text"]) for r in rows]

    @F.arrow_udf("array<struct<item_id: string, edits: int, start: int, end: int>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex(passages, edit_share)
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("edits", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            leaks: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, last in blocks(text_bytes(texts)[1], 1 << 21):
                plain = [normalized(t.as_py()) + b"\n" for t in texts[first:last]]
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in plain])])
                for text, passage, edits, start, end in index.search(np.frombuffer(b"".join(plain), np.uint8), offsets):
                    leaks[first + text].append({"item_id": names[passage], "edits": edits, "start": start, "end": end})
            yield pa.array(leaks, kind)

    return search
