"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut where no piece of the vocabulary can cross: before a run of
spaces, and around line ends. Each distinct chunk is encoded once per task by
an agenda of adjacent symbol pairs: the pair whose union has the best score is
merged first, the leftmost on a tie, until no pair forms a piece. Short chunks
of a batch run through their agendas side by side in numpy; long ones use a
heap. Characters outside the vocabulary become byte pieces. The chunks that a
batch adds are also encoded by the sentencepiece library in one call; should
the two ever differ, an error is raised.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from depotline.llm.arrow_text import blocks, ranges, string_array, text_bytes

SPACE = "▁"
CHUNK = re.compile(r"\n| *[^ \n]+| +")
#: Symbols that are single characters and no pieces: this number and the code point.
CHARACTER = 1 << 20
NO_MERGE = np.iinfo(np.int32).max


class PieceCodec:
    """Vocabulary tables and a cache of encoded chunks for one Python worker."""

    def __init__(self, model: bytes, cached_chunks: int = 250_000):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cached_chunks = cached_chunks
        pieces = {sp.id_to_piece(i): i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("the vocabulary has pieces with inner spaces or line ends, which this codec does not cut")
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = sp.is_byte(self.byte_ids[0])
        self.end = sp.eos_id()

        def symbol(part: str) -> int | None:
            return pieces.get(part, CHARACTER + ord(part) if len(part) == 1 else None)

        scores = sorted({sp.get_score(i) for i in pieces.values()}, reverse=True)
        rank = {score: n for n, score in enumerate(scores)}
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    self.pairs[left, right] = rank[sp.get_score(i)], i
        self._index_pairs()
        self.characters = np.arange(CHARACTER, CHARACTER + 0x110000, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

        texts = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(sp))]
        for b, i in enumerate(self.byte_ids if self.has_bytes else ()):
            texts[i] = bytes([b])
        self.text_lengths = np.array([len(x) for x in texts], np.int64)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.text_data = np.frombuffer(b"".join(texts), np.uint8)
        self._clear()

    def _index_pairs(self, slot_bits: int = 18) -> None:
        """Hash slots of the pairs: those that share one are found in later layers of slots."""
        keys = np.array([left << 22 | right for left, right in self.pairs], np.int64)
        values = np.array(list(self.pairs.values()), np.int64).reshape(-1, 2)
        self.slot_shift = np.uint64(64 - slot_bits)
        self.layers = []
        while len(keys):
            slots, first = np.unique(self._slot(keys), return_index=True)
            layer = np.full((1 << slot_bits, 2), -1, np.int64)
            layer[slots, 0] = keys[first]
            layer[slots, 1] = values[first, 0] << 32 | values[first, 1]
            self.layers.append(layer)
            keys, values = np.delete(keys, first), np.delete(values, first, 0)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.slot_shift).view(np.int64)

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.lengths = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and union of symbol pairs; NO_MERGE where the union is no piece."""
        keys = left << 22 | right
        slots = self._slot(keys)
        value = np.full(len(keys), NO_MERGE << 32, np.int64)
        for layer in self.layers:
            entry = layer[slots]
            value = np.where(entry[:, 0] == keys, entry[:, 1], value)
        return value >> 32, value & 0xFFFFFFFF

    def _merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Run the agendas of many short chunks, one per row, in place; `lengths` shrink."""
        n, width = symbols.shape
        ranks = np.full((n, width), NO_MERGE, np.int64)
        unions = np.zeros((n, width), np.int64)
        rows, at = np.nonzero(np.arange(1, width) < lengths[:, None])
        ranks[rows, at], unions[rows, at] = self._lookup(symbols[rows, at], symbols[rows, at + 1])
        columns = np.arange(width)
        active = np.arange(n)
        while len(active):
            best = ranks[active].argmin(1)
            going = ranks[active, best] != NO_MERGE
            active, best = active[going], best[going]
            if not len(active):
                return
            symbols[active, best] = unions[active, best]
            take = np.minimum(columns + (columns > best[:, None]), width - 1)
            symbols[active] = np.take_along_axis(symbols[active], take, 1)
            ranks[active] = np.take_along_axis(ranks[active], take, 1)
            unions[active] = np.take_along_axis(unions[active], take, 1)
            lengths[active] -= 1
            for side in (best - 1, best):
                ok = (side >= 0) & (side + 1 < lengths[active])
                r, c = active[ok], side[ok]
                ranks[r, c], unions[r, c] = self._lookup(symbols[r, c], symbols[r, c + 1])
                ranks[active[~ok & (side >= 0)], side[~ok & (side >= 0)]] = NO_MERGE

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Run the agenda of one chunk of any length with a heap."""
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[int, int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (found := self.pairs.get((symbols[left], symbols[right]))):
                heapq.heappush(agenda, (found[0], left, right, symbols[left], symbols[right], found[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, a, b, union = heapq.heappop(agenda)
            if symbols[left] != a or symbols[right] != b or after[left] != right:
                continue
            symbols[left], symbols[right] = union, -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s >= 0]

    def _as_ids(self, symbol: int) -> list[int]:
        if symbol < CHARACTER:
            return [symbol]
        if not self.has_bytes:
            return [self.library.unk_id()]
        return [self.byte_ids[b] for b in chr(symbol - CHARACTER).encode("utf-8", "replace")]

    def encode_chunks(self, chunks: list[str], short: int = 24) -> list[list[int]]:
        """The piece ids of each chunk."""
        out: list[list[int]] = [[]] * len(chunks)
        sizes = np.array([len(c) for c in chunks])
        by_size = np.argsort(sizes, kind="stable")[: int((sizes <= short).sum())]
        for some in np.array_split(by_size, len(by_size) // 2000 + 1) if len(by_size) else ():
            high = int(sizes[some[-1]])
            text = "".join([chunks[i] for i in some]).replace(" ", SPACE)
            codes = self.characters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
            lengths = sizes[some]
            symbols = np.zeros((len(some), high), np.int64)
            symbols[np.repeat(np.arange(len(some)), lengths), ranges(np.zeros(len(some), np.int64), lengths)] = codes
            self._merge_together(symbols, lengths)
            for i, row, n in zip(some.tolist(), symbols.tolist(), lengths.tolist()):
                out[i] = row[:n]
        for i in np.flatnonzero(sizes > short).tolist():
            out[i] = self._merge_alone([int(self.characters[ord(c)]) for c in chunks[i].replace(" ", SPACE)])
        return [ids if max(ids, default=0) < CHARACTER else [x for s in ids for x in self._as_ids(s)] for ids in out]

    def _check(self, chunks: list[str], ids: list[list[int]]) -> None:
        """Raise an error if the library's ids differ: a line end before a chunk keeps its first symbol apart."""
        lead = len(self.library.encode("\n"))
        theirs = [x[lead:] for x in self.library.encode(["\n" + c for c in chunks], num_threads=1)]
        if theirs != ids:
            differing = [c for c, a, b in zip(chunks, theirs, ids) if a != b]
            raise ValueError(f"{len(differing)} chunks differ from the sentencepiece library, the first at {differing[0][:40]!r}")

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, each closed by the end id, and the texts' offsets."""
        if len(self.number) > self.cached_chunks:
            self._clear()
        cut = [CHUNK.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        chunks = list(chain.from_iterable(cut))
        new = list(set(chunks).difference(self.number))
        if new:
            ids = self.encode_chunks(new)
            self._check(new, ids)
            lengths = np.array([len(x) for x in ids], np.int64)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, np.fromiter((x for i in ids for x in i), np.int32, int(lengths.sum()))])
        counts = np.array([len(c) for c in cut], np.int64)
        used = np.fromiter(map(self.number.__getitem__, chunks), np.int64, len(chunks))
        sizes = np.concatenate([[0], np.cumsum(self.lengths[used])])
        ends = np.concatenate([[0], np.cumsum(counts)])
        plain = self.ids[ranges(self.starts[used], self.lengths[used])]
        offsets = sizes[ends] + np.arange(len(texts) + 1)
        out = np.full(int(offsets[-1]), self.end, np.int32)
        keep = np.ones(len(out), bool)
        keep[offsets[1:] - 1] = False
        out[keep] = plain
        return out, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids: pieces joined, markers as spaces, the leading one dropped."""
        lengths = self.text_lengths[ids]
        data = self.text_data[ranges(self.text_starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        filled = np.flatnonzero(ends[1:] > ends[:-1])
        spaces = filled[data[ends[filled]] == 32]
        keep = np.ones(len(data), bool)
        keep[ends[spaces]] = False
        dropped = np.zeros(len(offsets), np.int64)
        dropped[spaces + 1] = 1
        out = string_array(data[keep], ends - np.cumsum(dropped))
        try:
            out.validate(full=True)
        except pa.ArrowInvalid:  # byte pieces that form no character
            raw = out.view(pa.binary()).to_pylist()
            out = pa.array([x.decode("utf-8", "replace") for x in raw], pa.string())
        return out


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def load_model(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a model file (well under a few MB) to the executors; default: the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, model: Broadcast) -> Column:
    """Piece ids of a text column as array<int>, closed by the end id; null counts as empty."""

    @F.arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model.value)
        for batch in batches:
            parts = [codec.encode(batch[a:b].to_pylist()) for a, b in blocks(text_bytes(batch)[1], 1 << 20)]
            lengths = np.concatenate([[0], *(np.diff(offsets) for _, offsets in parts)])
            ids = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in parts)])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(ids))

    return piece_ids(text)


def decode(ids: Column, model: Broadcast) -> Column:
    """The text of an array<int> column of piece ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model.value)
        for batch in batches:
            ids = np.asarray(batch.flatten())
            offsets = np.concatenate([[0], np.cumsum(np.asarray(batch.value_lengths().fill_null(0), np.int64))])
            parts = [codec.decode(ids[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in blocks(offsets, 1 << 20)]
            yield pa.concat_arrays([pa.array([], pa.string()), *parts])

    return piece_text(ids)
