"""Periodic runs of words, such as "buy now buy now buy now buy now", found on a grammar of the text.

The word numbers of each text are compressed by Re-Pair: the pairs of neighbours
that recur most often become new symbols until no pair recurs. What is left is
joined pairwise into a tree. A run lies inside the smallest symbol that covers
it and crosses the boundary between that symbol's two halves. So the runs over
each symbol's boundary are searched once, at the symbol's first place, and then
copied to every other place that the symbol was put in. Pieces of longer runs drop out at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from depotline.llm.arrow_text import blocks, ranges, string_array, text_bytes

#: A run has at least this many words, and repeats its period at least this often.
LEAST_WORDS, LEAST_PERIODS = 6, 4
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and text number of every word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1 - first, np.searchsorted(offsets, first, "right") - 1


def number_words(data: np.ndarray, first: np.ndarray, length: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A number per word, equal for equal words of one text and different between texts."""
    ends = np.concatenate([[0], np.cumsum(length)])
    packed = string_array(data[ranges(first, length)], ends).cast(pa.binary())
    coded = packed.dictionary_encode()
    return np.unique(text * len(coded.dictionary) + coded.indices.to_numpy(), return_inverse=True)[1]


def _frequent_pairs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Positions of the pairs to join next, which do not overlap, and a number per distinct pair; None if no pair recurs."""
    again = np.bincount(symbols)[symbols] > 1
    at = np.flatnonzero(again[:-1] & again[1:] & (text[:-1] == text[1:]))
    _, pair, count = np.unique(symbols[at] * (symbols.max() + 1) + symbols[at + 1], return_inverse=True, return_counts=True)
    if not len(count) or count.max() < 2:
        return None
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    rank[2 * count <= count.max()] = -1
    wanted = np.full(len(symbols) + 1, -1)
    wanted[at] = rank[pair]
    # In a chain such as x x x x, every second pair of equal words is joined.
    chain = np.flatnonzero(np.diff(wanted, prepend=-2) != 0)
    place = np.arange(len(wanted)) - np.repeat(chain, np.diff(chain, append=len(wanted)))
    wanted[place % 2 == 1] = -1
    # Where two frequent pairs overlap, the more frequent one is joined.
    left = np.concatenate([[-1], wanted[:-1]])
    right = np.concatenate([wanted[1:], [-1]])
    chosen = np.flatnonzero((wanted > left) & (wanted > right))
    return chosen, np.unique(wanted[chosen], return_inverse=True)[1]


def grammar(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every place where two symbols were joined: the new symbol, and the words where its halves start and end."""
    start, end = np.arange(len(symbols)), np.arange(1, len(symbols) + 1)
    free, places = int(symbols.max()) + 1, []
    recurring = True
    while len(symbols) > 1:
        found = _frequent_pairs(symbols, text) if recurring else None
        if found is None:
            recurring = False
            fresh = np.flatnonzero(np.diff(text, prepend=-1))
            place = np.arange(len(text)) - np.repeat(fresh, np.diff(fresh, append=len(text)))
            at = np.flatnonzero((place[:-1] % 2 == 0) & (text[:-1] == text[1:]))
            found = at, np.arange(len(at))
            if not len(at):
                break
        at, number = found
        places.append((free + number, start[at], end[at], end[at + 1]))
        symbols[at], end[at] = free + number, end[at + 1]
        free += int(number.max()) + 1
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, text, start, end = symbols[kept], text[kept], start[kept], end[kept]
    if not places:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(part) for part in zip(*places))


def _reach(words: np.ndarray, at: int, stop: int, period: int, step: int) -> int:
    """How far from `at` towards `stop` each word equals the one `period` before it (step 1) or after it (step -1)."""
    size = 16
    while at != stop:
        size = min(2 * size, abs(stop - at))
        low, high = (at, at + size) if step > 0 else (at - size + 1, at + 1)
        differ = np.flatnonzero(words[low:high] != words[low - step * period : high - step * period])
        if len(differ):
            return at + int(differ[0]) if step > 0 else low + int(differ[-1])
        at += step * size
    return at


def boundary_runs(words: np.ndarray, left: np.ndarray, middle: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Runs within [left, right) that cross `middle`, one row each: symbol's place in the input, first word, end, period.

    A run of four periods has two of them on one side of the boundary: a square
    that starts or ends there. Squares are told by hashes, then checked word by word.
    """
    most = (right - left) // LEAST_PERIODS
    which, period = np.repeat(np.arange(len(left)), most), ranges(np.ones(len(most), np.int64), most)
    weight = np.random.default_rng(0).integers(0, 1 << 63, int(words.max()) + 1, np.uint64)[words]
    power = np.cumprod(np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weight * power[:-1])])
    squares = []
    for side in (0, 1):
        at, q = middle[which], period
        begin = at if side == 0 else at - 2 * q
        fits = np.flatnonzero((begin + 2 * q <= right[which]) & (begin >= left[which]))
        # The word on the other side of the boundary must belong to the run as well.
        for near, far in ((0, q), (-1, q - 1)) if side == 0 else ((-1, -q - 1), (0, -q)):
            near = at[fits] + near
            far = at[fits] + (far[fits])
            fits = fits[words[near] == words[far]]
        b, q = begin[fits], q[fits]
        same = (sums[b + q] - sums[b]) * power[q - 1] == sums[b + 2 * q] - sums[b + q]
        squares.append(np.stack([which[fits][same], q[same], b[same]], 1))
    both = np.concatenate(squares)
    runs, symbol, found = [], -1, []
    for i, q, b in both[np.lexsort((both[:, 1], both[:, 0]))].tolist():
        if i != symbol:
            symbol, found = i, []
        # A square inside a run of a shorter period repeats that run.
        if any(first <= b and b + 2 * q <= end for first, end in found):
            continue
        end = _reach(words, b + q, int(right[i]), q, 1)
        if end < b + 2 * q:
            continue
        first = _reach(words, b - 1, int(left[i]) - 1, q, -1) + 1
        found.append((first, end))
        if end - first >= max(LEAST_WORDS, LEAST_PERIODS * q):
            runs.append((i, first, end, q))
    return np.array(runs, np.int64).reshape(-1, 4)


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of all runs, by first word and period."""
    if len(words) < LEAST_WORDS:
        return tuple(np.empty(0, np.int64) for _ in range(3))
    symbol, left, middle, right = grammar(words.copy(), text)
    long = right - left >= LEAST_WORDS
    symbol, left, middle, right = symbol[long], left[long], middle[long], right[long]
    order = np.argsort(symbol, kind="stable")
    firsts = np.flatnonzero(np.diff(symbol[order], prepend=-1))
    if not len(firsts):
        return tuple(np.empty(0, np.int64) for _ in range(3))
    once, copies = order[firsts], np.diff(firsts, append=len(order))
    runs = boundary_runs(words, left[once], middle[once], right[once])
    which, times = runs[:, 0], copies[runs[:, 0]]
    moved = left[order[ranges(firsts[which], times)]] - np.repeat(left[once][which], times)
    first, end = np.repeat(runs[:, 1], times) + moved, np.repeat(runs[:, 2], times) + moved
    period = np.repeat(runs[:, 3], times)
    order = np.lexsort((-end, first, period))
    first, end, period = first[order], end[order], period[order]
    # Of one period, a run that does not reach beyond the earlier ones is a piece of one of them.
    reached = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.diff(reached, prepend=-1) > 0
    first, end, period = first[whole], end[whole], period[whole]
    order = np.lexsort((period, first))
    return first[order], end[order], period[order]


def _collapse(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    at, length, text = split_words(data, offsets)
    words = number_words(data, at, length, text) if len(at) else np.empty(0, np.int64)
    first, end, period = find_runs(words, text)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, first + period, 1)
    np.add.at(covered, end, -1)
    kept = np.cumsum(covered)[:-1] == 0
    numbers = np.searchsorted(text, np.arange(len(texts) + 1))
    owner = text[first]
    run_bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays(
        [pa.array(first - numbers[owner]), pa.array(end - first), pa.array(period)], ["start", "length", "period"]
    )
    # Every kept word takes the byte behind it along, which becomes a space or, behind the last one, goes.
    at, length, text = at[kept], length[kept], text[kept]
    ends = np.cumsum(length + 1)
    joined = np.append(data, np.uint8(32))[ranges(at, length + 1)]
    joined[ends - 1] = ord(" ")
    last = np.flatnonzero(np.diff(text, append=-1))
    sizes = np.bincount(text, length + 1, len(texts)).astype(np.int64)
    sizes[text[last]] -= 1
    joined = np.delete(joined, ends[last] - 1)
    kept_text = string_array(joined, np.concatenate([[0], np.cumsum(sizes)]))
    counts = pa.array(np.diff(numbers))
    return pa.StructArray.from_arrays([counts, pa.ListArray.from_arrays(run_bounds, rows), kept_text], ["words", "runs", "collapsed"])


def collapse_runs(text: Column) -> Column:
    """A struct per text: words, runs and collapsed.

    Words are what white space (ASCII) separates. `words` counts them and `runs`
    holds start (word number), length and period in words of every stretch of at
    least 6 words and 4 periods, by start, then period. `collapsed` is the text with one period of
    every run, its words joined by single spaces. A null or empty text has no words,
    no runs and an empty collapsed text; equal texts get equal results.
    """

    @F.arrow_udf("words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            offsets = text_bytes(texts)[1]
            parts = [_collapse(texts.slice(first, last - first)) for first, last in blocks(offsets, 1 << 20)]
            yield pa.concat_arrays(parts) if parts else _collapse(texts)

    return find(text)
