"""Suffix array construction by linear grouping of Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an integer sequence, in lexicographic order.

    Suffixes are first grouped by their first symbol. Groups are then taken from the
    highest down. Every member points to the nearest suffix before it in a lower
    group. Suffixes that are pointed to by more members move to later new groups right
    behind their own, which leaves each suffix grouped by its longest Lyndon prefix.
    A last pass emits the order: each placed suffix puts the ones before it, along
    their pointers, at the next free place of their groups. No symbol is renamed and
    nothing is sorted again.
    """
    n = len(symbols)
    if n == 0:
        return np.empty(0, np.int64)
    by_symbol = np.argsort(symbols, kind="stable")
    ordered = symbols[by_symbol]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    starts = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    members = by_symbol.tolist()  # suffixes, group by group
    place = np.empty(n, np.int64)
    place[by_symbol] = np.arange(n)
    place = place.tolist()
    group = np.empty(n, np.int64)
    group[by_symbol] = starts
    group = group.tolist()  # a group is known by the place where it starts
    end = np.zeros(n, np.int64)
    np.maximum.at(end, starts, np.arange(1, n + 1))
    end = end.tolist()
    smaller = [-1] * n

    high = n
    while high:
        low = group[members[high - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(members[low:high]) if high - low > 1 else (members[low],):
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        levels: dict[int, list[int]] = {}
        for j, count in pointed.items():
            levels.setdefault(count, []).append(j)
        for count in sorted(levels, reverse=True):
            left: dict[int, int] = {}
            for j in levels[count]:  # to the back of its group
                old = group[j]
                last = end[old] - 1
                end[old] = last
                other, at = members[last], place[j]
                members[at], members[last] = other, j
                place[other], place[j] = at, last
                left[old] = last
            for j in levels[count]:
                group[j] = left[group[j]]
            for old, start in left.items():
                end[start] = start
            for j in levels[count]:
                end[group[j]] += 1
        high = low

    order, free, placed = [-1] * n, list(range(n)), [False] * n
    j = n - 1
    turn = -1
    while True:
        while j >= 0 and not placed[j]:
            start = group[j]
            order[free[start]] = j
            free[start] += 1
            placed[j] = True
            j = smaller[j]
        turn += 1
        if turn == n:
            return np.array(order, np.int64)
        j = order[turn] - 1
