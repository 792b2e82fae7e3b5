"""Suffix array of an integer sequence in linear time, by grouping suffixes without renaming.

A suffix's group is the set of suffixes that start with the same Lyndon word.  Groups are handled
in descending order: each member points to the nearest earlier suffix in a lower group, its previous
smaller one, and suffixes pointed at equally often move up together into a group of their own.  A
second pass fills every group in order, following the same pointers.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``symbols`` in ascending order."""
    if not len(symbols):
        return np.zeros(0, np.int64)
    text = np.append(symbols.astype(np.int64) - symbols.min() + 1, 0)  # the end is the least symbol
    order = np.argsort(text, kind="stable")
    _, first, sizes = np.unique(text[order], return_index=True, return_counts=True)
    group = np.empty(len(text), np.int64)  # of each suffix: where its group starts in the order
    group[order] = np.repeat(first, sizes)
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    size = dict(zip(first.tolist(), sizes.tolist(), strict=True))
    previous = [-1] * len(text)

    end = len(text)
    while end > 1:
        start = group[order[end - 1]]
        pointed: Counter = Counter()
        for suffix in sorted(order[start:end]) if end - start > 1 else (order[start],):
            earlier = suffix - 1
            while earlier >= 0 and group[earlier] >= start:
                earlier = previous[earlier]
            previous[suffix] = earlier
            if earlier >= 0:
                pointed[earlier] += 1
        by_count = defaultdict(list)
        for suffix, times in pointed.items():
            by_count[times].append(suffix)
        for times in sorted(by_count, reverse=True):
            moved: dict[int, int] = defaultdict(int)
            for suffix in by_count[times]:  # to the end of its group
                old = group[suffix]
                moved[old] += 1
                to, at = old + size[old] - moved[old], place[suffix]
                other = order[to]
                order[at], order[to], place[other], place[suffix] = other, suffix, at, to
            for old, count in moved.items():
                if count < size[old]:
                    size[old] -= count
                    new = old + size[old]
                    size[new] = count
                    for suffix in order[new : new + count]:
                        group[suffix] = new
        end = start

    result, placed = [-1] * len(text), [False] * len(text)
    result[0] = len(text) - 1
    free = dict.fromkeys(size, 0)
    for at in range(len(text)):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            own = group[suffix]
            result[own + free[own]] = suffix
            free[own] += 1
            placed[suffix] = True
            suffix = previous[suffix]
    return np.array(result[1:])
