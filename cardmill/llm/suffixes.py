"""Suffix arrays by induced sorting, and permuted longest common prefixes, on numpy arrays.

A suffix is small (S) if it is less than the one that starts after it, else
large (L). The leftmost small ones (after a large one) are sorted first, by
recursion on the names of the stretches between them. One sweep upwards over
the buckets of first symbols then puts all large suffixes into place, and one
sweep downwards all small ones. A sweep handles as many buckets at once as do
not feed each other.
"""

from __future__ import annotations

import numpy as np


def _small(text: np.ndarray) -> np.ndarray:
    """True for every small suffix. The end of the text counts as less than any symbol."""
    n = len(text)
    rises, falls = np.zeros(n, bool), np.zeros(n, bool)
    rises[:-1], falls[:-1] = text[:-1] < text[1:], text[:-1] > text[1:]
    falls[-1] = True
    # Equal neighbours have the kind of the next place where the text rises or falls.
    change = np.where(rises | falls, np.arange(n), n)
    return rises[np.minimum.accumulate(change[::-1])[::-1]]


def _sweep(order: np.ndarray, text: np.ndarray, kind: np.ndarray, starts: np.ndarray, heads: np.ndarray) -> None:
    """Place every suffix of ``kind`` from the suffix after it, over ascending buckets, in ``order``.

    Free places of ``order`` hold -1; ``heads`` is the next free place at the front of each bucket.
    """
    # Whether the suffix before each one is of this kind; free places read the last entry.
    follows = np.concatenate(([False], kind[:-1], [False]))

    def fed(items: np.ndarray) -> np.ndarray:
        """The suffixes one symbol longer than ``items`` that this sweep places."""
        return items[follows[items]] - 1

    low, most = 0, 1 << 12
    last = len(starts) - 1
    while low < last:
        high = max(low + 1, min(last, int(np.searchsorted(starts, starts[low] + most, side="right")) - 1))
        items = order[starts[low]:starts[high]]
        new = fed(items)
        symbols = text[new]
        if len(new) and (nearest := int(symbols.min())) < high:
            most = max(64, 2 * most // 3)
            high = max(nearest, low + 1)
            if nearest == low:  # runs of one symbol feed their own bucket
                wave = order[starts[low]:heads[low]]
                while len(wave):
                    wave = fed(wave)
                    wave = wave[text[wave] == low]
                    order[heads[low]:heads[low] + len(wave)] = wave
                    heads[low] += len(wave)
            items = order[starts[low]:starts[high]]
            new = fed(items)
            symbols = text[new]
            new, symbols = new[symbols >= high], symbols[symbols >= high]
        else:
            most += most // 4
        if len(new):
            # Short integers are sorted by counting, which is several times faster.
            by = np.argsort(symbols.astype(np.uint16) if last < 1 << 16 else symbols, kind="stable")
            new, symbols = new[by], symbols[by]
            first = np.concatenate(([0], np.flatnonzero(symbols[1:] != symbols[:-1]) + 1))
            count = np.concatenate((first[1:], [len(symbols)])) - first
            target = symbols[first]
            order[np.repeat(heads[target] - first, count) + np.arange(len(new))] = new
            heads[target] += count
        low = high


def _induced(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order."""
    n, symbols = len(text), len(starts) - 1
    order = np.full(n, -1, np.int32)
    bucket = text[leftmost]
    by = np.argsort(bucket, kind="stable")
    count = np.bincount(bucket, minlength=symbols)
    order[np.repeat(starts[1:] - np.cumsum(count), count) + np.arange(len(by))] = leftmost[by]
    heads = starts[:-1].copy()
    order[heads[text[-1]]] = n - 1  # the suffix before the end of the text
    heads[text[-1]] += 1
    _sweep(order, text, ~small, starts, heads)
    placed = order >= 0
    order[placed & small[order]] = -1
    # The downward sweep is an upward one over the mirrored array and alphabet.
    mirrored = n - starts[::-1]
    _sweep(order[::-1], symbols - 1 - text, small, mirrored, mirrored[:-1].copy())
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an array of non-negative integers, in lexicographic order."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    text = np.unique(text, return_inverse=True)[1].astype(np.int32)
    starts = np.r_[0, np.cumsum(np.bincount(text))]
    small = _small(text)
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        order = _induced(text, small, leftmost, starts)
        is_left = np.zeros(n, bool)
        is_left[leftmost] = True
        ranked = order[is_left[order]]
        names = np.zeros(n, np.int32)
        names[ranked] = np.cumsum(_differs(text, leftmost, ranked))
        reduced = names[leftmost]
        if reduced.max() < len(reduced):
            leftmost = leftmost[suffix_array(reduced)]
        else:
            leftmost = ranked
    return _induced(text, small, leftmost, starts)


def _differs(text: np.ndarray, leftmost: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """For each stretch between leftmost small suffixes, in order: is it another one than that before?"""
    length = np.zeros(len(text), np.int32)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    size = length[ranked]  # 0 for the last stretch, which ends with the text
    out = np.ones(len(ranked), bool)
    same = np.flatnonzero((size[1:] == size[:-1]) & (size[1:] > 0)) + 1
    if len(same):
        count = size[same]
        first = np.cumsum(count) - count
        step = np.arange(count.sum()) - np.repeat(first, count)
        unequal = text[np.repeat(ranked[same], count) + step] != text[np.repeat(ranked[same - 1], count) + step]
        out[same] = np.logical_or.reduceat(unequal, first)
    return out


def permuted_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each start, in text order, the common prefix with the suffix that comes before it in ``order``.

    Where both suffixes follow equal symbols, the value is one less than that of
    the start before. Only the others are compared symbol by symbol.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (before <= 0) | (at == 0)
    rest = ~fresh
    fresh[rest] = text[at[rest] - 1] != text[before[rest] - 1]
    a = np.flatnonzero(fresh & (before >= 0))
    b, reach = before[a], np.zeros(n, np.int64)
    reach[fresh] = at[fresh]
    ended = np.append(text, -1)
    length = 0
    while len(a):
        inside = np.maximum(a, b) + length < n
        on = np.flatnonzero(inside & (ended[np.minimum(a + length, n)] == ended[np.minimum(b + length, n)]))
        a, b, length = a[on], b[on], length + 1
        reach[a] = a + length
    return np.maximum.accumulate(reach) - at


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """True for each start whose next ``length`` symbols also start elsewhere."""
    order = suffix_array(text)
    shared = permuted_prefixes(text, order) >= length
    out = shared.copy()
    out[order[:-1]] |= shared[order[1:]]
    return out
