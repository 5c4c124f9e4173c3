"""Periodic runs in texts: stretches of words that repeat with a fixed period.

The suffixes of a text, sorted, form classes that share their first words. The
classes are united by falling length of what they share, as Kruskal's algorithm
takes edges, and each keeps its positions in order. When two positions i < j become
neighbours in a class whose suffixes share n words and j - i is at most n, the words
from i to j + n repeat with period j - i, and with none smaller. Every
run is found from its own first word in this way.

Many texts are sorted at once. A word counts as a symbol of its text, so nothing is shared between texts.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.llm.suffixes import permuted_prefixes

#: Fewest words in a run.
LEAST = 12
#: Words that are sorted at once; a longer text is sorted alone.
BLOCK = 1 << 18


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in lexicographic order, by doubling the compared length.

    Suffixes that are already told apart drop out, and with them nearly all of ordinary text.
    """
    n = len(symbols)
    order, rank = np.zeros(n, np.int64), np.zeros(n, np.int64)
    active, value, width = np.arange(n), symbols, 0
    while len(active):
        by = np.argsort(value, kind="stable")
        active, value = active[by], value[by]
        fresh = np.r_[True, value[1:] != value[:-1]]
        # A group's places begin at its rank; the parts it falls into follow one another there.
        group = np.r_[True, rank[active[1:]] != rank[active[:-1]]]
        at = np.arange(len(active))
        place = rank[active] + at - np.maximum.accumulate(np.where(group, at, 0))
        order[place] = active
        rank[active] = place[np.maximum.accumulate(np.where(fresh, at, 0))]
        alone = fresh & np.r_[fresh[1:], True]
        active = active[~alone]
        width = max(1, 2 * width)
        after = active + width
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        value = rank[active] * (n + 1) + following
    return order


def _seeds(shared: np.ndarray, first: np.ndarray, second: np.ndarray) -> dict[tuple[int, int], int]:
    """(period, end) to the first position of every periodic stretch, from pairs of neighbouring suffixes.

    ``shared`` is how many words the suffixes at ``first`` and ``second`` have in common.
    """
    above: dict[int, int] = {}  # smaller sets always join larger ones, so the way up stays short
    members: dict[int, list[int]] = {}
    found: dict[tuple[int, int], int] = {}

    def root(x: int) -> int:
        while x in above:
            x = above[x]
        return x

    def meet(i: int, j: int, common: int) -> None:
        if j - i <= common:
            key = j - i, j + common
            found[key] = min(i, found.get(key, i))

    by = np.argsort(-shared, kind="stable")
    for common, a, b in zip(shared[by].tolist(), first[by].tolist(), second[by].tolist(), strict=True):
        a, b = root(a), root(b)
        few, many = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(few) > len(many):
            few, many, a, b = many, few, b, a
        for k, x in enumerate(few):
            at = bisect_left(many, x)
            if at and (k == 0 or few[k - 1] < many[at - 1]):
                meet(many[at - 1], x, common)
            if at < len(many) and (k + 1 == len(few) or few[k + 1] > many[at]):
                meet(x, many[at], common)
        if len(few) == 1:
            many.insert(at, few[0])
        else:
            many += few
            many.sort()
        above[a] = b
        members[b] = many
    return found


def runs(texts: list[list[bytes]], least: int = LEAST) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, given as words, by start and then period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = [len(t) for t in texts]
    total = sum(sizes)
    if not total:
        return out
    flat = np.empty(total, object)
    flat[:] = [w for t in texts for w in t]
    ids, names = pd.factorize(flat)
    begins = np.cumsum([0, *sizes])
    symbols = np.repeat(np.arange(len(texts)), sizes) * len(names) + ids
    order = suffix_order(symbols)
    shared = permuted_prefixes(symbols, order)
    before = np.zeros(total, np.int64)
    before[order[1:]] = order[:-1]
    # A run of this many words shares at least half of them with its own continuation.
    near = np.flatnonzero(shared >= -(-least // 2))
    for (period, end), start in _seeds(shared[near], before[near], near).items():
        if end - start >= max(least, 2 * period):
            owner = int(np.searchsorted(begins, start, side="right")) - 1
            out[owner].append((start - int(begins[owner]), end - start, period))
    return [sorted(r, key=lambda x: (x[0], x[2])) for r in out]


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run repeats after its first period."""
    if found:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [w for w, n in zip(words, np.cumsum(edges).tolist(), strict=False) if not n]
    return b" ".join(words)


def runs_column(text: Column, least: int = LEAST) -> Column:
    """(runs, collapsed): the periodic runs of a text and the text with each run cut down to one period.

    Words are separated by ASCII white space. Null and empty texts have no runs
    and collapse to an empty text; long texts are searched whole.
    """
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def of(texts: pa.Array) -> pa.Array:
        found, collapsed, waiting, size = [], [], [], 0
        for i in range(len(texts) + 1):
            if waiting and (i == len(texts) or size > BLOCK):
                for words, some in zip(waiting, runs(waiting, least), strict=True):
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in some])
                    collapsed.append(collapse(words, some).decode())
                waiting, size = [], 0
            if i < len(texts):
                waiting.append((texts[i].as_py() or b"").split())
                size += len(waiting[-1])
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    shape = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return F.arrow_udf(of, shape).asNondeterministic()(text.cast("binary"))
