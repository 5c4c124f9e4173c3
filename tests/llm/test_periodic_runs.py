"""Periodic runs against a version that tries every period at every word."""

import random

import numpy as np
from pyspark.sql import functions as F

from cardmill.llm import periodic_runs


def plain(words, least=12):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                stretch = words[i:j + q]
                if not any(all(a == b for a, b in zip(stretch, stretch[p:], strict=False)) for p in range(1, q)):
                    found[i, q] = j + q - i
            i = j + 1
    return [(i, n, q) for (i, q), n in sorted(found.items())]


def samples():
    rng = random.Random(2)
    texts = [[], [b"a"], [b"a"] * 11, [b"a"] * 12, [b"a", b"b"] * 40, [b"a", b"b", b"a"] * 9 + [b"c"] + [b"a", b"b"] * 7]
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c", b"d"][:rng.randrange(1, 5)]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            words += words[-rng.randrange(1, 12):] * rng.randrange(1, 6)
        texts.append(words)
    return texts


def test_runs_of_many_texts_at_once():
    texts = samples()
    assert periodic_runs.runs(texts) == [plain(t) for t in texts]
    assert periodic_runs.runs(texts[:60], 4) == [plain(t, 4) for t in texts[:60]]


def test_suffix_order():
    rng = np.random.default_rng(1)
    for n in (1, 2, 40, 500):
        x = rng.integers(0, 3, n)
        assert periodic_runs.suffix_order(x).tolist() == sorted(range(n), key=lambda i: x[i:].tolist())


def test_column(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x y " * 30), (4, "one  two\tthree " * 6 + "end"), (None, "plain text é"), (6, "w " * 70_000)]
    got = spark.createDataFrame(rows, "doc_id int, text string").select(periodic_runs.runs_column(F.col("text")).alias("f")).collect()
    assert [([tuple(r) for r in g.f.runs], g.f.collapsed) for g in got] == [
        ([], ""), ([], ""), ([], ""), ([(0, 30, 1)], "x y"), ([(0, 18, 3)], "one two three end"), ([], "plain text é"), ([(0, 70_000, 1)], "w")]
