"""Removal of repeated passages against a plain version."""

import random
from collections import Counter

import pytest

from cardmill.llm import repeats


def plain(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(c for c, g in zip(t, gone, strict=True) if not g), len(t), sum(gone), spans))
    return out


@pytest.mark.parametrize(("crowded", "heavy"), [(2000, 1000), (1, 1000), (1, 20)])
def test_repeats_match_the_plain_version(spark, monkeypatch, crowded, heavy):
    monkeypatch.setattr(repeats, "HEAVY", heavy)
    rng = random.Random(1)

    def words(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(n))

    passages = [words(60), words(25), words(18), "ab" * 90, "=" * 300]
    texts = [None, "", "x", words(300)]
    for _ in range(50):
        t = words(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            t += p[rng.randrange(20):len(p) - rng.randrange(20)] + words(rng.randrange(20))
        texts.append(t)
    texts += texts[5:9] + [texts[3]]
    ids = [*range(len(texts) - 2), 3, None]
    rows = spark.createDataFrame(list(zip(ids, texts, ids, strict=True)), "doc_id long, text string, id long")
    got = Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(rows, length=100, crowded=crowded).collect())
    assert got == Counter((i, *w) for i, w in zip(ids, plain([(t or "").encode() for t in texts], 100), strict=True))
    assert repeats.remove_repeats(rows.limit(0)).count() == 0
