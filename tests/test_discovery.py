"""Keys, references and near names against versions that try every combination."""

import random
from itertools import combinations

from cardmill.operators import discovery


def _plain(v):
    return v.rstrip(" ").lower() if isinstance(v, str) else v


def test_minimal_keys(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", "d", "e"]
    rows = [(i // 2, i % 2 if i < 118 else 0, rng.choice(["x", "X ", "y"]), rng.randrange(40), None if i == 5 else i) for i in range(120)]
    tables = {"t": spark.createDataFrame(rows, "a long, b long, c string, d long, e long"),
              "copies": spark.createDataFrame([(1,)] * 9, "a long"), "empty": spark.createDataFrame([], "a long")}
    surplus = {s: len(rows) - len({tuple(_plain(r[names.index(c)]) for c in s) for r in rows})
               for n in range(1, 5) for s in combinations("abcd", n)}
    keys = {s for s, n in surplus.items() if n <= 0.05 * len(rows)}
    want = {("t", s, surplus[s]) for s in keys if not any(set(o) < set(s) for o in keys)}
    assert ("t", ("a", "b"), 1) in want
    assert {(t, tuple(s), n) for t, s, n in discovery.propose_keys(tables)} == want


def test_references(spark):
    columns = {("p", "id"): [*range(1, 41)], ("c", "p_id"): [*range(1, 39), 99, None] * 2, ("c", "name"): ["Ash", "ash ", None, "Oak"] * 20,
               ("n", "word"): ["ASH", "oak", "elm"], ("n", "number"): [1, 1, 2]}
    tables = {}
    for name in "pcn":
        used = {c: v for (t, c), v in columns.items() if t == name}
        kinds = ", ".join(f"{c} {'string' if any(isinstance(x, str) for x in v) else 'long'}" for c, v in used.items())
        tables[name] = spark.createDataFrame(list(zip(*used.values(), strict=True)), kinds)
    held = {k: {_plain(x) for x in v if x is not None} for k, v in columns.items()}
    want = {(*a, *b, len(held[a]), len(held[a] - held[b]), len(held[b] - held[a])) for a in held for b in held
            if a != b and len(held[a] - held[b]) <= 0.05 * len(held[a])}
    assert len(want) == 5
    assert {tuple(r) for r in discovery.propose_references(tables).collect()} == want


def _near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_names(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choice("abé😀 ") for _ in range(rng.randrange(6))) for _ in range(150)})
    rows = [(g, n) for g in ("tags", "artists") for n in names[:len(names) if g == "tags" else 40]]
    want = {(g, a, b) for g, a in rows for h, b in rows if g == h and a and b and a < b and _near(a, b)}
    got = [tuple(r) for r in discovery.near_names(spark.createDataFrame(rows, "group string, name string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100
