"""The similarity join against comparing all pairs."""

import random

from pyspark.sql import functions as F

from cardmill.operators.similar import similar_sets, word_shingles


def test_finds_exactly_the_similar_pairs(spark, tmp_path):
    rng = random.Random(4)
    base = [rng.sample("abcdefghijklmnopqrst", n) for n in (1, 2, 5, 10, 10, 15)]
    sets = {i: {c for c in rng.choice(base) if rng.random() < 0.93} | set(rng.sample("xyz", rng.random() < 0.3)) or {"-"} for i in range(150)}
    rows = spark.createDataFrame([*((i, sorted(s)) for i, s in sets.items()), (999, None)], "id long, items array<string>")
    for threshold in (0.7, 0.8, 1.0):
        want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold}
        got = similar_sets(rows, threshold, f"{tmp_path}/{threshold}").collect()
        assert len(got) == len(want) and {(r.a, r.b) for r in got} == want
        assert all(abs(r.similarity - len(sets[r.a] & sets[r.b]) / len(sets[r.a] | sets[r.b])) < 1e-9 for r in got)


def test_shingles_of_short_and_empty_texts(spark):
    texts = ["B a  c\tB a c", "one Two", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", word_shingles(F.col("t")).alias("s"))
    assert {r.i: r.s for r in rows.collect()} == {0: ["a c b", "b a c", "c b a"], 1: ["one two"], 2: [""], 3: None}
