"""Leak search and vector search against plain versions."""

import random

from pyspark.sql import functions as F

from cardmill.llm import decontaminate, threshold_search


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(low, 90))) for low in (1, 0))
        assert decontaminate.least_distance(item, text) == edit_distance_within(item, text)


def test_leaks_within_the_budget_are_found(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    items = [" ".join(rng.choices(words, k=rng.randrange(12, 30))) for _ in range(8)]
    docs = [None, "", "short"]
    for n in range(60):
        item = list(items[n % 8])
        for _ in range(rng.randrange(0, 14)):
            item[rng.randrange(len(item))] = rng.choice(["", "x", "ab", " "])
        docs.append(" ".join(rng.choices(words, k=20)) + "\n" + "".join(item).upper() + "  " + " ".join(rng.choices(words, k=rng.randrange(20))))
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "tiny")], "item_id long, text string")
    want = {(d, i, edit_distance_within(decontaminate.normal(t), decontaminate.normal(docs[d] or "")))
            for d in range(len(docs)) for i, t in enumerate(items)}
    want = {(d, i, e) for d, i, e in want if e <= int(len(decontaminate.normal(items[i])) * 0.05)}
    got = [tuple(r) for r in decontaminate.find_leaks(rows, bench).collect()]
    assert len(got) == len(set(got)) and {g[:2] for g in got} == {w[:2] for w in want} and len(want) > 10
    kept = {r.doc_id for r in decontaminate.without_leaks(rows, bench).collect()}
    assert kept == set(range(len(docs))) - {d for d, _, _ in want}
    assert decontaminate.find_leaks(rows, bench.limit(0)).count() == 0 == decontaminate.find_leaks(rows.limit(0), bench).count()


def test_short_items_and_items_without_id_are_found(spark):
    long = "which of these rivers flows through the most countries"
    bench = spark.createDataFrame([(1, "What is 7 x 8?"), (2, "art of war"), (3, "你好吗"), (None, long), (5, " "), (None, None)],
                                  "item_id long, text string")
    docs = ["Q: what is  7 x 8? 56", "The Art of War.", "start of war, art of warfare", "他说你好吗然后走了", long + "?", "what is 7 x 9?", "", None]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    assert {tuple(r) for r in decontaminate.find_leaks(docs, bench).collect()} == {(0, 1, 0), (1, 2, 0), (3, 3, 0), (4, None, 0)}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, bench).collect()} == {2, 5, 6, 7}


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(threshold_search, "VECTORS", 60)
    monkeypatch.setattr(threshold_search, "QUERIES", 3)
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.0, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 440)] + [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (None, [1.0] * 6), (600, [0.0] * 6)]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").select(
        "id", threshold_search.whole_components(F.col("embedding")).alias("vector"))
    whole = {r.id: r.vector for r in table.collect() if r.id is not None and r.vector}
    assert len(whole) == 441
    want = set()
    for q in (i for i in whole if i % 100 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in threshold_search.top_k(table, table.where("id % 100 = 0")).collect()} == want
    assert threshold_search.top_k(table.limit(0), table.limit(0)).count() == 0
