"""SimHash groups against a plain version that compares every pair."""

import random

import xxhash
from pyspark.sql import functions as F

from cardmill.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def signed(v):
    return v - (1 << 64) if v >> 63 else v


def test_fingerprints_match_the_plain_version(spark):
    texts = ["", None, "  \t ", "One", "one TWO", "a b c", "a b c a b c a b c", "É É é x y z", "w " * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fp for r in rows.select("doc_id", simhash.fingerprint_column(F.col("text")).alias("fp")).collect()}
    assert got == {i: signed(plain_fingerprint(t)) for i, t in enumerate(texts)}


def _grouped(spark, values, crowded):
    from cardmill.operators.components import component_roots

    frame = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    roots = {r.node: r.component for r in component_roots(simhash.links(frame, crowded=crowded)).collect()}
    groups = {}
    for v in values:
        groups.setdefault(roots.get(signed(v), signed(v)), set()).add(v)
    return {frozenset(g) for g in groups.values()}


def test_links_lose_no_pair_with_and_without_crowded_keys(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            v = base
            for _ in range(rng.randrange(4)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    values = sorted(values)
    want = {}
    for v, root in plain_groups(values).items():
        want.setdefault(root, set()).add(v)
    want = {frozenset(g) for g in want.values()}
    assert _grouped(spark, values, 32) == want
    assert _grouped(spark, values, 2) == want


def test_index_keys_are_never_broadcast(spark):
    """4000 fingerprints have 256,000 index keys, over 4 MB; nothing else here comes near 1 MB."""
    rng = random.Random(6)
    bases = [rng.getrandbits(64) for _ in range(2000)]
    values = [(signed(v),) for b in bases for v in (b, b ^ 1 << rng.randrange(64))]
    setting = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(setting, "1m")
    try:
        assert simhash.links(spark.createDataFrame(values, "fp long").coalesce(1)).count() == 2000
        assert simhash.links(spark.createDataFrame(values, "fp long").coalesce(1), crowded=1).count() == 2000
    finally:
        spark.conf.unset(setting)


def test_groups_are_never_broadcast(spark):
    """The 60,000 rows need over 1 MB as a broadcast, though each of the files they come from is small."""
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("made up text "), F.hash("id")).alias("text")).coalesce(1)
    setting = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(setting, "1m")
    try:
        assert simhash.near_duplicates(docs).count() == 60_000
        assert 0 < simhash.without_near_duplicates(docs).count() <= 60_000
    finally:
        spark.conf.unset(setting)


def test_groups_with_repeated_ids_nulls_and_an_empty_table(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = spark.createDataFrame([(5, text, 1), (3, text.upper(), 1), (3, text, 2), (7, None, 1), (8, "", 1), (None, text, 1), (9, "other words here", 1)],
                                 "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (7, 7), (8, 7), (None, 3), (9, 9)], key=str)
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, text, 1), (3, text.upper(), 2), (3, "another text under the same id", 3), (None, text, 4), (None, "a text without any id", 5),
            (7, None, 6), (8, "", 7), (9, "given twice", 8), (9, "given twice", 8), (2, "given twice as well", 9), (2, "given twice as well", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    assert sorted(r.digest for r in simhash.without_near_duplicates(docs).collect()) == [2, 3, 5, 6, 8, 9]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0
