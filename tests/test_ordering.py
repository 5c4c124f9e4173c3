"""Dense numbering and chunked running scans against brute force, with tiny buckets so the
multi-bucket paths run."""

import random

from pyspark.sql import functions as F

from cardmill.operators.ordering import dense_ids_by_group, ordered_offsets
from cardmill.operators.running import scan


def _rows(n, seed=7):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(10**15, 10**15 + 10**6), n)
    return [(rnd.choice(["a", "b", "c"]), s, rnd.randint(0, 3), rnd.randint(1, 5)) for s in seqs]


def test_ordered_offsets_multi_bucket_matches_brute_force(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "g string, seq bigint, pos int, w int")
    got = {(r.g, r.seq): r.before for r in
           ordered_offsets(df, ["seq", "pos"], weight="w", group_cols=["g"], rows_per_bucket=17).collect()}
    for g in "abc":
        mine = sorted((s, p, w) for gg, s, p, w in rows if gg == g)
        total = 0
        for s, p, w in mine:
            assert got[(g, s)] == total
            total += w


def test_dense_ids_by_group_start_after(spark):
    rows = _rows(120, seed=3)
    df = spark.createDataFrame(rows, "g string, seq bigint, pos int, w int")
    ids = dense_ids_by_group(df, "g", ["seq", "pos"], {"a": 100, "b": 0, "c": 7}).collect()
    for g, start in [("a", 100), ("b", 0), ("c", 7)]:
        mine = sorted((r.seq, r.id) for r in ids if r.g == g)
        assert [i for _, i in mine] == list(range(start + 1, start + 1 + len(mine)))


def test_chunked_scan_matches_brute_force(spark):
    rnd = random.Random(11)
    # One hot key holds most rows, as a heavily edited card would.
    rows = [(("hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 9)}"), s, rnd.choice([None, 1, 2, 3]))
            for s in rnd.sample(range(1, 10**6), 400)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v int")
    out = scan(df, "k", "seq", {"prev": F.when(F.col("v").isNotNull(), F.struct("seq", "v"))},
               "max", "preceding", rows_per_chunk=23).collect()
    nxt = scan(df, "k", "seq", {"nxt": F.col("seq")}, "min", "following", rows_per_chunk=23).collect()
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    for r in out:
        before = [(s, v) for s, v in by_key[r.k] if s < r.seq and v is not None]
        want = max(before)[1] if before else None
        assert (r.prev.v if r.prev else None) == want
    for r in nxt:
        after = [s for s, _ in by_key[r.k] if s > r.seq]
        assert r.nxt == (min(after) if after else None)


def test_no_scan_reads_the_rest_of_a_key_for_every_row(spark, monkeypatch, capsys):
    """A frame up to the last row costs the square of a key's rows."""
    rows = spark.createDataFrame([("a", i) for i in range(9)], "k string, seq bigint")
    monkeypatch.setattr(type(rows), "checkpoint", lambda frame, eager=True: frame)
    for frame in ("preceding", "following"):
        scan(rows, "k", "seq", {"other": F.col("seq")}, "min", frame).explain()
        plan = capsys.readouterr().out.lower()
        assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_text_keys_are_numbered_over_many_ranges(spark):
    keys = [f"k{i * 7919 % 500:03d}-x" for i in range(500)]
    got = ordered_offsets(spark.createDataFrame([(k,) for k in keys], "k string"), ["k"], rows_per_bucket=30)
    assert {r.k: r.before for r in got.collect()} == {k: i for i, k in enumerate(sorted(keys))}
