"""Manifests against trees built in plain Python."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from cardmill.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """(root, siblings of every node in order)"""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            if i ^ 1 < len(nodes):
                proof.append(nodes[i ^ 1])
        at = [i // 2 for i in at]
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def test_proofs_match_plain_trees(spark):
    rows = [(i, None if i % 5 == 0 else ["de", "en", "", "é"][i * i % 4], f"text é {i}" if i % 7 else None) for i in range(90)]
    rows += [(200, "one", "alone"), (3, "en", "another row with this id"), (3, "en", "another row with this id")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, lang string, text string, tree int, node int").repartition(5)
    leaves = defaultdict(list)
    for i, lang, text in rows:
        leaf = h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)))
        leaves[lang].append((i, leaf))
    parts = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    built = {p: tree([leaf for _, leaf in sorted(leaves[p])]) for p in parts}
    root, upper = tree([built[p][0] for p in parts])
    want = sorted((i, leaf, built[p][0], root, "".join(proof + up)) for p, up in zip(parts, upper, strict=True)
                  for (i, leaf), proof in zip(sorted(leaves[p]), built[p][1], strict=True))
    claim = F.when(F.col("doc_id") % 2 == 0, F.lit("0" * 64)).otherwise(manifest.row_hash([F.col(c) for c in ("doc_id", "lang", "text")]))
    for levels in (2, 10):
        found = manifest.prove(docs, ["doc_id", "lang", "text"], "lang", claim=claim, levels=levels)
        got = found.select("doc_id", "leaf", "subroot", "root", manifest.siblings(F.col("path")).alias("proof"),
                           manifest.folded(F.col("claim"), F.col("path")).alias("folded")).collect()
        assert sorted(tuple(r)[:5] for r in got) == want
        assert all((r.folded == root) == (r.doc_id % 2 == 1) for r in got)


def test_single_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, "x")], "doc_id long, lang string, text string")
    row = manifest.prove(docs, ["text"], "lang").first()
    assert row.leaf == row.subroot == row.root == h("1:x") and row.path == []
    assert manifest.prove(docs.limit(0), ["text"], "lang").count() == 0
