"""Merkle manifest of a dataset: one hash that proves every row.

Each row is a leaf. Leaves of a part (a language, a source) are paired level by
level up to the part's root, and the parts' roots in the same way up to the root of
the dataset. A node without a partner is hashed alone.

Only every ``LEVELS``-th level is stored. A proof needs the nodes in between: each
aligned subtree is computed again from the stored nodes below it, hands out
the siblings on the way from every one of them to its top, and is dropped. The
siblings further up come from the subtrees above, once per subtree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.operators.ordering import ordered_offsets
from cardmill.session import materialize, work_dir

#: Levels from one stored level to the next; a subtree has two to this power of nodes at its foot.
LEVELS = 10


def row_hash(columns: list[Column]) -> Column:
    """The leaf of a row: its values in order, each as its length in bytes, a colon and the value, or '-' for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def climb(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the ``levels`` levels above them, pairs hashed together and a last one alone."""
    out = [nodes]
    for _ in range(levels):
        now = out[-1]
        out.append([sha256("".join(now[i:i + 2]).encode()).hexdigest() for i in range(0, len(now), 2)])
    return out


def _height(total: int, levels: int) -> int:
    """How far a subtree reaches: to the next stored level, or to the root of a tree of ``total`` nodes."""
    return min(levels, (total - 1).bit_length())


def next_level(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every subtree of (tree, place, total, node), with its own place and the tree's number of tops."""

    def of(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, place, total = (table[c][0].as_py() for c in ("tree", "place", "total"))
        top = climb(table["node"].to_pylist(), _height(total, levels))[-1][0]
        return pa.table({"tree": [tree], "place": [place >> levels], "total": [-(-total >> levels)], "node": [top]}, schema=schema)

    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("total", pa.int64()), ("node", pa.string())])
    foot = nodes.select("tree", "place", "total", "node", F.shiftright("place", levels).alias("subtree"))
    return foot.groupBy("tree", "subtree").applyInArrow(of, "tree string, place bigint, total bigint, node string")


def build(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves to their roots. ``leaves`` is a written table."""
    folder, stored = work_dir(leaves.sparkSession, "manifest"), [leaves]
    while not stored[-1].where("total > 1").isEmpty():
        stored.append(materialize(next_level(stored[-1], levels), f"{folder}/{len(stored)}"))
    return stored


def paths(nodes: DataFrame, above: DataFrame | None, levels: int = LEVELS) -> DataFrame:
    """``nodes`` with ``path``: the siblings from each node to its root, each marked '<' if it stands to the left, '>' to the right.

    ``above`` holds the paths of the next stored level. A node without a partner has an empty entry.
    """
    spare = [f for f in nodes.schema if f.name not in ("tree", "place", "total", "node")]
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", path array<string>"

    def of(table: pa.Table, tops: pa.Table | None = None) -> pa.Table:
        if not len(table):
            return table.drop_columns(["subtree"]).append_column("path", pa.array([], pa.list_(pa.string())))
        table = table.sort_by("place")
        rest = tops["path"][0].as_py() if tops is not None and len(tops) else []
        rows = climb(table["node"].to_pylist(), _height(table["total"][0].as_py(), levels))
        found = []
        for i in range(len(table)):
            path = []
            for row in rows[:-1]:
                beside = i ^ 1
                path.append(("<" if beside < i else ">") + row[beside] if beside < len(row) else "")
                i >>= 1
            found.append(path + rest)
        return table.drop_columns(["subtree"]).append_column("path", pa.array(found, pa.list_(pa.string())))

    foot = nodes.select("tree", "place", "total", "node", *(f"`{f.name}`" for f in spare), F.shiftright("place", levels).alias("subtree"))
    order = [*nodes.columns, "path"]

    groups = foot.groupBy("tree", "subtree")
    if above is None:
        return groups.applyInArrow(lambda table: of(table).select(order), shape)
    tops = above.select("tree", F.col("place").alias("subtree"), "path").groupBy("tree", "subtree")
    return groups.cogroup(tops).applyInArrow(lambda table, up: of(table, up).select(order), shape)


def all_paths(stored: list[DataFrame], levels: int = LEVELS) -> DataFrame:
    """The lowest stored level with every node's path to its root."""
    found = None
    for nodes in reversed(stored):
        found = paths(nodes, found, levels)
    return found


def _hash(mark: Column) -> Column:
    return F.substring(mark, 2, 64)


def folded(node: Column, path: Column) -> Column:
    """The root that a node and its path lead to."""

    def up(now: Column, beside: Column) -> Column:
        left = F.startswith(beside, F.lit("<"))
        return F.sha2(F.when(left, F.concat(_hash(beside), now)).otherwise(F.concat(now, _hash(beside))), 256)

    return F.aggregate(path, node, up)


def siblings(path: Column) -> Column:
    """All siblings of a path, one after the other."""
    return F.array_join(F.transform(path, _hash), "")


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` as the leaves of their trees, with each one's place and the number of leaves, written to ``folder``."""
    ranked = ordered_offsets(rows, order, out="place", group_cols=["tree"])
    return materialize(ranked.join(ranked.groupBy("tree").agg(F.count(F.lit(1)).alias("total")), "tree"), folder)


def prove(docs: DataFrame, columns: list[str], part_col: str, id_col: str = "doc_id", claim: Column | None = None,
          levels: int = LEVELS) -> DataFrame:
    """(doc_id, leaf, claim, subroot, root, path): every row's leaf and its siblings up to the root of the dataset.

    Leaves hash ``columns``. Those of one value of ``part_col`` form a part, ordered by
    id and then by hash, so rows that repeat an id are leaves of their own. Parts are
    ordered by their value, NULL first. ``claim`` is carried along: what
    someone presents as the row's leaf, to be checked with ``folded``. An empty table gives no rows.
    """
    folder = work_dir(docs.sparkSession, "manifest-leaves")
    leaf = row_hash([F.col(f"`{c}`") for c in columns])
    # The mark before a part's name keeps NULL apart from an empty name, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("doc_id"), leaf.alias("node"), (leaf if claim is None else claim).alias("claim"))
    parts = build(_placed(rows, ["doc_id", "node"], f"{folder}/rows"), levels)
    subroots = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "node")
    whole = build(_placed(subroots, ["part"], f"{folder}/parts"), levels)
    top = whole[-1].first()
    upper = materialize(all_paths(whole, levels).select(
        F.col("part").alias("tree"), F.col("node").alias("subroot"), F.col("path").alias("upper")), f"{folder}/upper")
    return all_paths(parts, levels).join(upper, "tree").select(
        "doc_id", F.col("node").alias("leaf"), "claim", "subroot", F.lit(top and top["node"]).alias("root"), F.concat("path", "upper").alias("path"))
