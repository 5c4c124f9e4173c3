"""Near-duplicate texts by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits. Two texts are linked if their fingerprints differ in
at most ``max_bits`` bits. The bits are cut into so few segments
(``max_bits // 2 + 1``) that two linked fingerprints differ by at most one bit
in at least one segment. Every distinct fingerprint is indexed under each of
its segments with one bit blanked out; linked fingerprints then share an index
key, an equality join finds them and the full distance is checked.

Copies share one fingerprint and are folded before anything is indexed. A key
shared by more than ``CROWDED`` fingerprints would give too many pairs; its
members are linked exactly through the values one bit away from them instead
(two values within two bits have such a value in common), which costs a fixed
number of rows per fingerprint.

Every fingerprint turns into 64 index keys, which Spark's size estimates don't
foresee, and tables of fingerprints and groups are much larger in memory than
as files. Joins with them are therefore merge joins by hint: as broadcasts they
would fill the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.operators.components import component_roots
from cardmill.session import materialize, work_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Members of an index key up to which its pairs are compared one by one.
CROWDED = 32
#: Shingles whose bits are counted at once, which bounds the memory of long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of the word shingles of ``text``; 0 if it has no word.

    Words are separated by ASCII white space and A-Z are lowered. A bit is set
    if more than half of the shingle hashes have it set. Repeats count.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array([digest(line[a:b], SEED) for a, b in
                           zip(starts[at:at + BLOCK], stops[at:at + BLOCK], strict=True)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(of, "long").asNondeterministic()(text.cast("binary"))


def _segment_keys(value: Column, max_bits: int) -> Column:
    """An array of index keys: each segment with one of its bits blanked, tagged by the blanked bit."""
    parts = max_bits // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    keys = []
    for low, high in zip(edges, edges[1:], strict=False):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            kept = value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
            keys.append(F.struct(F.lit(bit).cast("byte").alias("blank"), kept.alias("rest")))
    return F.array(*keys)


def _neighbours(value: Column) -> Column:
    """The value itself and the 64 values one bit away."""
    flips = [1 << b for b in range(63)] + [-(1 << 63)]
    return F.array(value, *(value.bitwiseXOR(F.lit(f)) for f in flips))


def links(values: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """(src, dst): edges between distinct fingerprints that connect the same groups as all links do.

    ``values`` has one row per distinct fingerprint, in column ``fp``.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("links are exact for distances of 0 to 2 bits")
    indexed = values.select("fp", F.explode(_segment_keys(F.col("fp"), max_bits)).alias("key")).select("fp", "key.*")
    sizes = indexed.groupBy("blank", "rest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = materialize(indexed.join(sizes.hint("merge"), ["blank", "rest"]), work_dir(values.sparkSession, "simhash-keys"))
    few = shared.where(F.col("n") <= crowded)
    pairs = (few.withColumnRenamed("fp", "src").join(few.select("blank", "rest", F.col("fp").alias("dst")).hint("merge"), ["blank", "rest"])
             .where((F.col("src") > F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
             .select("src", "dst"))
    if max_bits < 2:
        return pairs.distinct()
    many = (shared.where(F.col("n") > crowded).select("fp").distinct()
            .select("fp", F.explode(_neighbours(F.col("fp"))).alias("centre")))
    lowest = many.groupBy("centre").agg(F.min("fp").alias("dst"), F.max("fp").alias("top")).where("dst < top")
    stars = many.join(lowest.hint("merge"), "centre").where("fp > dst").select(F.col("fp").alias("src"), "dst")
    return pairs.unionByName(stars).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """One narrow row per document (doc_id, digest of the text, fp), and (fp, component, component_id) per fingerprint."""
    spark = docs.sparkSession
    text = F.col(text_col)
    marked = materialize(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("digest"),
                                     fingerprint_column(text, shingle_words).alias("fp")), work_dir(spark, "simhash"))
    classes = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), work_dir(spark, "simhash-classes"))
    roots = component_roots(links(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = classes.join(roots.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked, rooted.join(named.hint("merge"), "component").select("fp", "component", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id): one row per input row with the smallest id of its group.

    A null text counts as empty; texts without a word have fingerprint 0 and are
    linked like any other. Rows with equal ids stay separate rows of one group.
    A null id never names a group unless all ids of the group are null.
    """
    marked, groups = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    return marked.join(groups.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, null ids last.

    Rows are told apart by id and text, so different texts under one id, or
    without any, are judged each by its own group. Of rows equal in both, one stays.
    What goes is decided on narrow rows; the texts are then filtered once.
    """
    marked, groups = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    rows = materialize(marked.join(groups.hint("merge"), "fp").groupBy("component", row.alias("row")).agg(F.count(F.lit(1)).alias("copies")),
                       work_dir(docs.sparkSession, "simhash-rows"))
    first = rows.groupBy("component").agg(F.min("row").alias("first"))
    judged = materialize(rows.join(first.hint("merge"), "component").withColumn("stays", F.col("row") == F.col("first"))
                         .where("not stays or copies > 1").select("row.doc_id", "row.digest", "stays"),
                         work_dir(docs.sparkSession, "simhash-judged"))
    same = docs[id_col].eqNullSafe(judged["doc_id"]) & (F.xxhash64(docs[text_col]) == judged["digest"])
    kept, repeated = docs.join(judged.hint("merge"), same, "left_anti"), judged.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated.hint("merge"), same, "left_semi").dropDuplicates([id_col, text_col]))
