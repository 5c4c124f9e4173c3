"""Removal of long repeated passages with suffix arrays over shards.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else in the corpus. Each such string (a window) has an anchor: the place of its
``GRAM``-byte part with the smallest hash. Equal windows have equal anchors, so
only windows with a common anchor need comparing. Neighbouring windows of a text
with the same anchor form a stretch.

1. Stretches whose anchor occurs nowhere else hold no repeat and are dropped.
2. Stretches that are equal as a whole are repeats as a whole. One of them
   stands for all, so groups of copies shrink to one stretch before any text moves.
3. The texts of the remaining stretches are gathered in shards by anchor. A
   suffix array of the shard shows which windows start twice.

An anchor with more than ``CROWDED`` different stretches would fill a shard
alone. Its stretches are cut where their windows start at multiples of a width
before the anchor. All windows of such a cut share a longer string around the
anchor, which becomes their new anchor, and the steps above start again. At the
last width that string is the window itself, so nothing is crowded any more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.suffixes import repeated_starts
from cardmill.session import materialize, work_dir

LENGTH = 400
GRAM = 200
CROWDED = 2000
#: Windows in one cut of a stretch of a crowded anchor, from round to round.
WIDTHS = (25, 5, 1)
#: A key held by more than one in this many rows is joined by broadcast; there are fewer such keys than this.
HEAVY = 1000
#: Bytes of text in one suffix array.
SHARD = 1 << 20
#: Bytes of text whose suffixes one task sorts, shard by shard, once all cores are busy.
TASK = 32 << 20
#: Windows of a text that are anchored at once.
PIECE = 1 << 22
_ODD = 0x9E3779B97F4A7C15


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every place on, built from hashes of half the length."""
    value, width = data.astype(np.uint64) + np.uint64(1), 1
    for bit in bin(length)[3:]:
        value, width = value[:-width] * np.uint64(pow(_ODD, width, 1 << 64)) + value[width:], 2 * width
        if bit == "1":
            value, width = value[:-1] * np.uint64(_ODD) + data[width:].astype(np.uint64) + np.uint64(1), width + 1
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from every place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _anchor_order(grams: np.ndarray) -> np.ndarray:
    """Values whose minimum names the anchor: by hash, then by place, which the last 24 bits hold."""
    return grams & np.uint64(-(1 << 24) % (1 << 64)) | np.arange(len(grams), dtype=np.uint64)


def stretches(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, anchor, body): the windows of each stretch and hashes of its anchor and its whole text."""
    data, out = np.frombuffer(text, np.uint8), []
    for at in range(0, len(data) - length + 1, PIECE):
        part = data[at:at + PIECE + length - 1]
        gram = min(GRAM, length // 2)
        grams = _window_hashes(part, gram)
        anchor = _least(_anchor_order(grams), length - gram + 1) & np.uint64((1 << 24) - 1)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], len(anchor)] - 1
        out.append((first + at, last + at, grams[anchor[first]].view(np.int64)))
    if not out:
        return (np.zeros(0, np.int64),) * 4
    first, last, anchor = (np.concatenate(x) for x in zip(*out, strict=True))
    body = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (last + length).tolist(), strict=True)], np.uint64)
    return first, last, anchor, body.view(np.int64)


def cuts(part: bytes, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same for a stretch of a crowded anchor, cut into groups of at most ``width`` windows.

    Equal windows start equally far before their anchor, so they come into cuts with the same new anchor.
    """
    grams = _window_hashes(np.frombuffer(part, np.uint8), min(GRAM, length // 2))
    place, windows, out = int(_anchor_order(grams).argmin()), len(part) - length + 1, []
    for cell in range((place - windows + 1) // width, place // width + 1):
        low, high = place - (cell + 1) * width + 1, place - cell * width
        first, last = max(low, 0), min(high, windows - 1)
        out.append((first, last, xxhash.xxh3_64_intdigest(part[high:low + length], cell), xxhash.xxh3_64_intdigest(part[first:last + length])))
    return tuple(np.array(x, np.uint64).view(np.int64) for x in zip(*out, strict=True))


def _stretches_column(text: Column, length: int, width: int | None = None) -> Column:
    """The stretches of texts or, with a width, the cuts of stretches."""

    def of(texts: pa.Array) -> pa.Array:
        found = [stretches(t.as_py() or b"", length) if width is None else cuts(t.as_py(), length, width) for t in texts]
        ends = np.cumsum([0] + [len(f[0]) for f in found])
        columns = [pa.array(np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]), pa.int64()) for i in range(4)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["first", "last", "anchor", "body"]))

    return F.arrow_udf(of, "array<struct<first:bigint,last:bigint,anchor:bigint,body:bigint>>").asNondeterministic()(text)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2]


def _shard_repeats(length: int):
    """Rows (id, digest, first, text), sorted by anchor, to spans of repeats."""

    def spans(rows: list[dict]) -> Iterator[dict]:
        joined = np.concatenate([np.r_[np.frombuffer(r["part"], np.uint8).astype(np.int32), 256 + i] for i, r in enumerate(rows)])
        found, at = repeated_starts(joined, length), 0
        for r in rows:
            for a, b in zip(*_runs(found[at:at + len(r["part"]) - length + 1]), strict=True):
                yield {"id": r["id"], "digest": r["digest"], "start": r["first"] + int(a), "stop": r["first"] + int(b) - 1 + length}
            at += len(r["part"]) + 1

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, schema = [], 0, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("id"), *((n, pa.int64()) for n in ("digest", "start", "stop"))])
            for row in batch.to_pylist():
                if size > SHARD and row["anchor"] != rows[-1]["anchor"]:
                    yield pa.RecordBatch.from_pylist(list(spans(rows)), schema)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["part"])
        if rows:
            yield pa.RecordBatch.from_pylist(list(spans(rows)), schema)

    return of


def _matched(rows: DataFrame, keys: DataFrame, on: list[str], uses: str) -> DataFrame:
    """Inner join with ``keys``, which has one row per key and tells in ``uses`` how many of ``rows`` hold it.

    Rows of heavy keys stay where they are, so that no task gets them all.
    """
    least = rows.count() / HEAVY
    heavy = F.broadcast(keys.where(F.col(uses) > least))
    return rows.join(heavy, on).unionByName(rows.join(heavy, on, "left_anti").join(keys.where(F.col(uses) <= least), on))


def _compared(texts: DataFrame, length: int, crowded: int, width: int | None) -> tuple[DataFrame, DataFrame]:
    """(spans, crowded stretches) of one round over ``texts``: (id, digest, at, text), where ``at`` is the text's place in its document."""
    spark = texts.sparkSession
    found = F.inline(_stretches_column(F.col("text"), length, width))
    everything = materialize(texts.select("id", "digest", "at", found), work_dir(spark, "stretches"))
    often = materialize(everything.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), work_dir(spark, "anchors"))
    shared = materialize(_matched(everything, often, ["anchor"], "n").drop("n"), work_dir(spark, "shared-stretches"))
    place = F.struct("id", "digest", "at", "first", "last")
    bodies = materialize(shared.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place")), work_dir(spark, "bodies"))

    copied = _matched(shared, bodies.where("copies > 1").select("anchor", "body", "copies"), ["anchor", "body"], "copies").select(
        "id", "digest", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + length).alias("stop"))

    kinds = bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least")).where("kinds > 1 and least = 1")
    kinds = materialize(kinds.drop("least"), work_dir(spark, "kinds"))
    asked = _matched(bodies, kinds, ["anchor"], "kinds").select("anchor", "kinds", "place.*")
    sources = texts.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("at").alias("_at"), "text")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")) & (F.col("at") == F.col("_at"))
    part = F.substring("text", (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first") + length).cast("int"))
    # Rows that repeat both id and text come more than once here. Their stretches have copies anyway.
    parts = materialize(asked.join(sources, same).select("anchor", "kinds", "id", "digest", (F.col("at") + F.col("first")).alias("first"), part.alias("part")),
                        work_dir(spark, "parts"))

    few = parts.where(F.col("kinds") <= crowded)
    # A fixed number of tasks: sorting suffixes takes long for few bytes, so small partitions mustn't be merged.
    size = few.agg(F.sum(F.octet_length("part"))).first()[0] or 0
    few = few.repartition(2 * spark.sparkContext.defaultParallelism + size // TASK, "anchor").sortWithinPartitions("anchor")
    kind = texts.schema["id"].dataType.simpleString()
    sorted_out = few.select("anchor", "id", "digest", "first", "part").mapInArrow(
        _shard_repeats(length), f"id {kind}, digest bigint, start bigint, stop bigint")
    many = parts.where(F.col("kinds") > crowded).select("id", "digest", F.col("first").alias("at"), F.col("part").alias("text"))
    return copied.unionByName(sorted_out), many


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(id, digest, start, stop): bytes covered by repeated strings; spans may touch and overlap.

    ``docs`` has ``id``, ``digest`` (a hash of the text) and ``text`` (binary).
    """
    spans, many = _compared(docs.withColumn("at", F.lit(0).cast("long")), length, crowded, None)
    for width in WIDTHS:
        if many.isEmpty():
            break
        more, many = _compared(many, length, crowded, width)
        spans = spans.unionByName(more)
    return spans


def _cut(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int, int]:
    """(rest, removed bytes, removed runs) of a text without the given spans."""
    if not len(starts):
        return text, 0, 0
    by = np.argsort(starts)
    starts, reach = starts[by], np.maximum.accumulate(stops[by])
    new = np.r_[True, starts[1:] > reach[:-1]]
    low, high = starts[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(reach) - 1]]
    kept = [text[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(text)], strict=True)]
    return b"".join(kept), int((high - low).sum()), len(low)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   crowded: int = CROWDED) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): every text without its repeated bytes.

    ``kept`` is binary, since a cut may fall inside a character. A null text
    counts as empty. Rows with equal ids are separate documents.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    spans = repeated_spans(rows, length, crowded).groupBy("id", "digest").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    spans = spans.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "spans")

    def of(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(texts, lists, strict=True):
            pairs = found.values if found.is_valid else None
            starts, stops = (pairs.field(i).to_numpy() for i in (0, 1)) if pairs is not None else (np.zeros(0),) * 2
            out.append(_cut(t.as_py(), starts, stops))
        return pa.StructArray.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate((pa.binary(), pa.int64(), pa.int64()))],
                                          ["kept", "n_removed", "n_spans"])

    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    cut = F.arrow_udf(of, "kept binary, n_removed bigint, n_spans bigint").asNondeterministic()(F.col("text"), F.col("spans"))
    return joined.select(F.col("id").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), cut.alias("cut")).select(
        "doc_id", "cut.kept", "n_bytes", "cut.n_removed", "cut.n_spans")
