"""Running aggregates per key in seq order, balanced when one key is huge.

A running "value so far" per card (the merged state before each edit, the
latest edit time so far, the next change) is a window partitioned by card. If
one card holds a large share of all edits, that window is one task. Here the
seq axis is cut into global range chunks; each (key, chunk) segment is
scanned in its own window, and what earlier (or later) segments of the same
key contribute is carried in from a window over per-segment summaries, which
has at most one row per chunk and key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardmill.operators.ordering import _bucketize
from cardmill.session import checkpoint_root

ROWS_PER_CHUNK = 1_000_000


def _combine(how: str, a: Column, b: Column) -> Column:
    return F.greatest(a, b) if how == "max" else F.least(a, b)


def _agg(how: str, c: Column) -> Column:
    return F.max(c) if how == "max" else F.min(c)


def _others(keys: list[str], order: str, frame: str) -> WindowSpec:
    """The rows of the same keys strictly before or after a row.

    Those after it are read backwards: Spark extends a frame that starts at the
    first row, but computes one that ends at the last row anew for every row.
    """
    towards = F.asc(order) if frame == "preceding" else F.desc(order)
    return Window.partitionBy(*keys).orderBy(towards).rowsBetween(Window.unboundedPreceding, -1)


def scan(df: DataFrame, key: str, seq: str, exprs: dict, how: str = "max",
         frame: str = "preceding", rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add, for each name in ``exprs``, the max (or min) of its expression over the
    rows of the same ``key`` strictly before (``preceding``) or strictly after
    (``following``) the row in ``seq`` order. ``seq`` must be unique per key.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.count()
    chunks = max(1, -(-n // rows_per_chunk))
    b = _bucketize(cached, seq, chunks).withColumnRenamed("_bucket", "_chunk")
    for name, e in exprs.items():
        b = b.withColumn("_e_" + name, e)
    seg = b.groupBy(key, "_chunk").agg(*[_agg(how, F.col("_e_" + n)).alias("_s_" + n) for n in exprs])
    across, within = _others([key], "_chunk", frame), _others([key, "_chunk"], seq, frame)
    carry = seg.select(key, "_chunk", *[_agg(how, F.col("_s_" + n)).over(across).alias("_c_" + n) for n in exprs])
    out = b.join(carry, [key, "_chunk"])
    for name in exprs:
        out = out.withColumn(name, _combine(how, _agg(how, F.col("_e_" + name)).over(within), F.col("_c_" + name)))
    # The result is checkpointed to the shared checkpoint folder, so the cached
    # input can be released and later stages start from the written result.
    result = out.drop("_chunk", *["_e_" + n for n in exprs], *["_c_" + n for n in exprs]).checkpoint(eager=True)
    cached.unpersist()
    return result
