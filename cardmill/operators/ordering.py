"""Exact positions in a global order without a single-task window.

Assigning ``AUTO_INCREMENT``-style ids "in order of first appearance" needs, for
every row, the number of rows before it in a total order. A window without
``partitionBy`` would move every row to one task. Instead rows are cut into
range buckets on the leading order column (bucket bounds from an approximate
quantile pass), each bucket is numbered in its own task, and a running total of
the per-bucket sizes (one row per bucket, so a bounded, broadcastable table) is
added. The result is exact whatever the bucket bounds; only balance depends on
the quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.session import materialize, work_dir

ROWS_PER_BUCKET = 1_000_000


def _bucketize(df: DataFrame, lead: str, buckets: int) -> DataFrame:
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.withColumn("_lead", F.col(lead).cast("double")).approxQuantile(
        "_lead", probs, 1.0 / (4 * buckets)
    )
    splits = [float("-inf")] + sorted(set(bounds)) + [float("inf")]
    b = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket", handleInvalid="keep")
    return b.transform(df.withColumn("_lead", F.col(lead).cast("double"))).drop("_lead")


def ordered_offsets(df: DataFrame, order_cols: list[str], weight: str | None = None,
                    out: str = "before", rows_per_bucket: int = ROWS_PER_BUCKET,
                    group_cols: list[str] | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (default 1) over the rows strictly before each
    row, within its group (``group_cols``; the whole frame when none).

    ``order_cols`` must order each group's rows totally. With weight 1,
    ``out + 1`` is the row's 1-based rank, so ``max_id + out + 1`` gives dense
    ids. The result is written to the shared checkpoint folder: it is computed
    once, and later plans start from it instead of repeating its lineage.
    """
    groups = list(group_cols or [])
    folder = work_dir(df.sparkSession, "ordering")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rows = materialize(df.withColumn("_w", w), f"{folder}/rows")
    buckets = max(1, -(-rows.count() // rows_per_bucket))
    preceding = (Window.unboundedPreceding, -1)
    if buckets == 1:
        # At most ``rows_per_bucket`` rows in all: a task per group numbers them.
        inside = Window.partitionBy(*groups).orderBy(*order_cols).rowsBetween(*preceding)
        result = rows.withColumn(out, F.coalesce(F.sum("_w").over(inside), F.lit(0))).drop("_w")
    else:
        # Ranges follow the columns' own order, whatever their types. They are
        # written, so that the totals and the rows see the same ranges.
        ranged = rows.repartitionByRange(buckets, *order_cols).withColumn("_bucket", F.spark_partition_id())
        ranged = materialize(ranged, f"{folder}/ranges")
        totals = ranged.groupBy(*groups, "_bucket").agg(F.sum("_w").alias("_t"))
        across = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(*preceding)
        base = totals.select(*groups, "_bucket",
                             F.coalesce(F.sum("_t").over(across), F.lit(0)).alias("_base"))
        inside = Window.partitionBy(*groups, "_bucket").orderBy(*order_cols).rowsBetween(*preceding)
        result = (
            ranged.join(base, [*groups, "_bucket"])
            .withColumn(out, F.col("_base") + F.coalesce(F.sum("_w").over(inside), F.lit(0)))
            .drop("_bucket", "_base", "_w")
        )
    return materialize(result, f"{folder}/result")


def dense_ids(df: DataFrame, order_cols: list[str], start_after, out: str = "id") -> DataFrame:
    """Number rows densely from ``start_after + 1`` in ``order_cols`` order."""
    ranked = ordered_offsets(df, order_cols, out="_before")
    return ranked.withColumn(out, (F.lit(start_after) + F.col("_before") + 1).cast("long")).drop("_before")


def dense_ids_by_group(df: DataFrame, group_col: str, order_cols: list[str], start_after: dict,
                       out: str = "id") -> DataFrame:
    """Number each group's rows densely from ``start_after[group] + 1``, all groups in one pass."""
    ranked = ordered_offsets(df, order_cols, out="_before", group_cols=[group_col])
    pairs = []
    for g, v in start_after.items():
        pairs += [F.lit(g), F.lit(int(v)).cast("long")]
    start = F.element_at(F.create_map(*pairs), F.col(group_col)) if pairs else F.lit(0).cast("long")
    return ranked.withColumn(out, (start + F.col("_before") + 1).cast("long")).drop("_before")


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest id of a table (0 when empty); a single small aggregate."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def max_ids(tables: dict, col: str = "id") -> dict:
    """Largest id of several tables (0 when empty), in one job."""
    frames = [t.agg(F.max(col).alias("m")).select(F.lit(name).alias("t"), "m") for name, t in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return {r["t"]: int(r["m"] or 0) for r in out.collect()}
