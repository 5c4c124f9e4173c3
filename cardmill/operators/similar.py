"""Exact similarity join of sets by prefix filtering.

Two sets whose Jaccard index reaches a threshold share one of their rarest items:
of n items, all but the commonest ``ceil(threshold * n) - 1``. Only sets that
share such an item are compared. Equal sets are compared once, however many rows have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.session import materialize


def word_shingles(text: Column, width: int = 3) -> Column:
    """The distinct runs of ``width`` words of a lower-cased text, sorted; shorter texts give one run of all words."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.array_join(F.slice(words, i + 1, width), " "))
    return F.array_sort(F.array_distinct(F.when(F.size(words) < width, F.array(F.array_join(words, " "))).otherwise(runs)))


def similar_sets(rows: DataFrame, threshold: float, work: str) -> DataFrame:
    """(a, b, similarity) for every pair of ids a < b whose sets have a Jaccard index of at least ``threshold``.

    ``rows`` has ``id`` (unique) and ``items``, a sorted array of distinct strings
    with at least one element; rows with null items take no part. The distinct sets and
    the rows' membership are written under ``work``.
    """
    given = rows.where("items is not null").select("id", "items")
    sets = materialize(given.groupBy("items").agg(F.min("id").alias("set_id")).withColumn("size", F.size("items")), f"{work}/sets")
    members = materialize(given.join(sets, "items").select("id", "set_id"), f"{work}/members")

    items = sets.select("set_id", "size", F.explode("items").alias("item"))
    counted = items.join(items.groupBy("item").agg(F.count(F.lit(1)).alias("n")), "item")
    ranked = counted.groupBy("set_id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "item"))).alias("ranked"))
    # The small allowance keeps products such as 0.7 * 10 from being rounded up to the next number.
    rarest = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9).cast("int") + 1
    probes = ranked.select("set_id", "size", F.explode(F.slice("ranked", F.lit(1), rarest)).alias("r")).select("set_id", "size", "r.item")
    others = probes.select(F.col("set_id").alias("other_id"), F.col("size").alias("other_size"), "item")
    close = (F.col("size") >= F.col("other_size") * threshold - 1e-9) & (F.col("other_size") >= F.col("size") * threshold - 1e-9)
    candidates = probes.join(others, "item").where((F.col("set_id") < F.col("other_id")) & close).select("set_id", "other_id").distinct()
    shared = F.size(F.array_intersect("items", "other_items"))
    alike = (candidates.join(sets.select("set_id", "items"), "set_id")
             .join(sets.select(F.col("set_id").alias("other_id"), F.col("items").alias("other_items")), "other_id")
             .select("set_id", "other_id", (shared / (F.size("items") + F.size("other_items") - shared)).alias("similarity"))
             .where(F.col("similarity") >= threshold))

    pairs = alike.unionByName(sets.select("set_id", F.col("set_id").alias("other_id"), F.lit(1.0).alias("similarity")))
    found = pairs.join(members.withColumnRenamed("id", "one"), "set_id").join(
        members.select(F.col("set_id").alias("other_id"), F.col("id").alias("two")), "other_id")
    return found.where("set_id != other_id or one < two").select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"), "similarity")
