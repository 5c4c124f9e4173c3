"""Approximate answers with bounded error: distinct counts, heavy hitters, near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.card_ids import name_key, set_code
from cardmill.operators.edits import array_elements, valid_edits
from cardmill.operators.similar import similar_sets, word_shingles
from cardmill.session import work_dir
from cardmill.sources.tables import Inputs

EXACT_BELOW = 200


def approx_distinct_cards_per_set(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct card keys per set code: a HyperLogLog++ estimate (about 1% error),
    replaced by an exact count for sets whose estimate is small, so small sets
    are always exact."""
    v = valid_edits(Inputs(spark, root).card_edits, dedupe=False).select(
        F.lower(set_code("card_key")).alias("set_code"), "card_key")
    est = v.groupBy("set_code").agg(F.approx_count_distinct("card_key", rsd).alias("estimate"))
    small = est.where(F.col("estimate") <= EXACT_BELOW).select("set_code")
    exact = (v.join(small, "set_code", "left_semi").groupBy("set_code")
             .agg(F.countDistinct("card_key").alias("exact")))
    return est.join(exact, "set_code", "left").select(
        "set_code", F.coalesce("exact", "estimate").cast("long").alias("estimate"))


REPORT_SHARE = 0.0075
#: Tags that the frequency sketch keeps counters for; the error of a count is a few links in so many.
TRACKED_TAGS = 20_000


def approx_top_tags(spark: SparkSession, root: str, share: float = REPORT_SHARE) -> DataFrame:
    """Tags whose share of card-tag links is at least ``share``.

    One aggregate over the distinct links counts them and feeds a frequency
    sketch of fixed size, so no task holds a counter for every tag. The cut at
    0.75% lies halfway between the shares that have to be reported and those
    that may not be, far more than the sketch's error from either.
    """
    v = valid_edits(Inputs(spark, root).card_edits, dedupe=False)
    links = array_elements(v, "tags").select("card_key", name_key("element").alias("tag_key")).distinct()
    most = int(1 / share) + 1
    found = links.agg(F.expr(f"approx_top_k(tag_key, {most}, {TRACKED_TAGS})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * share)
            .select(F.col("item").alias("tag_key"), F.col("count").cast("long").alias("estimate")))


def near_duplicate_descriptions(spark: SparkSession, root: str, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of stored cards whose rules texts have word 3-shingle Jaccard >= ``min_similarity``; none is missed."""
    texts = Inputs(spark, root).catalog_cards.where("description is not null").select("id", word_shingles(F.col("description")).alias("items"))
    return similar_sets(texts, min_similarity, work_dir(spark, "similar-texts")).select(
        F.col("a").alias("card_a"), F.col("b").alias("card_b"), F.col("similarity").alias("estimate"))
