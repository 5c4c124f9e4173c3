"""Grouping jobs built on connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.components import connected_components, star_edges
from cardmill.operators.edits import valid_edits
from cardmill.operators.links import mentions
from cardmill.functions.card_ids import name_key
from cardmill.sources.tables import Inputs


def printing_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stored cards grouped into printings of one card: shared product, metacard or name."""
    inp = Inputs(spark, root)
    cards = inp.catalog_cards.select(F.col("id").alias("node"), "cardmarket_id",
                                     F.lower(F.trim("name")).alias("name_key"))
    metacards = (inp.product_pages.select(F.explode("products").alias("e"))
                 .select(F.col("e.idProduct").alias("cardmarket_id"), F.col("e.idMetacard").alias("metacard"))
                 .where(F.col("metacard").isNotNull() & F.col("cardmarket_id").isNotNull()).distinct())
    by_meta = cards.join(metacards, "cardmarket_id")
    edges = (star_edges(cards, "cardmarket_id", "node")
             .unionByName(star_edges(cards, "name_key", "node"))
             .unionByName(star_edges(by_meta, "metacard", "node")))
    cc = connected_components(cards.select("node"), edges)
    return cc.select(F.col("node").alias("card_id"), F.col("component").alias("cluster_id"), "size")


def artist_collab_components(spark: SparkSession, root: str) -> DataFrame:
    """Artists grouped by shared credits on one card edit, transitively."""
    v = valid_edits(Inputs(spark, root).card_edits, dedupe=False)
    credits = mentions(v, "artists").select("seq", name_key("token").alias("node"))
    cc = connected_components(credits.select("node"), star_edges(credits, "seq", "node"))
    return cc.select(F.col("node").alias("artist_key"), "component", "size")
