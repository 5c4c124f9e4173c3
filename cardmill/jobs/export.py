"""Publishing the stored catalogue in the nested form of the content feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.operators.links import BRIDGE_ID
from cardmill.schemas import CONTENT_DOCS
from cardmill.session import materialize, work_dir
from cardmill.sources.tables import stored_tables

COPIED = ["energy", "might", "cost", "power", "img", "thumbnail", "description", "flavor_text"]


def linked_names(tables: dict[str, DataFrame]) -> DataFrame:
    """(card_id, types, domains, artists, tags, keywords): the names linked to each card, in order of their ids.

    Links to missing rows and rows without a name give nothing.
    """
    links, rows = [], []
    for dimension, column in BRIDGE_ID.items():
        name = F.lit(dimension).alias("dimension")
        links.append(tables[f"card_{dimension}"].select(name, "card_id", F.col(column).alias("id")))
        rows.append(tables[dimension].select(name, "id", "name").where("name is not null"))
    union = DataFrame.unionByName
    named = reduce(union, links).distinct().join(reduce(union, rows), ["dimension", "id"])
    lists = [F.transform(F.sort_array(F.collect_list(F.when(F.col("dimension") == d, F.struct("id", "name")))), lambda x: x["name"]).alias(d)
             for d in BRIDGE_ID]
    return named.groupBy("card_id").agg(*lists)


def feed_documents(cards: DataFrame) -> DataFrame:
    """One content document per set, with its cards in order of position."""
    card = F.struct(
        F.col("riot_id").alias("id"), F.col("collector_number").alias("collectorNumber"), F.col("set_code").alias("set"), "name", "description",
        F.col("type_text").alias("type"), "rarity", F.col("domain_text").alias("faction"), F.struct("energy", "might", "cost", "power").alias("stats"),
        "keywords", F.struct(F.col("thumbnail").alias("thumbnailURL"), F.col("img").alias("fullURL"), F.col("artist_text").alias("artist")).alias("art"),
        F.col("flavor_text").alias("flavorText"), "tags")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("position", card.alias("card")))), lambda x: x["card"])
    sets = cards.groupBy("set_id", "set_code", "set_name").agg(ordered.alias("cards"))
    content = F.array(F.struct(F.col("set_code").alias("id"), F.col("set_name").alias("name"), "cards")).alias("sets")
    none = F.lit(None).cast("string")
    return sets.select(F.col("set_id").alias("doc_id"), none.alias("game"), none.alias("version"), none.alias("lastUpdates"), content).to(CONTENT_DOCS)


def export_content_feed(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Every stored card with its set, rarity and linked names written out.

    The cards are also written to ``<out_path>/documents``, one JSON file per set in
    the content feed's form; reading these gives the same values again. Cards
    whose set doesn't exist are left out and listed in ``<out_path>/without_set``.
    """
    tables, out = stored_tables(spark, root), out_path or work_dir(spark, "content-export")
    sets = tables["sets"].select(F.col("id").alias("set_id"), F.col("code").alias("set_code"), F.col("name").alias("set_name"))
    rarities = tables["rarities"].select(F.col("id").alias("rarity_id"), F.col("name").alias("rarity"))
    cards = tables["cards"].withColumnRenamed("id", "card_id")
    cards.join(sets, "set_id", "left_anti").write.parquet(f"{out}/without_set")
    place = F.row_number().over(Window.partitionBy("set_id").orderBy("collector_number", "card_id"))
    none = F.array().cast("array<string>")
    found = (cards.join(sets, "set_id").join(rarities, "rarity_id", "left").join(linked_names(tables), "card_id", "left")
             .withColumn("position", place))
    texts = {"type_text": ("types", ","), "domain_text": ("domains", ","), "artist_text": ("artists", " & ")}
    found = materialize(found.select(
        "set_id", "card_id", "set_code", "set_name", "position", "riot_id", "collector_number", "name", "rarity",
        *(F.when(F.size(c) > 0, F.array_join(c, by)).alias(n) for n, (c, by) in texts.items()), *COPIED,
        *(F.coalesce(c, none).alias(c) for c in ("tags", "keywords"))), f"{out}/cards")
    feed_documents(found).write.option("maxRecordsPerFile", 1).json(f"{out}/documents")
    return found.drop("set_id")
