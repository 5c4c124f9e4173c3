"""Repair of a stored catalogue whose declared keys don't hold.

Cards stored more than once are merged, their links follow them, and rows that
point at nothing are set aside with the reason. Everything else stays as it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.card_ids import card_key
from cardmill.operators.links import BRIDGE_ID
from cardmill.operators.merge import CARD_COLUMNS, NON_NULL
from cardmill.session import materialize

LAST_WINS = ["riot_id", "collector_number", "name", "rarity_id", "set_id"]


@dataclass
class Repair:
    """The repaired tables and what became of the rest.

    ``merged`` maps the ids of merged cards (``card_id``) to the id that stayed (``merged_into``).
    """

    tables: dict[str, DataFrame]
    merged: DataFrame
    cards_set_aside: DataFrame
    links_set_aside: DataFrame


def merge_repeated_cards(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cards, ids): one row per card key, and (card_id, kept_id) for every stored row.

    Rows merge in id order. The smallest id and its marketplace id stay; the last
    row decides riot id, collector number, name, rarity and set, the last
    non-NULL value every other column. Cards without a riot id have no copies.
    """
    key = F.coalesce(F.concat(F.lit("="), card_key("riot_id")), F.concat(F.lit("#"), F.col("id").cast("string")))
    keyed = cards.withColumn("_key", key)
    filled = [F.max(F.when(F.col(c).isNotNull(), F.struct("id", F.col(c).alias("v")))).alias(f"_{c}") for c in NON_NULL]
    folded = keyed.groupBy("_key").agg(
        F.min(F.struct("id", "cardmarket_id")).alias("_first"), F.max(F.struct("id", *LAST_WINS)).alias("_last"), *filled)
    values = {"id": "_first.id", "cardmarket_id": "_first.cardmarket_id", **{c: f"_last.{c}" for c in LAST_WINS},
              **{c: f"_{c}.v" for c in NON_NULL}}
    merged = folded.select("_key", *[F.col(values[c]).alias(c) for c in CARD_COLUMNS])
    ids = keyed.select("_key", F.col("id").alias("card_id")).join(merged.select("_key", F.col("id").alias("kept_id")), "_key")
    return merged.drop("_key"), ids.drop("_key")


def _known(table: DataFrame, column: str, flag: str) -> DataFrame:
    return table.select(F.col("id").alias(column)).distinct().withColumn(flag, F.lit(True))


def repair_catalog(tables: dict[str, DataFrame], work: str) -> Repair:
    """Merge repeated cards, move their links and set dangling rows aside.

    ``tables`` maps the names of all catalogue tables to DataFrames. Cards whose
    rarity or set doesn't exist are set aside, and so are links to a card that
    isn't left or to a missing dimension row. Repairing a repaired catalogue
    changes nothing. Intermediate results are written under ``work``.
    """
    merged, ids = merge_repeated_cards(tables["cards"])
    judged = materialize(
        merged.join(_known(tables["rarities"], "rarity_id", "_rarity"), "rarity_id", "left")
        .join(_known(tables["sets"], "set_id", "_set"), "set_id", "left")
        .withColumn("reason", F.when(F.col("_rarity").isNull(), "no such rarity").when(F.col("_set").isNull(), "no such set"))
        .select(*CARD_COLUMNS, "reason"), f"{work}/cards")
    ids = materialize(ids, f"{work}/ids")
    cards = judged.where("reason is null").drop("reason")

    links, rows = [], []
    for dimension, column in BRIDGE_ID.items():
        name = F.lit(dimension).alias("dimension")
        links.append(tables[f"card_{dimension}"].select(name, "card_id", F.col(column).alias("dimension_id")))
        rows.append(tables[dimension].select(name, F.col("id").alias("dimension_id")))
    union = DataFrame.unionByName
    moved = (reduce(union, links).join(ids, "card_id", "left")
             .select("dimension", F.coalesce("kept_id", "card_id").alias("card_id"), "dimension_id").distinct())
    found = materialize(
        moved.join(_known(cards, "card_id", "_card"), "card_id", "left")
        .join(reduce(union, rows).distinct().withColumn("_row", F.lit(True)), ["dimension", "dimension_id"], "left")
        .select("dimension", "card_id", "dimension_id",
                F.when(F.col("_card").isNull(), "no such card").when(F.col("_row").isNull(), "no such row").alias("reason")),
        f"{work}/links")
    repaired = dict(tables, cards=cards)
    for dimension, column in BRIDGE_ID.items():
        repaired[f"card_{dimension}"] = found.where((F.col("dimension") == dimension) & F.col("reason").isNull()).select(
            "card_id", F.col("dimension_id").alias(column))
    return Repair(repaired, ids.where("card_id != kept_id").withColumnRenamed("kept_id", "merged_into"),
                  judged.where("reason is not null"), found.where("reason is not null"))
