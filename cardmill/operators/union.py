"""Merge of two catalogues that were loaded separately.

Rows that carry the same key are one: cards by riot id, sets by code, everything
else by name. The stored catalogue keeps its ids; what the other one adds gets
new ids, and all its references and links follow.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.card_ids import name_key
from cardmill.operators.dimensions import key_ids
from cardmill.operators.links import BRIDGE_ID
from cardmill.operators.merge import CARD_COLUMNS, NON_NULL
from cardmill.operators.ordering import dense_ids_by_group, max_ids
from cardmill.session import materialize

KEY_COLUMN = {"cards": "riot_id", "sets": "code", **dict.fromkeys(["rarities", *BRIDGE_ID], "name")}
REFERENCES = {"rarities": "rarity_id", "sets": "set_id"}


@dataclass
class Union:
    """The merged tables, and (table_name, other_id, id): which row of the other catalogue became which."""

    tables: dict[str, DataFrame]
    ids: DataFrame


def _distinct_rows(other: dict[str, DataFrame], name: str) -> DataFrame:
    """(key, row, unused): per key the row with the smallest id; ``unused`` is 1 for rarities and sets without a card."""
    rows = other[name].withColumn("key", name_key(KEY_COLUMN[name])).where("key is not null")
    unused = F.lit(0)
    if name in REFERENCES:
        used = other["cards"].select(F.col(REFERENCES[name]).alias("id")).distinct().withColumn("_used", F.lit(0))
        rows, unused = rows.join(used, "id", "left"), F.coalesce("_used", F.lit(1))
    return rows.groupBy("key").agg(F.min(F.struct(*other[name].columns)).alias("row"), F.min(unused).alias("unused"))


def _with_ids_of(ids: DataFrame, name: str, column: str, out: str) -> DataFrame:
    """The id map of one table, from ``column`` in the other catalogue to ``out`` in the merged one."""
    return ids.where(F.col("table_name") == name).select(F.col("other_id").alias(column), F.col("id").alias(out))


def _merged_cards(stored: DataFrame, theirs: DataFrame, ids: DataFrame) -> DataFrame:
    moved = (theirs.select("row.*").withColumnRenamed("id", "other_id")
             .join(_with_ids_of(ids, "cards", "other_id", "id"), "other_id")
             .join(_with_ids_of(ids, "rarities", "rarity_id", "_rarity"), "rarity_id", "left")
             .join(_with_ids_of(ids, "sets", "set_id", "_set"), "set_id", "left")
             .select("id", "riot_id", "collector_number", "name", F.col("_rarity").alias("rarity_id"), F.col("_set").alias("set_id"), *NON_NULL))
    new = moved.select("id", F.struct(*moved.columns[1:]).alias("new"))
    old = stored.select("id", F.struct(*CARD_COLUMNS[1:]).alias("old"))

    def value(column: str):
        if column == "cardmarket_id":
            return F.col("old.cardmarket_id")
        if column in ("riot_id", "collector_number", "name"):
            return F.when(F.col("new").isNotNull(), F.col(f"new.{column}")).otherwise(F.col(f"old.{column}"))
        return F.coalesce(f"new.{column}", f"old.{column}")

    return old.join(new, "id", "full").select("id", *[value(c).alias(c) for c in CARD_COLUMNS[1:]])


def merge_catalogs(stored: dict[str, DataFrame], other: dict[str, DataFrame], work: str) -> Union:
    """Merge the catalogue ``other`` into ``stored``; both map the names of all catalogue tables to DataFrames.

    Keys match without case and trailing spaces; of several stored rows with one
    key the smallest id matches. A matched card takes the other's riot id, number,
    name, rarity and set, and its other values where they aren't NULL; it keeps its
    id and marketplace id. Matched rows of other tables stay as they are. Missing
    rows get ids after the table's largest, in the order of their keys; rarities
    and sets that no card of the other catalogue has come last. Links are united.
    Rows of the other catalogue without a key can't be told from stored ones and
    stay out, with their links. Merging again changes nothing.

    New rows of all tables are numbered in one pass. The id map is written under ``work``.
    """
    rows = {name: _distinct_rows(other, name) for name in KEY_COLUMN}
    known = {name: key_ids(stored[name], column) for name, column in KEY_COLUMN.items()}
    union = DataFrame.unionByName
    missing = reduce(union, (rows[n].join(known[n], "key", "left_anti").select(F.lit(n).alias("table_name"), "unused", "key") for n in rows))
    added = dense_ids_by_group(missing, "table_name", ["unused", "key"], max_ids({n: stored[n] for n in rows})).select("table_name", "key", "id")
    all_ids = reduce(union, (known[n].select(F.lit(n).alias("table_name"), "key", "id") for n in rows), added)
    theirs = reduce(union, (other[n].select(F.lit(n).alias("table_name"), name_key(c).alias("key"), F.col("id").alias("other_id"))
                            for n, c in KEY_COLUMN.items()))
    ids = materialize(theirs.join(all_ids, ["table_name", "key"]).select("table_name", "other_id", "id"), f"{work}/ids")

    tables = dict(stored, cards=_merged_cards(stored["cards"], rows["cards"], ids))
    for name in rows.keys() - {"cards"}:
        new = added.where(F.col("table_name") == name).select("key", F.col("id").alias("_id")).join(rows[name], "key")
        tables[name] = stored[name].unionByName(new.select(F.col("_id").alias("id"), *[f"row.{c}" for c in stored[name].columns if c != "id"]))
    for name, column in BRIDGE_ID.items():
        moved = (other[f"card_{name}"].join(_with_ids_of(ids, "cards", "card_id", "_card"), "card_id")
                 .join(_with_ids_of(ids, name, column, "_row"), column)
                 .select(F.col("_card").alias("card_id"), F.col("_row").alias(column)))
        tables[f"card_{name}"] = stored[f"card_{name}"].unionByName(moved).distinct()
    return Union(tables, ids)
