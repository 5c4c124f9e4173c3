"""Many-to-many links between cards and list-valued attributes.

Type and domain lists split on ``,`` and are lower-cased; artist credits split
on ``' & '`` (so ``R&D Studio`` stays whole) and keep case; tags and keywords
come as arrays. Links only accumulate: every valid edit adds its links, even
when a later edit of the same card names other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.card_ids import name_key
from cardmill.operators.dimensions import first_spellings, key_ids, merge_first_spellings
from cardmill.operators.edits import array_elements, list_tokens

LIST_DIMENSIONS = ["types", "domains", "artists", "tags", "keywords"]
BRIDGE_ID = {
    "types": "type_id", "domains": "domain_id", "artists": "artist_id",
    "tags": "tag_id", "keywords": "keyword_id",
}


def mentions(edits: DataFrame, dimension: str) -> DataFrame:
    """(seq, card_key, pos, token): every mention of a ``dimension`` name in valid edits."""
    if dimension == "types":
        return list_tokens(edits, "type_text", ",", lower=True)
    if dimension == "domains":
        return list_tokens(edits, "domain_text", ",", lower=True)
    if dimension == "artists":
        return list_tokens(edits, "artist_text", " & ", lower=False)
    if dimension == "tags":
        return array_elements(edits, "tags").withColumnRenamed("element", "token")
    if dimension == "keywords":
        return (
            array_elements(edits, "keywords").where(F.col("element") != "")
            .withColumnRenamed("element", "token")
        )
    raise ValueError(dimension)


def link_state(edits: DataFrame, dimension: str):
    """(links, firsts): distinct (card_key, key) pairs and first spellings per key."""
    m = mentions(edits, dimension)
    links = m.select("card_key", name_key("token").alias("key")).distinct()
    return links, first_spellings(m)


def merge_link_states(a, b):
    return a[0].unionByName(b[0]).distinct(), merge_first_spellings(a[1], b[1])


def card_key_ids(cards: DataFrame) -> DataFrame:
    """(card_key, card_id): the card each key's links attach to (smallest id per key)."""
    return key_ids(cards, "riot_id").select(F.col("key").alias("card_key"), F.col("id").alias("card_id"))


def bridge(links: DataFrame, card_ids: DataFrame, table: DataFrame, id_name: str) -> DataFrame:
    """(card_id, <id_name>) rows for (card_key, key) links; ``card_ids`` from ``card_key_ids``."""
    ck = card_ids
    dk = key_ids(table).select("key", F.col("id").alias(id_name))
    return links.join(ck, "card_key").join(dk, "key").select("card_id", id_name).distinct()


def named_links(links: DataFrame, firsts: DataFrame, name_col: str) -> DataFrame:
    """(card_key, <name_col>) with each key shown by its first spelling."""
    return links.join(firsts, "key").select("card_key", F.col("f.token").alias(name_col))


def insert_card_tag(edits: DataFrame) -> DataFrame:
    """One row per tag occurrence, flagged when it adds a new (card, tag) link.

    The first occurrence per pair comes from an aggregate joined back on the
    pair; a pair holding a large share of rows is split by AQE's skew join.
    """
    el = array_elements(edits, "tags").withColumn("tag_key", name_key("element"))
    firsts = el.groupBy("card_key", "tag_key").agg(F.min(F.struct("seq", "pos")).alias("f"))
    return el.join(firsts, ["card_key", "tag_key"]).select(
        "seq", F.col("pos").alias("position"), "card_key", "tag_key",
        (F.struct("seq", "pos") == F.col("f")).alias("got_inserted"),
    )
