"""Merging card revisions into stored cards, and partial-update patches.

Column policy of the card merge:

* last write wins: riot_id (its spelling), collector_number, name, rarity, set;
* last non-NULL wins, per column: energy, might, cost, power, img, thumbnail,
  description, flavor_text (the stored value counts as oldest);
* never touched: id, cardmarket_id.

The fold is expressed as per-key ``max(struct(seq, value))`` aggregates. They
are associative, commutative and idempotent, so the state of a batch, of a
stream of micro-batches or of a resumed load merges by aggregating again, and
a repeated edit changes nothing. Spark plans them as partial plus final
aggregates around one exchange, which also absorbs a hot card key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.card_ids import card_key, name_key, set_key
from cardmill.operators.dimensions import key_ids
from cardmill.operators.ordering import dense_ids, max_id

LAST_WINS = ["riot_id", "collector_number", "name", "rarity", "set_name"]
NON_NULL = ["energy", "might", "cost", "power", "img", "thumbnail", "description", "flavor_text"]
CARD_COLUMNS = [
    "id", "riot_id", "collector_number", "name", "rarity_id", "set_id", "cardmarket_id",
    "energy", "might", "cost", "power", "img", "thumbnail", "description", "flavor_text",
]


def _nn(c: str):
    return F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("seq"), F.col(c).alias("v")))).alias("nn_" + c)


def card_state(edits: DataFrame) -> DataFrame:
    """Fold valid edits (with ``card_key``) to one state row per card key."""
    return edits.groupBy("card_key").agg(
        F.min("seq").alias("first_seq"),
        F.max(F.struct("seq", *LAST_WINS)).alias("last"),
        *[_nn(c) for c in NON_NULL],
    )


def merge_card_states(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("card_key").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last").alias("last"),
        *[F.max("nn_" + c).alias("nn_" + c) for c in NON_NULL],
    )


def folded_cards(edits: DataFrame) -> DataFrame:
    """Final values per card key with no stored state (flat columns)."""
    st = card_state(edits)
    return st.select(
        "card_key", "first_seq", F.col("last.seq").alias("last_seq"),
        *[F.col("last." + c).alias(c) for c in LAST_WINS],
        *[F.col(f"nn_{c}.v").alias(c) for c in NON_NULL],
    )


def _targets(stored: DataFrame) -> DataFrame:
    return stored.groupBy(card_key("riot_id").alias("card_key")).agg(F.min("id").alias("id"))


def new_card_keys(stored: DataFrame, state: DataFrame) -> DataFrame:
    """(key, seq, pos) of card keys no stored card has, with their first seq."""
    return state.select("card_key", "first_seq").join(_targets(stored), "card_key", "left_anti").select(
        F.col("card_key").alias("key"), F.col("first_seq").alias("seq"), F.lit(0).alias("pos"))


def card_ids(stored: DataFrame, state: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(card_key, id) for every key of ``state``: the stored card with the key and
    the smallest id, else a new dense id after the largest stored id in order
    of first seq (or the (key, id) numbers given in ``ids``)."""
    known = state.select("card_key").join(_targets(stored), "card_key")
    new = new_card_keys(stored, state)
    numbered = dense_ids(new, ["seq"], max_id(stored)) if ids is None else new.join(ids, "key")
    return known.unionByName(numbered.select(F.col("key").alias("card_key"), "id"))


def merge_cards(stored: DataFrame, state: DataFrame, rarities: DataFrame, sets: DataFrame,
                new_ids: DataFrame | None = None):
    """Apply a card state to stored cards. Returns ``(cards_after, touched)``.

    ``rarities`` and ``sets`` must already hold every rarity and set the edits
    name. ``touched`` has one row per card touched by at least one edit.
    ``new_ids`` may carry precomputed (key, id) numbers for new card keys.
    """
    ids = card_ids(stored, state, new_ids)
    rl = key_ids(rarities).withColumnRenamed("key", "_rk").withColumnRenamed("id", "rarity_id")
    sl = key_ids(sets, "code").withColumnRenamed("key", "_sk").withColumnRenamed("id", "set_id")
    s = stored.select(*[F.col(c).alias("s_" + c) for c in CARD_COLUMNS])
    merged = (
        state.join(ids, "card_key")
        .withColumn("_rk", name_key("last.rarity"))
        .withColumn("_sk", set_key("last.riot_id"))
        .join(rl, "_rk", "left")
        .join(sl, "_sk", "left")
        .join(s, F.col("id") == F.col("s_id"), "left")
        .select(
            "id",
            F.col("last.riot_id").alias("riot_id"),
            F.col("last.collector_number").alias("collector_number"),
            F.col("last.name").alias("name"),
            "rarity_id",
            "set_id",
            F.col("s_cardmarket_id").alias("cardmarket_id"),
            *[F.coalesce(F.col(f"nn_{c}.v"), F.col("s_" + c)).alias(c) for c in NON_NULL],
        )
    )
    kept = stored.join(ids.select("id"), "id", "left_anti")
    return kept.select(*CARD_COLUMNS).unionByName(merged), merged
