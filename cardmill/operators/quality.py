"""Integrity audits: declared unique keys, foreign keys, lengths and ranges.

Every check returns violations as (table_name, rule, key, detail) strings; an
empty result means the table is clean. Checks are aggregates and anti joins,
one pass per rule family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.card_ids import name_key

VIOLATION_COLUMNS = ["table_name", "rule", "key", "detail"]


def _text(c: Column) -> Column:
    return c.cast("string")


def check_unique(df: DataFrame, table: str, column: str, key_expr: Column | None = None) -> DataFrame:
    """One row per value held by more than one row; NULLs never collide."""
    k = key_expr if key_expr is not None else F.col(column)
    return (
        df.select(k.alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        .select(F.lit(table).alias("table_name"), F.lit(f"unique:{column}").alias("rule"),
                _text(F.col("_k")).alias("key"), _text(F.col("_n")).alias("detail"))
    )


def check_required(df: DataFrame, table: str, column: str, row_key: str = "id") -> DataFrame:
    """One row per row whose ``column`` is NULL."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(f"required:{column}").alias("rule"),
        _text(F.col(row_key)).alias("key"), F.lit(None).cast("string").alias("detail"))


def check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame,
                      parent_key: str = "id", row_key: str = "id") -> DataFrame:
    """One row per child row whose non-NULL ``column`` matches no parent key."""
    parents = parent.select(F.col(parent_key).alias("_p")).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .join(parents, F.col(column) == F.col("_p"), "left_anti")
        .select(F.lit(table).alias("table_name"), F.lit(f"fk:{column}").alias("rule"),
                _text(F.col(row_key)).alias("key"), _text(F.col(column)).alias("detail"))
    )


def check_columns(df: DataFrame, table: str, lengths: dict, ranges: dict,
                  row_key: str = "id") -> DataFrame:
    """Length and integer-range rules in one pass: each row emits its violations."""
    checks = []
    for col, limit in lengths.items():
        checks.append(F.when(F.length(col) > limit, F.struct(
            F.lit(f"length:{col}").alias("rule"), _text(F.length(col)).alias("detail"))))
    for col, (lo, hi) in ranges.items():
        checks.append(F.when(~F.col(col).between(lo, hi), F.struct(
            F.lit(f"range:{col}").alias("rule"), _text(F.col(col)).alias("detail"))))
    return (
        df.select(_text(F.col(row_key)).alias("key"),
                  F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
        .select(F.lit(table).alias("table_name"), "v.rule", "key", "v.detail")
    )


def broken_rules(df: DataFrame, table: str, required: list[str], conditions: dict[str, str], row_key: str = "id") -> DataFrame:
    """(table_name, rule, key): required columns that are NULL and conditions that don't hold, in one pass.

    ``conditions`` maps the name of a rule to SQL over the row's columns. A
    condition that NULLs leave neither true nor false counts as held.
    """
    bad = [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in required]
    bad += [F.when(~F.coalesce(F.expr(sql), F.lit(True)), F.lit(name)) for name, sql in conditions.items()]
    return df.select(F.lit(table).alias("table_name"), F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *bad))).alias("rule"),
                     _text(F.col(row_key)).alias("key"))


CARD_LENGTHS = {"riot_id": 255, "name": 255, "img": 255, "thumbnail": 255,
                "description": 1000, "flavor_text": 1000}
STAT_RANGE = (-128, 127)
CARD_RANGES = {c: STAT_RANGE for c in ["energy", "might", "cost", "power"]}
SET_LENGTHS = {"code": 8, "name": 255}
SET_RANGES = {"card_count_denominator": (0, 65535), "card_count_total": (0, 65535)}
RARITY_LENGTHS = {"name": 32}
RARITY_RANGES = {"sort_order": (0, 255)}


def audit_catalog(cards: DataFrame, sets: DataFrame, rarities: DataFrame) -> DataFrame:
    """Every violation of the stored catalogue's declared constraints."""
    nk = name_key
    parts = [
        check_unique(cards, "cards", "id"),
        check_unique(cards, "cards", "riot_id", nk("riot_id")),
        check_unique(cards, "cards", "cardmarket_id"),
        check_unique(sets, "sets", "id"),
        check_unique(sets, "sets", "code", nk("code")),
        check_unique(sets, "sets", "name", nk("name")),
        check_unique(sets, "sets", "cardmarket_id"),
        check_unique(rarities, "rarities", "id"),
        check_unique(rarities, "rarities", "name", nk("name")),
        check_unique(rarities, "rarities", "sort_order"),
        check_foreign_key(cards, "cards", "rarity_id", rarities),
        check_foreign_key(cards, "cards", "set_id", sets),
        check_columns(cards, "cards", CARD_LENGTHS, CARD_RANGES),
        check_columns(sets, "sets", SET_LENGTHS, SET_RANGES),
        check_columns(rarities, "rarities", RARITY_LENGTHS, RARITY_RANGES),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_sort_order(tables: dict) -> DataFrame:
    """(dimension, id, name) of ranked dimension rows whose sort_order is NULL."""
    frames = [
        tables[d].where(F.col("sort_order").isNull()).select(
            F.lit(d).alias("dimension"), "id", "name")
        for d in ["types", "rarities", "domains"]
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def bridge_orphans(links: DataFrame, cards: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Links whose card or dimension row doesn't exist, once per distinct pair of a link table.

    ``links`` has ``card_id``, ``dimension`` and ``dimension_id``; ``dimensions`` holds a table with an
    ``id`` for each dimension.
    """
    known = None
    for name, table in dimensions.items():
        ids = table.select(F.lit(name).alias("dimension"), F.col("id").alias("dimension_id"))
        known = ids if known is None else known.unionByName(ids)
    pairs = links.where(F.col("dimension_id").isNotNull()).groupBy("dimension", "card_id", "dimension_id").agg(
        F.count(F.lit(1)).alias("link_rows"))
    card_ids = cards.select(F.col("id").alias("card_id"), F.lit(True).alias("_card")).distinct()
    found = (pairs.join(card_ids, "card_id", "left")
             .join(known.distinct().withColumn("_row", F.lit(True)), ["dimension", "dimension_id"], "left"))
    return found.where("_card is null or _row is null").select(
        F.concat(F.lit("card_"), "dimension").alias("table_name"), "card_id", "dimension_id",
        F.col("_card").isNull().alias("card_missing"), F.col("_row").isNull().alias("dimension_missing"), "link_rows")
