"""Dimension tables: preset upserts and find-or-add resolution of names.

Names match on ``lower(rtrim(name))``. Existing rows never change id; new rows
get ids after the table's current maximum, in order of first appearance. All of
it is joins and aggregates over distinct keys, so the work grows with the
number of distinct names, not with the number of mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.functions.card_ids import count_denominator, name_key, set_code, set_key
from cardmill.operators.ordering import dense_ids, max_id


def empty_table(spark, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.CATALOG[name])


def key_ids(table: DataFrame, name_col: str = "name") -> DataFrame:
    """(key, id): the smallest id per match key of a dimension table."""
    return table.groupBy(name_key(name_col).alias("key")).agg(F.min("id").alias("id"))


def upsert_dimension(table: DataFrame, presets: DataFrame, columns: list[str]):
    """Apply preset rows (in ``preset_id`` order) as upserts on the name key.

    A preset overwrites ``name`` and ``columns`` of the matching row (smallest id
    for that key), NULLs included; an unmatched key adds a row with the next id.
    For each key only the last preset decides the values. Returns
    ``(table_after, touched)``.
    """
    payload = F.struct("preset_id", "name", *columns)
    last = presets.groupBy(name_key("name").alias("key")).agg(
        F.max(payload).alias("p"), F.min("preset_id").alias("first_preset")
    )
    targets = key_ids(table)
    matched = last.join(targets, "key", "left")
    existing = matched.where(F.col("id").isNotNull())
    fresh = dense_ids(matched.where(F.col("id").isNull()).drop("id"), ["first_preset"], max_id(table))
    cols = ["id", F.col("p.name").alias("name"), *[F.col(f"p.{c}").alias(c) for c in columns]]
    touched = existing.select(*cols).unionByName(fresh.select(*cols))
    kept = table.join(touched.select("id"), "id", "left_anti")
    after = kept.unionByName(touched.select(*table.columns))
    return after, touched.select(*table.columns)


def first_spellings(occurrences: DataFrame) -> DataFrame:
    """(key, f): per name key the first mention ``f = (seq, pos, token)``.

    A minimum over (seq, pos), so first spellings of separate batches merge by
    taking the minimum again.
    """
    return occurrences.groupBy(name_key("token").alias("key")).agg(
        F.min(F.struct("seq", "pos", "token")).alias("f")
    )


def merge_first_spellings(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("key").agg(F.min("f").alias("f"))


def new_names(table: DataFrame, firsts: DataFrame) -> DataFrame:
    """(key, seq, pos, name): keys of ``firsts`` the table lacks, with their first mention."""
    return firsts.join(key_ids(table).select("key"), "key", "left_anti").select(
        "key", F.col("f.seq").alias("seq"), F.col("f.pos").alias("pos"), F.col("f.token").alias("name")
    )


def add_missing(table: DataFrame, firsts: DataFrame, ids: DataFrame | None = None):
    """Add a row for every key of ``firsts`` the table lacks, ids in (seq, pos) order.

    ``ids`` may carry precomputed (key, id) numbers for the new keys. Returns
    ``(table_after, added)``; ``added`` has (id, name); other columns of new
    rows are NULL and existing rows never change.
    """
    new = new_names(table, firsts)
    if ids is None:
        added = dense_ids(new, ["seq", "pos"], max_id(table)).select("id", "name")
    else:
        added = new.join(ids, "key").select("id", "name")
    after = table.unionByName(added, allowMissingColumns=True).select(*table.columns)
    return after, added


def get_or_add(table: DataFrame, occurrences: DataFrame):
    """Find or add names; ``occurrences`` has (seq, pos, token), one per mention."""
    return add_missing(table, first_spellings(occurrences))


def set_occurrences(edits: DataFrame) -> DataFrame:
    """Per edit: set key, lower-cased code, set name and parsed denominator."""
    return edits.select(
        "seq",
        set_key("riot_id").alias("key"),
        F.lower(set_code("riot_id")).alias("code"),
        "set_name",
        count_denominator("riot_id").alias("denominator"),
    )


def set_state(edits: DataFrame) -> DataFrame:
    """Per set key: the first (seq, code, name) and the first non-NULL denominator.

    Both are minima over ``seq``, so states of separate batches merge by taking
    the minimum again (see ``merge_set_states``).
    """
    occ = set_occurrences(edits)
    return occ.groupBy("key").agg(
        F.min(F.struct("seq", "code", "set_name")).alias("first"),
        F.min(F.when(F.col("denominator").isNotNull(), F.struct("seq", "denominator"))).alias("denom"),
    )


def merge_set_states(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("key").agg(
        F.min("first").alias("first"), F.min("denom").alias("denom")
    )


def new_sets(sets: DataFrame, state: DataFrame) -> DataFrame:
    """(key, seq, pos, code, name, card_count_denominator) of set keys not stored yet."""
    return state.join(key_ids(sets, "code").select("key"), "key", "left_anti").select(
        "key", F.col("first.seq").alias("seq"), F.lit(0).alias("pos"), F.col("first.code").alias("code"),
        F.col("first.set_name").alias("name"), F.col("denom.denominator").alias("card_count_denominator"),
    )


def apply_set_state(sets: DataFrame, state: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Sets after resolving every edit: new sets added, missing denominators filled.

    The first name stays; a NULL denominator of the matched set (smallest id per
    code key) takes the first non-NULL one, and then never changes. ``ids`` may
    carry precomputed (key, id) numbers for the new sets.
    """
    targets = key_ids(sets, "code")
    fill = state.join(targets, "key").select("id", F.col("denom.denominator").alias("_d"))
    filled = sets.join(fill, "id", "left").withColumn(
        "card_count_denominator", F.coalesce("card_count_denominator", "_d")
    ).drop("_d")
    new = new_sets(sets, state)
    if ids is None:
        numbered = dense_ids(new, ["seq"], max_id(sets))
    else:
        numbered = new.join(ids, "key")
    added = numbered.select(
        "id", "code", "name", F.lit(None).cast("long").alias("cardmarket_id"),
        F.lit(None).cast("date").alias("release_date"), "card_count_denominator",
        F.lit(None).cast("int").alias("card_count_total"),
    )
    return filled.select(*sets.columns).unionByName(added)


def rarity_state(edits: DataFrame) -> DataFrame:
    """Per rarity key: the first (seq, spelling)."""
    return edits.groupBy(name_key("rarity").alias("key")).agg(
        F.min(F.struct("seq", "rarity")).alias("first")
    )


def merge_rarity_states(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("key").agg(F.min("first").alias("first"))


def new_rarities(rarities: DataFrame, state: DataFrame) -> DataFrame:
    """(key, seq, pos, name) of rarity keys not stored yet, with their first spelling."""
    return state.join(key_ids(rarities).select("key"), "key", "left_anti").select(
        "key", F.col("first.seq").alias("seq"), F.lit(0).alias("pos"), F.col("first.rarity").alias("name")
    )


def apply_rarity_state(rarities: DataFrame, state: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Rarities after resolving every edit: unknown names added with NULL rank."""
    new = new_rarities(rarities, state)
    numbered = dense_ids(new, ["seq"], max_id(rarities)) if ids is None else new.join(ids, "key")
    added = numbered.select("id", F.lit(None).cast("int").alias("sort_order"), "name")
    return rarities.unionByName(added, allowMissingColumns=True).select(*rarities.columns)


def presets_of(presets: DataFrame, dimension: str) -> DataFrame:
    return presets.where(F.col("dimension") == dimension)


def bootstrap_dimensions(spark, presets: DataFrame, rarities: DataFrame) -> dict:
    """Apply presets to stored rarities and to empty types, domains and keywords.

    Returns ``{dimension: (table_after, touched)}``.
    """
    start = {
        "rarities": rarities,
        "types": empty_table(spark, "types"),
        "domains": empty_table(spark, "domains"),
        "keywords": empty_table(spark, "keywords"),
    }
    return {
        dim: upsert_dimension(table, presets_of(presets, dim), schemas.DIMENSION_COLUMNS[dim])
        for dim, table in start.items()
    }
