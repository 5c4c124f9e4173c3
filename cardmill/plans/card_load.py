"""Loading card revisions into a catalogue.

A load has two halves:

* ``edit_state`` folds valid revisions into per-key states (cards, rarities,
  sets and the five list dimensions). States merge associatively and
  idempotently, so one batch, many committed batches, a cut-off prefix of the
  log or a stream of micro-batches all reach the same state.
* ``build_catalog`` applies a state to a stored catalogue: it adds missing
  dimension rows and cards with dense ids in order of first seq, merges card
  columns under the column policy and accumulates the bridge tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.functions.card_ids import name_key
from cardmill.operators import dimensions as dims
from cardmill.operators.dimensions import (
    empty_table, merge_rarity_states, merge_set_states, rarity_state, set_state,
)
from cardmill.operators.edits import rejected_edits, valid_edits
from cardmill.operators.links import (
    BRIDGE_ID, LIST_DIMENSIONS, bridge, card_key_ids, link_state, merge_link_states,
)
from cardmill.operators.merge import card_state, merge_card_states, merge_cards, new_card_keys
from cardmill.operators.ordering import dense_ids_by_group, max_ids
from cardmill.operators.quality import check_unique
from cardmill.session import materialize
from cardmill.sources.catalog_io import metadata_frame, read_catalog, write_catalog

STATE_TABLES = ["cards", "rarities", "sets"] + [
    f"{d}_{part}" for d in LIST_DIMENSIONS for part in ("links", "names")
]


#: The columns of an edit that decide what it adds to each table but the cards.
NAMED_BY = {
    "rarities": ["rarity"], "sets": ["riot_id", "set_name"],
    "types": ["card_key", "type_text"], "domains": ["card_key", "domain_text"], "artists": ["card_key", "artist_text"],
    "tags": ["card_key", "tags"], "keywords": ["card_key", "keywords"],
}


def first_namings(edits: DataFrame, folder: str) -> dict:
    """Per table of ``NAMED_BY``, the different values of its columns, each with the first ``seq`` that has them.

    The states keep distinct links and what was named first, so these rows fold
    to the same states as all edits. One pass over ``edits`` finds them for every
    table; they are written to ``folder``.
    """
    columns = list(dict.fromkeys(c for used in NAMED_BY.values() for c in used))
    found = edits.groupingSets(list(NAMED_BY.values()), *columns).agg(
        F.min("seq").alias("seq"), *(F.grouping(used[-1]).alias(f"not_{table}") for table, used in NAMED_BY.items()))
    found = materialize(found, f"{folder}/first_namings")
    return {table: found.where(F.col(f"not_{table}") == 0) for table in NAMED_BY}


def edit_state(edits: DataFrame, folder: str | None = None) -> dict:
    """Fold valid edits (with ``card_key``) into mergeable per-key states.

    With ``folder`` the first namings are written there, and ``edits`` is read
    twice for all states together; otherwise each state reads it by itself.
    """
    named = dict.fromkeys(NAMED_BY, edits) if folder is None else first_namings(edits, folder)
    st = {"cards": card_state(edits), "rarities": rarity_state(named["rarities"]), "sets": set_state(named["sets"])}
    for d in LIST_DIMENSIONS:
        st[f"{d}_links"], st[f"{d}_names"] = link_state(named[d], d)
    return st


def materialize_state(state: dict, path: str) -> dict:
    """Write every state table under ``path`` and read them back."""
    return {name: materialize(state[name], f"{path}/{name}") for name in STATE_TABLES}


def merge_states(a: dict, b: dict) -> dict:
    out = {
        "cards": merge_card_states(a["cards"], b["cards"]),
        "rarities": merge_rarity_states(a["rarities"], b["rarities"]),
        "sets": merge_set_states(a["sets"], b["sets"]),
    }
    for d in LIST_DIMENSIONS:
        out[f"{d}_links"], out[f"{d}_names"] = merge_link_states(
            (a[f"{d}_links"], a[f"{d}_names"]), (b[f"{d}_links"], b[f"{d}_names"])
        )
    return out


def stored_catalog(spark: SparkSession, cards: DataFrame, sets: DataFrame,
                   rarities: DataFrame, **others) -> dict:
    """A catalogue mapping; tables not given start empty."""
    cat = {name: empty_table(spark, name) for name in schemas.CATALOG}
    cat.update({"cards": cards, "sets": sets, "rarities": rarities})
    cat.update({k: v for k, v in others.items() if v is not None})
    return cat


def number_new_keys(stored: dict, state: dict) -> dict:
    """(key, id) of every new row of every table, numbered in one pass.

    New rarities, sets and cards are ordered by first seq, names of the list
    dimensions by (seq, position); each table continues after its own largest
    id. One count, one quantile pass when large, and one checkpoint serve all
    tables.
    """
    frames = {
        "rarities": dims.new_rarities(stored["rarities"], state["rarities"]),
        "sets": dims.new_sets(stored["sets"], state["sets"]),
        "cards": new_card_keys(stored["cards"], state["cards"]),
    }
    for d in LIST_DIMENSIONS:
        frames[d] = dims.new_names(stored[d], state[f"{d}_names"])
    union = None
    for name, f in frames.items():
        part = f.select(F.lit(name).alias("table"), "key", "seq", F.col("pos").cast("long"))
        union = part if union is None else union.unionByName(part)
    starts = max_ids({name: stored[name] for name in frames})
    numbered = dense_ids_by_group(union, "table", ["seq", "pos"], starts)
    return {name: numbered.where(F.col("table") == name).select("key", "id") for name in frames}


def build_catalog(spark: SparkSession, stored: dict, state: dict) -> dict:
    """Apply a folded state to a stored catalogue; returns every catalogue table."""
    ids = number_new_keys(stored, state)
    out = dict(stored)
    out["rarities"] = dims.apply_rarity_state(stored["rarities"], state["rarities"], ids["rarities"])
    out["sets"] = dims.apply_set_state(stored["sets"], state["sets"], ids["sets"])
    out["cards"], out["touched_cards"] = merge_cards(
        stored["cards"], state["cards"], out["rarities"], out["sets"], ids["cards"]
    )
    # Every bridge maps card keys to ids; the map is computed once and
    # checkpointed instead of re-running the card merge for each bridge.
    card_map = card_key_ids(out["cards"]).checkpoint(eager=True)
    for d in LIST_DIMENSIONS:
        table, _ = dims.add_missing(stored[d], state[f"{d}_names"], ids[d])
        out[d] = table
        new_links = bridge(state[f"{d}_links"], card_map, table, BRIDGE_ID[d])
        out[f"card_{d}"] = stored[f"card_{d}"].unionByName(new_links).distinct()
    return out


def sets_sharing_names(sets: DataFrame) -> DataFrame:
    """The sets whose name another set has too, compared by name key."""
    shared = check_unique(sets, "sets", "name", key_expr=name_key("name")).select(F.col("key").alias("_key"))
    return sets.join(shared, name_key("name") == F.col("_key"), "left_semi")


def commit_catalog(spark: SparkSession, catalog: dict, path: str, **metadata) -> None:
    """Write a catalogue folder, and beside it, in ``<path>-shared-set-names``, the sets that share a name.

    Sets are told apart by their codes, so a shared name doesn't hold up a load;
    the report is for whoever curates the names.
    """
    sets_sharing_names(catalog["sets"]).write.parquet(path + "-shared-set-names")
    write_catalog(catalog, path, metadata_frame(spark, **metadata))


def judge_and_fold(edits: DataFrame, state_path: str, quarantine_path: str | None = None,
                   previous: dict | None = None):
    """Judge edits, quarantine the rejects and fold the valid ones.

    The edits are read three times, for the quarantine, the cards and all names,
    and never held as a whole, so a load needs no memory or disk for a copy of
    them. ``previous`` state is merged in, and the result is written to
    ``state_path`` and read back. Returns ``(state, last_valid_seq)``.
    """
    if quarantine_path:
        rejected_edits(edits).write.parquet(quarantine_path)
    state = edit_state(valid_edits(edits, dedupe=False), state_path)
    if previous is not None:
        state = merge_states(previous, state)
    state = materialize_state(state, state_path)
    return state, state["cards"].agg(F.max("last.seq")).first()[0]


def load_card_edits(spark: SparkSession, stored: dict, edits: DataFrame,
                    out_path: str | None = None, quarantine_path: str | None = None) -> dict:
    """Validate, fold and apply a card edit log to a stored catalogue.

    With ``out_path`` the state and the new catalogue are written there
    (metadata last) and the returned tables are read back, which cuts the
    lineage. Rejected edits, one per seq and with their rule, go to
    ``quarantine_path``.
    """
    if not out_path:
        return build_catalog(spark, stored, edit_state(valid_edits(edits, dedupe=False)))
    state, last_seq = judge_and_fold(edits, out_path + "-state", quarantine_path)
    commit_catalog(spark, build_catalog(spark, stored, state), out_path, last_applied_seq=last_seq)
    return read_catalog(spark, out_path)
