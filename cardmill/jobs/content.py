"""Jobs over the nested content documents: flattening, loading and comparing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.card_ids import card_key, name_key, set_code
from cardmill.operators.edits import rejection_rule, valid_edits
from cardmill.operators.links import LIST_DIMENSIONS, link_state, named_links
from cardmill.plans import card_load
from cardmill.session import materialize, work_dir
from cardmill.sources import feeds
from cardmill.sources.catalog_io import read_catalog
from cardmill.sources.tables import Inputs

CONTENT_OUTPUT = [
    "riot_id", "set_code", "collector_number", "name", "rarity", "energy", "might", "cost",
    "power", "img", "thumbnail", "description", "flavor_text", "types", "domains", "artists",
    "tags", "keywords",
]


def read_content_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per card element of every content document, numbered for merges."""
    return feeds.read_content_feed(Inputs(spark, root).content_docs).select(*feeds.FEED_COLUMNS)


def content_cards(state: dict) -> DataFrame:
    """Per card key: folded values plus sorted list attributes over all revisions."""
    st = state["cards"]
    cards = st.select(
        "card_key",
        F.col("last.riot_id").alias("riot_id"),
        F.lower(set_code("last.riot_id")).alias("set_code"),
        F.col("last.collector_number").alias("collector_number"),
        F.col("last.name").alias("name"),
        name_key("last.rarity").alias("rarity"),
        *[F.col(f"nn_{c}.v").alias(c) for c in
          ["energy", "might", "cost", "power", "img", "thumbnail", "description", "flavor_text"]],
    )
    lists = {
        "types": state["types_links"].select("card_key", F.col("key").alias("v")),
        "domains": state["domains_links"].select("card_key", F.col("key").alias("v")),
        "artists": named_links(state["artists_links"], state["artists_names"], "v"),
    }
    for d in ["tags", "keywords"]:
        lists[d] = state[f"{d}_links"].select("card_key", F.trim("key").alias("v")).where(F.col("v") != "")
    for d, links in lists.items():
        agg = links.groupBy("card_key").agg(F.array_sort(F.collect_set("v")).alias(d))
        cards = cards.join(agg, "card_key", "left").withColumn(
            d, F.coalesce(F.col(d), F.array().cast("array<string>")))
    return cards


def commit_content(spark: SparkSession, docs: DataFrame, state: dict, path: str) -> None:
    """Build the catalogue of folded content documents from nothing and write it to ``path``."""
    empty = card_load.stored_catalog(
        spark, *[spark.createDataFrame([], s) for s in
                 (card_load.schemas.CARDS, card_load.schemas.SETS, card_load.schemas.RARITIES)])
    catalog = card_load.build_catalog(spark, empty, state)
    newest = docs.orderBy(F.desc("doc_id")).select("version", "lastUpdates").first()
    card_load.commit_catalog(
        spark, catalog, path,
        content_version=newest["version"] if newest else None,
        content_last_updated_at=newest["lastUpdates"] if newest else None,
    )


def load_content_docs(spark: SparkSession, docs: DataFrame, out_path: str) -> tuple[DataFrame, dict]:
    """Load content documents into an empty catalogue written at ``out_path``.

    Returns the per-card content view and the catalogue read back from disk.
    Rejected revisions go to ``<out_path>-quarantine``.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed = materialize(feeds.read_content_feed(docs), out_path + "-feed", parts)
    feed.withColumn("rule", rejection_rule()).where(F.col("rule").isNotNull()) \
        .write.parquet(out_path + "-quarantine")
    valid = valid_edits(feed, dedupe=False)
    state = card_load.materialize_state(card_load.edit_state(valid, out_path + "-state"), out_path + "-state")
    commit_content(spark, docs, state, out_path)
    return content_cards(state), read_catalog(spark, out_path)


def ingest_content_docs(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Load nested content documents into an empty catalogue; one row per card key."""
    docs = Inputs(spark, root).content_docs
    cards, _ = load_content_docs(spark, docs, out_path or work_dir(spark, "content-catalog"))
    return cards.select(*CONTENT_OUTPUT)


def _listings(docs: DataFrame) -> DataFrame:
    el = feeds.content_card_elements(docs)
    return el.select("doc_id", "set_pos", "card_pos", name_key("set_id_text").alias("set_key"),
                     card_key(F.col("c.id")).alias("card_key"), "c")


def content_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cards added, removed or changed between consecutive documents carrying a set."""
    docs = Inputs(spark, root).content_docs
    el = _listings(docs)
    last = el.groupBy("doc_id", "set_key", "card_key").agg(
        F.max(F.struct("set_pos", "card_pos", F.to_json("c").alias("j"))).alias("l")
    ).select("doc_id", "set_key", "card_key", F.col("l.j").alias("j"))
    carried = docs.select("doc_id", F.explode("sets.id").alias("sid")).select(
        "doc_id", name_key("sid").alias("set_key")).distinct()
    # One row per (set, document carrying it): bounded by the number of documents.
    chain = carried.withColumn(
        "prev_doc_id", F.lag("doc_id").over(Window.partitionBy("set_key").orderBy("doc_id"))
    ).where(F.col("prev_doc_id").isNotNull())
    cur = last.join(chain, ["doc_id", "set_key"])
    prev = last.select(F.col("doc_id").alias("prev_doc_id"), "set_key", "card_key", F.col("j").alias("pj")) \
        .join(chain, ["prev_doc_id", "set_key"])
    both = cur.join(prev, ["doc_id", "prev_doc_id", "set_key", "card_key"], "full_outer")
    change = (F.when(F.col("pj").isNull(), "added").when(F.col("j").isNull(), "removed")
              .when(F.col("j") != F.col("pj"), "changed"))
    return both.select("doc_id", "prev_doc_id", F.col("set_key").alias("set_code"), "card_key",
                       change.alias("change")).where(F.col("change").isNotNull())


def duplicate_content_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents republished unchanged under a later doc_id, with the first copy's id.

    Documents are compared through a SHA-256 fingerprint of their full JSON
    text, so the shuffle moves one small row per document.
    """
    docs = Inputs(spark, root).content_docs
    fp = docs.select("doc_id", F.sha2(F.to_json(F.struct("game", "version", "lastUpdates", "sets")), 256).alias("fp"))
    first = fp.groupBy("fp").agg(F.min("doc_id").alias("same_as"))
    return fp.join(first, "fp").where(F.col("doc_id") > F.col("same_as")).select("doc_id", "same_as")


DIFF_COLUMNS = {
    "name": "c.name", "collector_number": "c.collectorNumber",
    "energy": "c.stats.energy", "might": "c.stats.might", "cost": "c.stats.cost",
    "power": "c.stats.power", "img": "c.art.fullURL", "thumbnail": "c.art.thumbnailURL",
    "description": "c.description", "flavor_text": "c.flavorText",
}


def content_vs_catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    """New, missing and changed cards between the newest content and the stored cards."""
    inp = Inputs(spark, root)
    el = _listings(inp.content_docs)
    content = el.groupBy("card_key").agg(F.max(F.struct("doc_id", "set_pos", "card_pos", "c")).alias("l")) \
        .select("card_key", F.col("l.c").alias("c")).select(
            "card_key", *[F.col(e).alias("n_" + k) for k, e in DIFF_COLUMNS.items()], F.lit(True).alias("_in_c"))
    cols = list(DIFF_COLUMNS)
    stored = inp.catalog_cards.groupBy(card_key("riot_id").alias("card_key")).agg(
        F.min(F.struct("id", *cols)).alias("s")).select(
            "card_key", F.col("s.id").alias("stored_id"), *[F.col(f"s.{k}").alias("o_" + k) for k in cols])
    both = content.join(stored, "card_key", "full_outer")
    diffs = F.array_sort(F.filter(F.array(*[
        F.when(~F.col("n_" + k).eqNullSafe(F.col("o_" + k)), F.lit(k)) for k in cols]), lambda x: x.isNotNull()))
    status = (F.when(F.col("stored_id").isNull(), "new").when(F.col("_in_c").isNull(), "missing")
              .when(F.size(diffs) > 0, "changed"))
    return both.select("card_key", status.alias("status"), "stored_id",
                       F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed")
                       ).where(F.col("status").isNotNull())
