"""Flattening of the nested content feed and the marketplace pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.market import cents, local_timestamp, offset_timestamp
from cardmill.operators.ordering import ordered_offsets
from cardmill.schemas import FOIL_FIELDS, PRICE_FIELDS

FEED_COLUMNS = [
    "seq", "doc_id", "set_name", "riot_id", "collector_number", "name", "rarity",
    "type_text", "domain_text", "artist_text", "energy", "might", "cost", "power",
    "img", "thumbnail", "description", "flavor_text", "tags", "keywords",
]


def content_card_elements(docs: DataFrame) -> DataFrame:
    """One row per card element with (doc_id, set_pos, card_pos); NULL or empty lists give none."""
    sets = docs.select("doc_id", F.posexplode("sets").alias("set_pos", "s"))
    return sets.select(
        "doc_id", "set_pos", F.col("s.id").alias("set_id_text"), F.col("s.name").alias("set_name"),
        F.posexplode("s.cards").alias("card_pos", "c"),
    )


def read_content_feed(docs: DataFrame) -> DataFrame:
    """Flatten content documents to the card feed, numbered by (doc_id, set, card position).

    ``seq`` is dense from 1. It is computed without a global window: each
    (document, set) list gets the number of elements before it from a running
    sum over the per-list sizes, and each card adds its position in its list.
    """
    elements = content_card_elements(docs)
    sizes = docs.select("doc_id", F.posexplode("sets").alias("set_pos", "s")).select(
        "doc_id", "set_pos", F.coalesce(F.size("s.cards"), F.lit(0)).cast("long").alias("n")
    ).where("n > 0")
    offsets = ordered_offsets(sizes, ["doc_id", "set_pos"], weight="n").select(
        "doc_id", "set_pos", F.col("before").alias("offset")
    )
    return _revisions(elements.join(offsets, ["doc_id", "set_pos"]), F.col("offset") + F.col("card_pos") + 1)


def content_revisions(docs: DataFrame) -> DataFrame:
    """The card feed with the place (doc_id, set_pos, card_pos) of each card as its ``seq``.

    Places order the cards like the dense numbers of ``read_content_feed``, but
    don't depend on which other documents are there.
    """
    return _revisions(content_card_elements(docs), F.struct("doc_id", "set_pos", "card_pos"))


def _revisions(elements: DataFrame, seq: Column) -> DataFrame:
    c = F.col("c")
    return elements.select(
        seq.alias("seq"),
        "doc_id",
        "set_name",
        c["id"].alias("riot_id"),
        c["collectorNumber"].alias("collector_number"),
        c["name"].alias("name"),
        c["rarity"].alias("rarity"),
        c["type"].alias("type_text"),
        c["faction"].alias("domain_text"),
        c["art"]["artist"].alias("artist_text"),
        c["stats"]["energy"].alias("energy"),
        c["stats"]["might"].alias("might"),
        c["stats"]["cost"].alias("cost"),
        c["stats"]["power"].alias("power"),
        c["art"]["fullURL"].alias("img"),
        c["art"]["thumbnailURL"].alias("thumbnail"),
        c["description"].alias("description"),
        c["flavorText"].alias("flavor_text"),
        c["tags"].alias("tags"),
        c["keywords"].alias("keywords"),
    )


def _entries(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id", "version", "createdAt", F.posexplode("products").alias("pos", "e")
    ).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "version",
        offset_timestamp("createdAt").alias("created_at"), "createdAt", "e",
    )


def read_product_catalog(pages: DataFrame) -> DataFrame:
    """One row per product entry of every page, repeats kept."""
    e = F.col("e")
    return _entries(pages).select(
        "page_id", "position", "version", "created_at",
        e["idProduct"].alias("id_product"), e["name"].alias("name"),
        e["idCategory"].alias("id_category"), e["categoryName"].alias("category_name"),
        e["idExpansion"].alias("id_expansion"), e["idMetacard"].alias("id_metacard"),
        local_timestamp(e["dateAdded"]).alias("date_added"),
    )


PRICE_COLUMNS = PRICE_FIELDS + [f.replace("-", "_") for f in FOIL_FIELDS]


def read_price_guide(pages: DataFrame) -> DataFrame:
    """One row per price entry of every page, prices as DECIMAL(12,2), repeats kept."""
    e = F.col("e")
    prices = [cents(e[f]).alias(f.replace("-", "_")) for f in PRICE_FIELDS + FOIL_FIELDS]
    return _entries(pages).select(
        "page_id", "position", "version", "created_at",
        e["idProduct"].alias("id_product"), e["idCategory"].alias("id_category"), *prices,
    )


def resolved_prices(pages: DataFrame, columns=None) -> DataFrame:
    """One entry per (version, id_product): the highest page_id, then the later position.

    A partial aggregate (map-side combine) keeps the shuffle to one row per key
    and map task even when a product repeats often.
    """
    columns = columns or PRICE_COLUMNS
    guide = read_price_guide(pages).where(F.col("id_product").isNotNull())
    best = F.max(F.struct("page_id", "position", "created_at", "id_category", *columns)).alias("b")
    return guide.groupBy("version", "id_product").agg(best).select(
        "version", "id_product", "b.created_at", "b.id_category", *[f"b.{c}" for c in columns]
    )


def latest_prices(pages: DataFrame, columns=None) -> DataFrame:
    """Per product, its entry in the highest version listing it (one shuffle)."""
    columns = columns or PRICE_COLUMNS
    guide = read_price_guide(pages).where(F.col("id_product").isNotNull())
    best = F.max(F.struct("version", "page_id", "position", "created_at", *columns)).alias("b")
    return guide.groupBy("id_product").agg(best).select(
        "id_product", "b.version", "b.created_at", *[f"b.{c}" for c in columns]
    )


def latest_products(pages: DataFrame) -> DataFrame:
    """Per product, its entry in the highest product_pages version listing it."""
    cat = read_product_catalog(pages).where(F.col("id_product").isNotNull())
    best = F.max(F.struct(
        "version", "page_id", "position", "name", "id_expansion", "id_metacard", "id_category",
    )).alias("b")
    return cat.groupBy("id_product").agg(best, F.min("version").alias("first_version")).select(
        "id_product", "b.version", "b.name", "b.id_expansion", "b.id_metacard", "b.id_category",
        "first_version",
    )
