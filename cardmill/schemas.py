"""Fixed schemas of the inputs and of the catalogue tables.

Inputs are always read with these schemas, never inferred, so that a malformed
file fails loudly or yields NULLs instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()


def _struct(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CARD_EDITS = _struct(
    ("seq", L), ("edited_at", TimestampType()), ("set_name", S), ("riot_id", S),
    ("collector_number", L), ("name", S), ("type_text", S), ("domain_text", S),
    ("rarity", S), ("artist_text", S), ("energy", I), ("power", I), ("might", I),
    ("cost", I), ("img", S), ("thumbnail", S), ("description", S), ("flavor_text", S),
    ("tags", ArrayType(S)), ("keywords", ArrayType(S)),
)

CONTENT_CARD = _struct(
    ("id", S), ("collectorNumber", L), ("set", S), ("name", S), ("description", S),
    ("type", S), ("rarity", S), ("faction", S),
    ("stats", _struct(("energy", I), ("might", I), ("cost", I), ("power", I))),
    ("keywords", ArrayType(S)),
    ("art", _struct(("thumbnailURL", S), ("fullURL", S), ("artist", S))),
    ("flavorText", S), ("tags", ArrayType(S)),
)
CONTENT_SET = _struct(("id", S), ("name", S), ("cards", ArrayType(CONTENT_CARD)))
CONTENT_DOCS = _struct(
    ("doc_id", L), ("game", S), ("version", S), ("lastUpdates", S),
    ("sets", ArrayType(CONTENT_SET)),
)

PRODUCT_ENTRY = _struct(
    ("idProduct", L), ("name", S), ("idCategory", L), ("categoryName", S),
    ("idExpansion", L), ("idMetacard", L), ("dateAdded", S),
)
PRICE_FIELDS = ["avg", "low", "trend", "avg1", "avg7", "avg30"]
FOIL_FIELDS = [f"{p}-foil" for p in PRICE_FIELDS]
PRICE_ENTRY = _struct(("idProduct", L), ("idCategory", L), *[(p, D) for p in PRICE_FIELDS + FOIL_FIELDS])


def _pages(entry: StructType) -> StructType:
    return _struct(("page_id", L), ("version", L), ("createdAt", S), ("products", ArrayType(entry)))


PRODUCT_PAGES = _pages(PRODUCT_ENTRY)
PRICE_PAGES = _pages(PRICE_ENTRY)

CARD_PATCHES = _struct(
    ("patch_id", L), ("patched_at", TimestampType()), ("table_name", S), ("pk_column", S),
    ("row_json", S),
)

CARDS = _struct(
    ("id", L), ("riot_id", S), ("collector_number", L), ("name", S), ("rarity_id", L),
    ("set_id", L), ("cardmarket_id", L), ("energy", I), ("might", I), ("cost", I),
    ("power", I), ("img", S), ("thumbnail", S), ("description", S), ("flavor_text", S),
)
SETS = _struct(
    ("id", L), ("code", S), ("name", S), ("cardmarket_id", L), ("release_date", DateType()),
    ("card_count_denominator", I), ("card_count_total", I),
)
RARITIES = _struct(("id", L), ("sort_order", I), ("name", S))
TYPES = _struct(("id", L), ("sort_order", I), ("name", S))
DOMAINS = _struct(("id", L), ("sort_order", I), ("name", S), ("shorthand", S))
TAGS = _struct(("id", L), ("name", S))
KEYWORDS = _struct(
    ("id", L), ("name", S), ("rules_entry", S), ("formatting", S), ("color", S),
    ("rules_description", S), ("card_description", S),
)
ARTISTS = _struct(("id", L), ("name", S), ("website", S))
METADATA = _struct(
    ("id", L), ("schema_version", L), ("last_synced_at", TimestampType()),
    ("content_version", S), ("content_last_updated_at", S), ("last_applied_seq", L),
)

DIM_PRESETS = _struct(
    ("preset_id", L), ("dimension", S), ("name", S), ("sort_order", I), ("shorthand", S),
    ("rules_entry", S), ("formatting", S), ("color", S), ("rules_description", S),
    ("card_description", S),
)


def _bridge(other: str) -> StructType:
    return _struct(("card_id", L), (other, L))


# Catalogue tables in write order; metadata is written last and read first.
CATALOG = {
    "rarities": RARITIES,
    "sets": SETS,
    "cards": CARDS,
    "domains": DOMAINS,
    "card_domains": _bridge("domain_id"),
    "types": TYPES,
    "card_types": _bridge("type_id"),
    "tags": TAGS,
    "card_tags": _bridge("tag_id"),
    "keywords": KEYWORDS,
    "card_keywords": _bridge("keyword_id"),
    "artists": ARTISTS,
    "card_artists": _bridge("artist_id"),
}

# Links of stored cards: each non-NULL id links the card to that row of its dimension.
CATALOG_LINKS = _struct(("card_id", L), ("type_id", L), ("domain_id", L), ("tag_id", L), ("keyword_id", L), ("artist_id", L))

# Columns each small dimension carries besides id and name.
DIMENSION_COLUMNS = {
    "rarities": ["sort_order"],
    "types": ["sort_order"],
    "domains": ["sort_order", "shorthand"],
    "keywords": ["rules_entry", "formatting", "color", "rules_description", "card_description"],
}

INPUTS = {
    "card_edits": CARD_EDITS,
    "content_docs": CONTENT_DOCS,
    "product_pages": PRODUCT_PAGES,
    "price_pages": PRICE_PAGES,
    "card_patches": CARD_PATCHES,
    "catalog_cards": CARDS,
    "catalog_sets": SETS,
    "catalog_rarities": RARITIES,
    "catalog_types": TYPES,
    "catalog_domains": DOMAINS,
    "catalog_tags": TAGS,
    "catalog_keywords": KEYWORDS,
    "catalog_artists": ARTISTS,
    "catalog_links": CATALOG_LINKS,
    "dim_presets": DIM_PRESETS,
}

BOOLEAN = BooleanType()
