"""Jobs that build or change catalogue tables: dimensions, links, card merges, loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.functions.card_ids import card_key, set_code
from cardmill.operators import dimensions as dims
from cardmill.operators.edits import valid_edits
from cardmill.operators.links import insert_card_tag as insert_card_tag_op
from cardmill.operators.links import BRIDGE_ID, bridge, card_key_ids, link_state, mentions, named_links
from cardmill.operators.merge import card_state, merge_cards
from cardmill.operators.ordering import dense_ids, max_id
from cardmill.operators.quality import missing_sort_order as missing_sort_order_op
from cardmill.plans import card_load
from cardmill.session import materialize, work_dir
from cardmill.sources.catalog_io import metadata_frame
from cardmill.sources.catalog_io import write_catalog as write_catalog_folder
from cardmill.sources.tables import Inputs

DIMENSION_OUTPUT = ["dimension", "id", "name", "sort_order", "shorthand", "rules_entry",
                    "formatting", "color", "rules_description", "card_description"]


def _valid(inp: Inputs, dedupe: bool = True) -> DataFrame:
    return valid_edits(inp.card_edits, dedupe=dedupe)


def bootstrap_tables(spark: SparkSession, inp: Inputs) -> dict:
    """Presets applied to stored rarities and empty types, domains and keywords."""
    return dims.bootstrap_dimensions(spark, inp.dim_presets, inp.catalog_rarities)


def bootstrap_catalog(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Apply dimension presets as upserts and return every dimension row afterwards.

    The four dimension tables are written to a catalogue folder (metadata last),
    and the rows that presets touched beside it, in ``<path>-touched``.
    """
    inp = Inputs(spark, root)
    boot = bootstrap_tables(spark, inp)
    path = out_path or work_dir(spark, "bootstrap")
    write_catalog_folder({d: t for d, (t, _) in boot.items()}, path, metadata_frame(spark))
    frames = []
    for d, (_, touched) in boot.items():
        touched.write.parquet(f"{path}-touched/{d}")
        t = spark.read.schema(schemas.CATALOG[d]).parquet(f"{path}/{d}")
        frames.append(t.withColumn("dimension", F.lit(d)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*DIMENSION_OUTPUT)


def upsert_dimension(spark: SparkSession, root: str, dimension: str = "rarities") -> DataFrame:
    """Upsert one dimension's presets into its stored table; return the rows touched."""
    inp = Inputs(spark, root)
    start = inp.catalog_rarities if dimension == "rarities" else dims.empty_table(spark, dimension)
    _, touched = dims.upsert_dimension(
        start, dims.presets_of(inp.dim_presets, dimension), schemas.DIMENSION_COLUMNS[dimension]
    )
    return touched


def _resolved(spark, root, dimension):
    inp = Inputs(spark, root)
    boot = bootstrap_tables(spark, inp)
    table = boot[dimension][0] if dimension in boot else dims.empty_table(spark, dimension)
    after, _ = dims.get_or_add(table, mentions(_valid(inp, dedupe=False), dimension))
    return after


def get_or_add_type(spark: SparkSession, root: str) -> DataFrame:
    """Types after resolving every type named in valid edits (presets first)."""
    return _resolved(spark, root, "types").select("id", "name", "sort_order")


def get_or_add_domain(spark: SparkSession, root: str) -> DataFrame:
    """Domains after resolving every domain named in valid edits (presets first)."""
    return _resolved(spark, root, "domains").select("id", "name", "sort_order", "shorthand")


def get_or_add_tag(spark: SparkSession, root: str) -> DataFrame:
    """Tags from the edits' tag arrays, each with its first spelling."""
    return _resolved(spark, root, "tags").select("id", "name")


def get_or_add_artist(spark: SparkSession, root: str) -> DataFrame:
    """Artists credited in valid edits, each with its first spelling."""
    return _resolved(spark, root, "artists").select("id", "name", "website")


def get_or_add_rarity(spark: SparkSession, root: str) -> DataFrame:
    """Stored rarities plus every unknown rarity named in valid edits."""
    inp = Inputs(spark, root)
    return dims.apply_rarity_state(inp.catalog_rarities, dims.rarity_state(_valid(inp, dedupe=False)))


def get_or_add_set(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Stored sets plus new sets from edit riot ids; denominators filled once.

    The sets table is written to ``out_path``; the sets that share a name are
    reported beside it, in ``<out_path>-shared-set-names``.
    """
    inp, path = Inputs(spark, root), out_path or work_dir(spark, "sets")
    sets = materialize(dims.apply_set_state(inp.catalog_sets, dims.set_state(_valid(inp, dedupe=False))), path)
    card_load.sets_sharing_names(sets).write.parquet(path + "-shared-set-names")
    return sets


def missing_sort_order(spark: SparkSession, root: str) -> DataFrame:
    """Types, rarities and domains without a rank after a load."""
    return missing_sort_order_op({
        "types": _resolved(spark, root, "types"),
        "domains": _resolved(spark, root, "domains"),
        "rarities": get_or_add_rarity(spark, root),
    })


def _new_card_ids(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """(card_key, first_seq, id) of the card keys that ``stored`` lacks."""
    firsts = valid.groupBy("card_key").agg(F.min("seq").alias("first_seq"))
    new = firsts.join(stored.select(card_key("riot_id").alias("card_key")).distinct(), "card_key", "left_anti")
    return dense_ids(new, ["first_seq"], max_id(stored)).select("card_key", "first_seq", "id")


def assign_card_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids for card keys the stored catalogue lacks, in order of first seq."""
    inp = Inputs(spark, root)
    return _new_card_ids(inp.catalog_cards, _valid(inp, dedupe=False))


def _merge(spark, inp: Inputs, edits: DataFrame):
    valid = valid_edits(edits, dedupe=False)
    rarities = dims.apply_rarity_state(inp.catalog_rarities, dims.rarity_state(valid))
    sets = dims.apply_set_state(inp.catalog_sets, dims.set_state(valid))
    return merge_cards(inp.catalog_cards, card_state(valid), rarities, sets)


UPSERT_COLUMNS = ["id", "riot_id", "collector_number", "name", "cardmarket_id", "energy",
                  "might", "cost", "power", "img", "thumbnail", "description", "flavor_text"]


def upsert_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards touched by valid edits, merged under the column policy."""
    inp = Inputs(spark, root)
    _, touched = _merge(spark, inp, inp.card_edits)
    return touched.select(*UPSERT_COLUMNS)


def _stored(spark, inp: Inputs) -> dict:
    return card_load.stored_catalog(spark, inp.catalog_cards, inp.catalog_sets, inp.catalog_rarities)


def ingest_card_edits(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Apply every valid edit in seq order to the stored catalogue; return its cards.

    Rejected edits go to a quarantine table; the new catalogue (cards, sets,
    rarities, dimensions and bridges) is written to a new folder, metadata last,
    and the cards are read back from it.
    """
    inp = Inputs(spark, root)
    path = out_path or work_dir(spark, "catalog")
    catalog = card_load.load_card_edits(
        spark, _stored(spark, inp), inp.card_edits, out_path=path,
        quarantine_path=path + "-quarantine",
    )
    return catalog["cards"]


def catalog_as_of(spark: SparkSession, root: str, cutoff_seq: int | None = None) -> DataFrame:
    """The card catalogue as it stood after edits with seq <= cutoff_seq.

    Default cutoff: an approximate median seq (0.1% rank error), a point in the
    middle of the log; the quantile sketch stays small whatever the log size.
    """
    inp = Inputs(spark, root)
    edits = inp.card_edits
    if cutoff_seq is None:
        cutoff_seq = int(edits.approxQuantile("seq", [0.5], 0.001)[0])
    cards, _ = _merge(spark, inp, edits.where(F.col("seq") <= cutoff_seq))
    return cards


def insert_card_tag(spark: SparkSession, root: str) -> DataFrame:
    """Every tag occurrence of valid edits, flagged when it adds a new link."""
    return insert_card_tag_op(_valid(Inputs(spark, root)))


def _links(spark: SparkSession, root: str, dimension: str, out_path: str | None):
    """(links, first spellings, table) of a list attribute, after writing its bridge.

    The folder gets ``card_<dimension>`` with card and dimension ids, the whole
    ``<dimension>`` table those ids point at, and the rows ``added_<dimension>``.
    Cards the stored catalogue lacks get the ids that a load gives them.
    """
    inp = Inputs(spark, root)
    path = out_path or work_dir(spark, f"card-{dimension}")
    valid = _valid(inp, dedupe=False)
    links, firsts = link_state(valid, dimension)
    links, firsts = materialize(links, f"{path}/links"), materialize(firsts, f"{path}/spellings")
    boot = bootstrap_tables(spark, inp)
    table, added = dims.add_missing(boot[dimension][0] if dimension in boot else dims.empty_table(spark, dimension), firsts)
    table = materialize(table, f"{path}/{dimension}")
    added.write.parquet(f"{path}/added_{dimension}")
    cards = card_key_ids(inp.catalog_cards).unionByName(
        _new_card_ids(inp.catalog_cards, valid).select("card_key", F.col("id").alias("card_id")))
    bridge(links, cards, table, BRIDGE_ID[dimension]).write.parquet(f"{path}/card_{dimension}")
    return links, firsts, table


def set_card_types(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distinct (card, type) links over all valid edits; the bridge is written with ids."""
    links, _, _ = _links(spark, root, "types", out_path)
    return links.select("card_key", F.col("key").alias("type_name"))


def set_card_domains(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distinct (card, domain) links over all valid edits; the bridge is written with ids."""
    links, _, _ = _links(spark, root, "domains", out_path)
    return links.select("card_key", F.col("key").alias("domain_name"))


def set_card_artists(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distinct (card, artist) links, artists by their first spelling; the bridge is written with ids."""
    links, firsts, _ = _links(spark, root, "artists", out_path)
    return named_links(links, firsts, "artist_name")


def link_card_keywords(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distinct (card, keyword) links resolved against preset keywords; bridge and added keywords are written."""
    links, _, table = _links(spark, root, "keywords", out_path)
    ids = dims.key_ids(table).join(table.select("id", F.col("name").alias("keyword_name")), "id")
    return links.join(ids, "key").select("card_key", F.col("id").alias("keyword_id"), "keyword_name").distinct()
