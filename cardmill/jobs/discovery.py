"""Searches for what nobody declared: keys and references of imported tables, and misspelt names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators import discovery
from cardmill.operators.edits import valid_edits
from cardmill.operators.links import link_state
from cardmill.session import materialize, work_dir
from cardmill.sources.tables import Inputs

IMPORTED = ["card_edits", "catalog_cards", "catalog_sets", "catalog_rarities", "catalog_types", "catalog_domains",
            "catalog_tags", "catalog_keywords", "catalog_artists", "catalog_links"]


def _imported(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of an import; marketplace pages give one row per listed product."""
    inp = Inputs(spark, root)
    pages = {name: getattr(inp, name).select("page_id", "version", F.inline("products")) for name in ("product_pages", "price_pages")}
    return {name: getattr(inp, name) for name in IMPORTED} | pages


def propose_keys(spark: SparkSession, root: str, tolerance: float = 0.05) -> DataFrame:
    """Minimal sets of columns that tell the rows of each table apart, but for a share ``tolerance`` of them."""
    return spark.createDataFrame(discovery.propose_keys(_imported(spark, root), tolerance),
                                 "table_name string, key_columns array<string>, surplus bigint")


def propose_references(spark: SparkSession, root: str, tolerance: float = 0.05) -> DataFrame:
    """Columns whose values nearly all occur in another column, as candidates for foreign keys."""
    return discovery.propose_references(_imported(spark, root), tolerance)


def near_spelled_names(spark: SparkSession, root: str) -> DataFrame:
    """Tags and artists of valid edits whose names differ by one character, with the number of cards of each."""
    valid = valid_edits(Inputs(spark, root).card_edits, dedupe=False)
    links = [link_state(valid, d)[0].select(F.lit(d).alias("group"), F.col("key").alias("name")) for d in ("tags", "artists")]
    names = materialize(reduce(DataFrame.unionByName, links).groupBy("group", "name").agg(F.count(F.lit(1)).alias("cards")),
                        work_dir(spark, "names"))
    pairs = discovery.near_names(names.select("group", "name"))
    for side in ("a", "b"):
        pairs = pairs.join(names.select("group", F.col("name").alias(f"name_{side}"), F.col("cards").alias(f"cards_{side}")), ["group", f"name_{side}"])
    return pairs.select(F.col("group").alias("dimension"), "name_a", "name_b", "cards_a", "cards_b")
