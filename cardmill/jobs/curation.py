"""Reports for the people who curate the catalogue and watch its feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.card_ids import name_key
from cardmill.functions.market import offset_timestamp
from cardmill.operators import quality
from cardmill.operators.links import BRIDGE_ID
from cardmill.sources.tables import Inputs, table_path

#: Declared unique columns and longest texts of the stored dimensions.
UNIQUE = {
    "types": ["name", "sort_order"],
    "domains": ["name", "sort_order", "shorthand"],
    "tags": ["name"],
    "keywords": ["name", "rules_entry", "formatting"],
    "artists": ["name", "website"],
}
LENGTHS = {
    "types": {"name": 32},
    "domains": {"name": 32, "shorthand": 8},
    "tags": {"name": 32},
    "keywords": {"name": 32, "rules_entry": 32, "formatting": 32, "color": 8,
                 "rules_description": 1000, "card_description": 1000},
    "artists": {"name": 255, "website": 255},
}


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, f"catalog_{name}"))


def audit_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Violations of required names, unique keys, lengths and ranges in the stored dimensions and card links."""
    found = []
    for name, unique in UNIQUE.items():
        table = _stored(spark, root, name)
        ranges = {"sort_order": (0, 255)} if "sort_order" in unique else {}
        found.append(quality.check_required(table, name, "name"))
        found.append(quality.check_columns(table, name, LENGTHS[name], ranges))
        found += [quality.check_unique(table.withColumn(c, F.col(c).cast("string")), name, c, name_key(c)) for c in unique]
    columns = [F.struct(F.lit(f"card_{d}").alias("table_name"), F.col(c).cast("long").alias("other")) for d, c in BRIDGE_ID.items()]
    pairs = (_stored(spark, root, "links").select("card_id", F.inline(F.array(*columns))).where("other is not null")
             .groupBy("table_name", "card_id", "other").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    found.append(pairs.select("table_name", F.lit("unique:pair").alias("rule"),
                              F.concat_ws(",", "card_id", "other").alias("key"), F.col("n").cast("string").alias("detail")))
    return reduce(DataFrame.unionByName, found)


def keyword_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose rules text names a keyword they aren't linked to, or the reverse.

    A text names a keyword in brackets, alone or followed by a space and more:
    ``[Shield]``, ``[Shield 2]``. Every piece of text between a bracket and a
    possible end becomes a row and meets the keywords in an equality join.
    """
    keywords = _stored(spark, root, "keywords").select("id", name_key("name").alias("keyword")).where("keyword != ''")
    longest = keywords.agg(F.max(F.length("keyword"))).first()[0] or 0
    cards = Inputs(spark, root).catalog_cards.where("description is not null").select(
        F.col("id").alias("card_id"), F.lower("description").alias("text"))
    starts = F.filter(F.sequence(F.lit(1), F.length("text")), lambda i: F.substring("text", i, F.lit(1)) == "[")
    rest = cards.where("text like '%[%'").select("card_id", F.explode(starts).alias("at"), "text").select(
        "card_id", F.substring("text", F.col("at") + 1, F.lit(longest + 1)).alias("rest"))
    ends = F.filter(F.sequence(F.lit(1), F.length("rest")), lambda i: F.substring("rest", i, F.lit(1)).isin("]", " "))
    named = (rest.where("rest != ''").select("card_id", "rest", F.explode(ends).alias("end"))
             .select("card_id", F.substring("rest", F.lit(1), F.col("end") - 1).alias("keyword"))
             .join(keywords.select("keyword").distinct(), "keyword", "left_semi")
             .select("card_id", "keyword", F.lit(1).alias("named"), F.lit(0).alias("linked")))
    linked = (_stored(spark, root, "links").select("card_id", F.col("keyword_id").alias("id")).join(keywords, "id")
              .join(cards.select("card_id"), "card_id", "left_semi")
              .select("card_id", "keyword", F.lit(0).alias("named"), F.lit(1).alias("linked")))
    both = named.unionByName(linked).groupBy("card_id", "keyword").agg(F.max("named").alias("named"), F.max("linked").alias("linked"))
    return both.where("named != linked").select(
        "card_id", "keyword", F.when(F.col("named") == 1, "not linked").otherwise("not in text").alias("problem"))


def price_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of price snapshots that miss a product although the product list in force holds it.

    Snapshots are few, one a day, so they are ordered in one window and sent to every
    task. Each product becomes one row with the snapshots that price it and the product
    lists that hold it, and its runs are found within that row.
    """
    inp = Inputs(spark, root)

    def times(pages: DataFrame) -> DataFrame:
        return pages.groupBy("version").agg(F.min(offset_timestamp("createdAt")).alias("at")).where("at is not null")

    def entries(pages: DataFrame) -> DataFrame:
        return pages.select("version", F.explode("products.idProduct").alias("id_product")).where("id_product is not null")

    lists = times(inp.product_pages).select("at", F.lit(None).cast("long").alias("version"), F.col("version").alias("list"))
    prices = times(inp.price_pages).select("at", "version", F.lit(None).cast("long").alias("list"))
    by_version = Window.orderBy("version")
    snapshots = (lists.unionByName(prices).withColumn("list", F.max("list").over(Window.orderBy("at")))
                 .where("version is not null")
                 .select("version", "list", F.row_number().over(by_version).alias("place"),
                         F.lead("version").over(by_version).isNull().alias("newest")))
    places = F.broadcast(snapshots.select("version", "place"))
    priced = entries(inp.price_pages).join(places, "version").select("id_product", "place", F.lit(None).cast("long").alias("list"))
    listed = entries(inp.product_pages).select("id_product", F.lit(None).cast("int").alias("place"), F.col("version").alias("list"))
    products = priced.unionByName(listed).groupBy("id_product").agg(
        F.collect_set("place").alias("priced"), F.collect_set("list").alias("lists")).where("size(priced) > 0")
    in_force = snapshots.where("list is not null").groupBy("list").agg(F.collect_list("place").alias("places"))
    calendar = in_force.agg(F.map_from_entries(F.collect_list(F.struct("list", "places"))).alias("calendar"))
    held = F.flatten(F.transform("lists", lambda v: F.coalesce(F.try_element_at("calendar", v), F.array().cast("array<int>"))))
    missed = products.crossJoin(F.broadcast(calendar)).select(
        "id_product", F.filter(F.array_except(held, "priced"), lambda p: p > F.array_min("priced")).alias("missed"))
    # A run starts where the place before isn't missed, and ends where the next one isn't.
    starts = F.array_sort(F.array_except("missed", F.transform("missed", lambda p: p + 1)))
    ends = F.array_sort(F.array_except("missed", F.transform("missed", lambda p: p - 1)))
    runs = missed.where("size(missed) > 0").select("id_product", F.inline(F.arrays_zip(starts.alias("first"), ends.alias("last"))))
    opening = F.broadcast(snapshots.select(F.col("place").alias("first"), F.col("version").alias("first_version")))
    closing = F.broadcast(snapshots.select(F.col("place").alias("last"), F.col("version").alias("last_version"), F.col("newest").alias("ongoing")))
    return runs.join(opening, "first").join(closing, "last").select(
        "id_product", "first_version", "last_version", (F.col("last") - F.col("first") + 1).cast("long").alias("missed"), "ongoing")
