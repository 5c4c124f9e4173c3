"""Work on a catalogue before it is published: repair, merging, review of changes, checks of a written folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.jobs import catalog as loads
from cardmill.jobs import content
from cardmill.operators import quality, repair, union
from cardmill.operators.compare import changed_rows
from cardmill.session import materialize, work_dir
from cardmill.sources.catalog_io import metadata_frame, read_catalog, write_catalog
from cardmill.sources.tables import Inputs, stored_tables


def repair_catalog(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the stored catalogue anew with its keys in order and return its cards.

    Cards stored twice become one, with all their links. Beside the folder lie
    ``-merged-cards`` (which id went into which) and what was set aside, with the
    reason: ``-cards-set-aside`` and ``-links-set-aside``.
    """
    path = out_path or work_dir(spark, "repaired-catalog")
    found = repair.repair_catalog(stored_tables(spark, root), f"{path}-work")
    found.merged.write.parquet(f"{path}-merged-cards")
    found.cards_set_aside.write.parquet(f"{path}-cards-set-aside")
    found.links_set_aside.write.parquet(f"{path}-links-set-aside")
    write_catalog(found.tables, path, metadata_frame(spark))
    return read_catalog(spark, path)["cards"]


def merge_catalogs(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Merge the catalogue of the content documents into the stored one, write the result and return its cards.

    Beside the folder lie the catalogue that the documents gave (``-other``) and
    ``-work/ids``, which says what each of its ids became.
    """
    inp, path = Inputs(spark, root), out_path or work_dir(spark, "merged-catalog")
    _, other = content.load_content_docs(spark, inp.content_docs, f"{path}-other")
    source = other["metadata"].first()
    merged = union.merge_catalogs(stored_tables(spark, root), other, f"{path}-work")
    write_catalog(merged.tables, path, metadata_frame(spark, source["content_version"], source["content_last_updated_at"]))
    return read_catalog(spark, path)["cards"]


def compare_folders(spark: SparkSession, old_path: str, new_path: str, out_path: str | None = None) -> DataFrame:
    """(table_name, id, linked_id, change, changed_columns): how two written catalogue folders differ.

    Rows of cards, sets and dimensions pair by id, links by both their ids; of
    these the second is ``linked_id``. A table that a folder lacks is empty, and a
    folder without its metadata row is refused. The rows and the number of changes
    per table are written to ``out_path``.
    """
    old, new = read_catalog(spark, old_path), read_catalog(spark, new_path)
    out, found = out_path or work_dir(spark, "folder-diff"), []
    for name, schema in schemas.CATALOG.items():
        keys = schema.names if name.startswith("card_") else ["id"]
        pair = [old[name], new[name]] if keys == ["id"] else [old[name].distinct(), new[name].distinct()]
        linked = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("long")
        found.append(changed_rows(*pair, keys).select(
            F.lit(name).alias("table_name"), F.col(keys[0]).alias("id"), linked.alias("linked_id"), "change", "changed_columns"))
    rows = materialize(reduce(DataFrame.unionByName, found), f"{out}/rows")
    rows.groupBy("table_name", "change").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/counts")
    return rows


def catalog_folder_diff(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """What a load of the card edits changes in the stored cards, sets and rarities, for review before publishing."""
    inp, path = Inputs(spark, root), out_path or work_dir(spark, "load-review")
    stored = {"cards": inp.catalog_cards, "sets": inp.catalog_sets, "rarities": inp.catalog_rarities}
    write_catalog(stored, f"{path}/old", metadata_frame(spark))
    loads.ingest_card_edits(spark, root, f"{path}/new")
    changes = compare_folders(spark, f"{path}/old", f"{path}/new", f"{path}/changes")
    return changes.where(F.col("table_name").isin(*stored)).select("table_name", "id", "change", "changed_columns")


#: Columns that every row of a published table has to fill.
REQUIRED = {
    "cards": ["riot_id", "collector_number", "name", "rarity_id", "set_id"],
    "sets": ["code", "name"],
    "metadata": ["schema_version", "last_synced_at", "content_version", "content_last_updated_at"],
}
SINGLE_ROW = ("row:single_row", "metadata", "id = 1")


def check_catalog_folder(spark: SparkSession, path: str, rules: list[tuple[str, str, str]] = (), out_path: str | None = None) -> DataFrame:
    """(table_name, rule, key): every broken rule of a written catalogue folder.

    Checked are required columns, the single metadata row and ``rules``, each a
    name, a table and an SQL condition over that table's columns, for example
    ``("row:total", "sets", "card_count_total >= card_count_denominator")``. The
    report and a one-row table ``verdict``, which says whether the folder
    may be published, are written to ``out_path``.
    """
    tables, out = read_catalog(spark, path), out_path or work_dir(spark, "folder-check")
    asked = [SINGLE_ROW, *rules]
    found = [quality.broken_rules(tables[t], t, REQUIRED.get(t, []), {name: sql for name, at, sql in asked if at == t})
             for t in {*REQUIRED, *(at for _, at, _ in asked)}]
    report = materialize(reduce(DataFrame.unionByName, found), f"{out}/broken_rules")
    report.agg((F.count(F.lit(1)) == 0).alias("may_be_published")).write.parquet(f"{out}/verdict")
    return report
