"""The bridge tables a card load writes hold exactly the links the link jobs list."""

import os
import tempfile

from pyspark.sql import functions as F

from cardmill.functions.card_ids import name_key
from cardmill.jobs import catalog
from cardmill.sources.catalog_io import read_catalog


def test_written_bridges_match_link_jobs(spark, data_root):
    root = os.path.join(data_root, "odd")
    path = tempfile.mkdtemp(prefix="bridges-") + "/c"
    catalog.ingest_card_edits(spark, root, out_path=path)
    cat = read_catalog(spark, path)
    keys = cat["cards"].select(F.col("id").alias("card_id"), name_key("riot_id").alias("card_key"))

    def written(dim, id_name, name_expr):
        names = cat[dim].select(F.col("id").alias(id_name), name_expr.alias("v"))
        return {tuple(r) for r in cat[f"card_{dim}"].join(keys, "card_id").join(names, id_name)
                .select("card_key", "v").collect()}

    assert written("types", "type_id", F.col("name")) == {
        tuple(r) for r in catalog.set_card_types(spark, root).collect()}
    assert written("domains", "domain_id", F.col("name")) == {
        tuple(r) for r in catalog.set_card_domains(spark, root).collect()}
    assert written("artists", "artist_id", F.col("name")) == {
        tuple(r) for r in catalog.set_card_artists(spark, root).collect()}
    tags = catalog.insert_card_tag(spark, root).select("card_key", "tag_key").distinct().collect()
    assert written("tags", "tag_id", name_key("name")) == {tuple(r) for r in tags}
    bridge_rows = cat["card_types"].count()
    assert bridge_rows == cat["card_types"].distinct().count()


def test_link_jobs_write_their_bridges(spark, data_root):
    root = os.path.join(data_root, "odd")
    ids = catalog.assign_card_ids(spark, root).select("card_key", F.col("id").alias("card_id"))
    stored = spark.read.parquet(f"{root}/catalog_cards.parquet").groupBy(name_key("riot_id").alias("card_key")).agg(F.min("id").alias("card_id"))
    keys = stored.unionByName(ids)
    path = tempfile.mkdtemp(prefix="links-")
    types = catalog.set_card_types(spark, root, f"{path}/t")
    keywords = catalog.link_card_keywords(spark, root, f"{path}/k")
    named = spark.read.parquet(f"{path}/t/types").select(F.col("id").alias("type_id"), name_key("name").alias("type_name"))
    written = spark.read.parquet(f"{path}/t/card_types").join(keys, "card_id").join(named, "type_id").select("card_key", "type_name")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, types.collect())) != []
    written = spark.read.parquet(f"{path}/k/card_keywords").join(keys, "card_id").select("card_key", "keyword_id")
    assert sorted(map(tuple, written.collect())) == sorted((r[0], r[1]) for r in keywords.collect()) != []
    added = {r["id"] for r in spark.read.parquet(f"{path}/k/added_keywords").collect()}
    assert added <= {r["id"] for r in spark.read.parquet(f"{path}/k/keywords").collect()}


def test_bootstrap_writes_touched_rows(spark, data_root):
    root, path = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="boot-") + "/c"
    rows = catalog.bootstrap_catalog(spark, root, path)
    presets = spark.read.parquet(f"{root}/dim_presets.parquet")
    for dimension in ("types", "rarities", "domains", "keywords"):
        touched = {r["id"] for r in spark.read.parquet(f"{path}-touched/{dimension}").collect()}
        names = presets.where(F.col("dimension") == dimension).select(name_key("name")).distinct().count()
        assert len(touched) == names
        assert touched <= {r["id"] for r in rows.where(F.col("dimension") == dimension).collect()}
