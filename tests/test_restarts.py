"""Streams over tables stored as folders, and loads that stop inside a batch."""

import os

import pytest
from pyspark.sql import functions as F

from cardmill import schemas
from cardmill.jobs import content, market
from cardmill.sources.catalog_io import list_folders, read_catalog
from cardmill.sources.tables import Inputs
from cardmill.streaming import jobs as streams


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, with the streamed ones as folders of part files."""
    source, out = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("tables")
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), out / name)
    for name in ("card_edits", "price_pages"):
        os.unlink(out / f"{name}.parquet")
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(str(out / f"{name}.parquet"))
    return source, str(out)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_streams_read_a_file_and_a_folder_alike(spark, folders):
    source, parts = folders
    assert len(rows(streams.stream_price_guides(spark, parts))) == market.latest_price_per_product(spark, source).count() > 0
    assert rows(streams.stream_price_guides(spark, source)) == rows(streams.stream_price_guides(spark, parts))


def test_a_content_stream_writes_the_catalogue_after_each_batch(spark, folders, tmp_path):
    docs = Inputs(spark, folders[0]).content_docs
    half = docs.approxQuantile("doc_id", [0.5], 0)[0]
    # The newer documents land first.
    for part in (docs.where(F.col("doc_id") > half), docs.where(F.col("doc_id") <= half)):
        part.coalesce(1).write.parquet(str(tmp_path / "docs"), mode="append")
    streams.stream_content_folder(spark, str(tmp_path / "docs"), str(tmp_path / "work"))
    batches = list_folders(spark, str(tmp_path / "work/out"))
    attempts = [spark.read.parquet(str(tmp_path / "work/out" / b / "_COMPLETE")).first()["attempt"] for b in batches]
    first, last = (read_catalog(spark, f"{a}/catalog") for a in attempts)
    _, expected = content.load_content_docs(spark, docs, str(tmp_path / "whole"))
    for name in schemas.CATALOG:
        assert rows(last[name]) == rows(expected[name]), name
    assert rows(last["metadata"].drop("last_synced_at")) == rows(expected["metadata"].drop("last_synced_at"))
    assert first["sets"].count() > 0 and first["card_types"].count() > 0


def test_every_edit_inside_the_watermark_is_counted(spark, folders):
    source, _ = folders
    counted = streams.windowed_edit_counts(spark, source).agg(F.sum("edits")).first()[0]
    edits = Inputs(spark, source).card_edits
    assert counted == edits.where(F.col("edited_at").isNotNull()).select("seq").distinct().count()


def test_a_content_stream_reads_each_document_once(spark, folders, tmp_path):
    docs = Inputs(spark, folders[0]).content_docs
    half = docs.approxQuantile("doc_id", [0.5], 0)[0]
    parts = [docs.where(F.col("doc_id") > half), docs.where(F.col("doc_id") <= half)]
    for part in parts:
        part.coalesce(1).write.parquet(str(tmp_path / "docs"), mode="append")
    newest = streams.stream_content_folder(spark, str(tmp_path / "docs"), str(tmp_path / "work"))
    batches = [f"{tmp_path}/work/out/{b}" for b in list_folders(spark, str(tmp_path / "work/out"))]
    attempts = [spark.read.parquet(f"{b}/_COMPLETE").first()["attempt"] for b in batches]
    revisions = [spark.read.parquet(f"{a}/feed").count() for a in attempts]
    assert revisions == [p.select(F.explode("sets.cards").alias("c")).select(F.explode("c")).count() for p in parts]
    whole, _ = content.load_content_docs(spark, docs, str(tmp_path / "whole"))
    assert rows(spark.read.parquet(f"{newest}/cards")) == rows(whole.select(content.CONTENT_OUTPUT))


def test_hourly_counts_keep_to_few_state_partitions(spark, folders, tmp_path):
    source, _ = folders
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counted = streams.windowed_edit_counts(spark, source, work=str(tmp_path), state_partitions=2)
    assert len(list_folders(spark, f"{tmp_path}/checkpoint/state/0")) <= 3 < int(before)  # two partitions and the state's metadata
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert rows(counted) == rows(streams.windowed_edit_counts(spark, source))
