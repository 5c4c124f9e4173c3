"""Loading folders of JSON feed files into the input tables that every other job reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.session import materialize, work_dir
from cardmill.sources.feed_files import FEEDS, read_feed_files
from cardmill.sources.tables import table_path


def _listed_ids(feed: str) -> Column:
    """The ids of all elements that a file lists, NULLs included."""
    if feed != "content":
        return F.transform("products", lambda p: p["idProduct"])
    filled = F.filter("sets", lambda s: s["cards"].isNotNull())
    return F.flatten(F.transform(filled, lambda s: F.transform(s["cards"], lambda c: c["id"])))


def load_feed_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Load the feed folders ``content``, ``products`` and ``prices`` and report on every file.

    The rows of complete files are written as ``content_docs``, ``product_pages`` and
    ``price_pages`` tables under ``out_path``, ready for the catalogue loads; the
    names of broken files go to ``broken_files``. Returns (feed, file_id, status,
    entries, distinct_ids), one row per file.
    """
    out = out_path or work_dir(spark, "feed-files")
    reports = []
    for feed, table in FEEDS.items():
        files = materialize(read_feed_files(spark, folder, feed), f"{out}/read/{feed}")
        files.where("complete").drop("file", "complete").write.parquet(table_path(out, table))
        key = files.columns[2]
        ids = F.coalesce(_listed_ids(feed), F.array())
        entries, distinct = F.size(ids), F.size(F.array_distinct(F.array_compact(ids)))
        reports.append(files.select(
            F.lit(feed).alias("feed"), F.col(key).alias("file_id"), F.when(F.col("complete"), "loaded").otherwise("broken").alias("status"),
            F.when(F.col("complete"), entries).cast("long").alias("entries"),
            F.when(F.col("complete"), distinct).cast("long").alias("distinct_ids"), "file"))
    report = reduce(DataFrame.unionByName, reports)
    report.where("status = 'broken'").select("feed", "file").write.parquet(f"{out}/broken_files")
    return report.drop("file")
