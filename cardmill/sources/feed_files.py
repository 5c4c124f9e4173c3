"""Folders of JSON feed files as delivered: one object per file, spread over several lines.

Files are read with the fixed nested schema of their feed. A file that isn't one
complete JSON object, for example because its transfer broke off, is marked and
has no values; it doesn't hold up the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill import schemas

#: Folder of each feed and the input table with its columns; the first column is the file's number.
FEEDS = {"content": "content_docs", "products": "product_pages", "prices": "price_pages"}


def is_complete_object(text: Column) -> Column:
    """Whether ``text`` is a single JSON object with nothing missing and nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & F.json_object_keys(text).isNotNull(), F.lit(False))


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, value): the files without any content, which Spark's readers pass over."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [(s.getPath().getName(), "") for s in listed if s.isFile() and s.getLen() == 0 and s.getPath().getName()[0] not in "_."]
    return spark.createDataFrame(names, "file string, value string")


def read_feed_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One row per file of a feed: ``file``, ``complete`` and the columns of the feed's table.

    The first of these is the number in the file's name. Every file gives a row,
    an empty one too.
    """
    schema = schemas.INPUTS[FEEDS[feed]]
    key, content = schema.fields[0], StructType(schema.fields[1:])
    path = f"{folder.rstrip('/')}/{feed}"
    files = (spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file"), "value")
             .unionByName(_empty_files(spark, path)).withColumn("complete", is_complete_object(F.col("value"))))
    return files.select(
        "file", "complete", F.regexp_extract("file", r"([0-9]+)\.[^.]*$", 1).try_cast(key.dataType).alias(key.name),
        F.from_json(F.when(F.col("complete"), F.col("value")), content).alias("row"),
    ).select("file", "complete", key.name, "row.*")
