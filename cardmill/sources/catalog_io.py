"""Catalogue folders: one Parquet table per catalogue table plus a metadata row.

A folder is complete only once its ``metadata`` table exists: it is written
last, so a reader never sees a half-written catalogue. Folders are never
updated in place; every load writes a new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import schemas

SCHEMA_VERSION = 1


class IncompleteCatalog(Exception):
    """The folder has no metadata row, so its write did not finish."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of ``path`` (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Child folder names of ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def metadata_frame(spark: SparkSession, content_version: str | None = None,
                   content_last_updated_at: str | None = None,
                   last_applied_seq: int | None = None,
                   synced_at: dt.datetime | None = None) -> DataFrame:
    synced_at = synced_at or dt.datetime.now(dt.timezone.utc)
    row = (1, SCHEMA_VERSION, synced_at, content_version, content_last_updated_at, last_applied_seq)
    return spark.createDataFrame([row], schemas.METADATA)


def write_catalog(tables: dict, path: str, metadata: DataFrame) -> None:
    """Write every given catalogue table under ``path``, then the metadata row."""
    for name, schema in schemas.CATALOG.items():
        if name in tables and tables[name] is not None:
            tables[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
                .write.mode("errorifexists").parquet(f"{path}/{name}")
    metadata.coalesce(1).write.mode("errorifexists").parquet(f"{path}/metadata")


def read_catalog(spark: SparkSession, path: str) -> dict:
    """Read a complete catalogue folder; absent tables read as empty tables."""
    if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
        raise IncompleteCatalog(path)
    out = {"metadata": spark.read.schema(schemas.METADATA).parquet(f"{path}/metadata")}
    for name, schema in schemas.CATALOG.items():
        if path_exists(spark, f"{path}/{name}"):
            out[name] = spark.read.schema(schema).parquet(f"{path}/{name}")
        else:
            out[name] = spark.createDataFrame([], schema)
    return out


def catalog_row_counts(spark: SparkSession, catalog: dict) -> DataFrame:
    """(table_name, row_count) for the metadata and every catalogue table."""
    frames = [
        catalog[name].select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in ["metadata", *schemas.CATALOG]
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
