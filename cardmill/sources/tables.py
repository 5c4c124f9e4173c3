"""Reading the raw input tables of a catalogue source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its fixed schema.

    Parquet column pruning and filter pushdown still apply: later ``select`` and
    ``filter`` calls reach the scan.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table of the stored catalogue by its catalogue name; link tables hold the pairs of ``catalog_links``."""
    links = read_input(spark, root, "catalog_links")
    tables = {}
    for name, schema in schemas.CATALOG.items():
        if name.startswith("card_"):
            tables[name] = links.select(*schema.names).where(F.col(schema.names[1]).isNotNull())
        else:
            tables[name] = read_input(spark, root, f"catalog_{name}")
    return tables


class Inputs:
    """Lazy accessors for every input table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_input(self.spark, self.root, name)
        raise AttributeError(name)
