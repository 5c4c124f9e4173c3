"""Jobs over the card edit log: id parsing, validation and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.card_ids import (
    card_key, collector_part, count_denominator, is_main_set, set_code, split_first,
)
from cardmill.operators import edits as ops
from cardmill.session import work_dir
from cardmill.sources.tables import read_input


def _edits(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "card_edits")


def extract_set_code(spark: SparkSession, root: str) -> DataFrame:
    """Set code of every edit's riot id: the text before the first hyphen."""
    e = ops.distinct_edits(_edits(spark, root).select("seq", "riot_id"))
    return e.select("seq", "riot_id", set_code("riot_id").alias("set_code"))


def extract_count_denom(spark: SparkSession, root: str) -> DataFrame:
    """Card-count denominator of every edit's riot id: the number after the first slash."""
    e = ops.distinct_edits(_edits(spark, root).select("seq", "riot_id"))
    return e.select("seq", "riot_id", count_denominator("riot_id").alias("denominator"))


def get_collector_part(spark: SparkSession, root: str) -> DataFrame:
    """Collector part of every edit's riot id: after the last hyphen, before the next slash."""
    e = ops.distinct_edits(_edits(spark, root).select("seq", "riot_id"))
    return e.select("seq", "riot_id", collector_part("riot_id").alias("collector_part"))


def is_main_set_card(spark: SparkSession, root: str) -> DataFrame:
    """Flag edits whose collector part is digits with an optional a, A or *."""
    e = ops.distinct_edits(_edits(spark, root).select("seq", "riot_id"))
    return e.select("seq", "riot_id", is_main_set("riot_id").alias("is_main"))


def split_string(spark: SparkSession, root: str, delimiter: str = " & ") -> DataFrame:
    """Split each edit's artist text at the first literal delimiter into head and rest."""
    e = ops.distinct_edits(_edits(spark, root).select("seq", "artist_text"))
    head, rest = split_first("artist_text", delimiter)
    return e.where(F.col("artist_text").isNotNull()).select(
        "seq", head.alias("result"), rest.alias("rest")
    )


def validate_card_edits(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """(seq, rule) of every edit that breaks a rule; rejected rows go to quarantine.

    The quarantine table holds the rejected edits unchanged plus their rule.
    """
    judged = ops.validate_card_edits(_edits(spark, root)).where(F.col("rule").isNotNull())
    path = quarantine_path or work_dir(spark, "quarantine")
    judged.write.parquet(path)
    return spark.read.parquet(path).select("seq", "rule")


def dedupe_card_edits(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """seq values delivered more than once; writes the de-duplicated edit log."""
    edits = _edits(spark, root)
    path = output_path or work_dir(spark, "deduplicated-edits")
    ops.distinct_edits(edits).write.parquet(path)
    return ops.dedupe_card_edits(edits.select("seq"))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected edits per rule: distinct seq values and distinct card keys."""
    rejected = ops.validate_card_edits(_edits(spark, root)).where(F.col("rule").isNotNull())
    return rejected.groupBy("rule").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.countDistinct(card_key("riot_id")).alias("cards"),
    )
