"""Prepares a document collection for training a language model, stage by stage.

``STAGES`` lists the stages in order. Each takes the documents its predecessor
kept and returns those it keeps, with the same columns; the last adds the piece
ids. ``run`` writes every stage's result to the shared work folder and reads it
again, so a lost executor or a new run of a later stage repeats no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm import decontaminate, language_id, pieces, secrets, simhash
from cardmill.session import materialize, send_few_texts, work_dir
from cardmill.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter."""
    send_few_texts(spark)
    network = language_id.fit(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language_column(F.col("text"), network)["lang"] != language_id.UNKNOWN)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    send_few_texts(spark)
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, allowing for small edits."""
    send_few_texts(spark)
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts by a mask; ``n_chars`` follows where it was the text's length."""
    # The other columns travel as one, so none of them can clash with those of the search.
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    rows = docs.select("doc_id", "text", others.alias("document"))
    found = secrets.find_secrets(rows)
    masked = found.select("document", (F.size("secrets") > 0).alias("hit"), secrets.masked(F.col("text"), F.col("secrets")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("hit"), length).otherwise(F.col("document.n_chars"))
    return masked.select(*((changed[c] if c in changed else F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``tokens``, the piece ids of each text, and ``round_trip``: whether they decode to the text again.

    Columns that already have these names are replaced.
    """
    send_few_texts(spark)
    model = pieces.load_model()
    coded = docs.withColumn("tokens", pieces.encode_column(F.col("text"), model))
    return coded.withColumn("round_trip", pieces.decode_column(F.col("tokens"), model).eqNullSafe(F.col("text")))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
