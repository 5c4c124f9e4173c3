"""Jobs over the tables of a corpus folder: each reads its table, applies one operator and returns a digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm import (decontaminate, language_id, main_text, manifest, periodic_runs, pieces, quality, repeats, secrets, simhash,
                          threshold_search, token_counts, toxicity)
from cardmill.llm.samples import fold
from cardmill.session import send_few_texts
from cardmill.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, a digest of the basic spans, and all spans."""
    base = len(secrets.BASE_RULES)
    found = secrets.find_secrets(_read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    counts = {f"n_{r.kind}": secrets.span_count(F.col("secrets"), i) for i, r in enumerate(secrets.BASE_RULES)}
    basic = secrets.span_list(F.filter("secrets", lambda s: s["kind"] < base))
    return found.select("doc_id", *(c.alias(n) for n, c in counts.items()),
                        F.sha2(basic, 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = _read(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    network = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_column(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fold."""
    docs, held_out = _read(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = toxicity.fit(docs, _read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from good labels outside the held-out fold and unlabelled texts."""
    docs, held_out = _read(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = quality.fit(docs, _read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document and whether they decode to its text."""
    send_few_texts(spark)
    model = pieces.load_model()
    coded = _read(spark, folder, "documents").select("doc_id", "text", pieces.encode_column(F.col("text"), model).alias("tokens"))
    same = pieces.decode_column(F.col("tokens"), model).eqNullSafe(F.col("text"))
    return coded.select("doc_id", F.coalesce(F.size("tokens"), F.lit(0)).alias("n_tokens"), same.alias("round_trip"), "tokens")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with the edits between them."""
    return decontaminate.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    rows = _read(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), threshold_search.whole_components(F.col("embedding")).alias("vector"))
    found = threshold_search.top_k(rows, rows.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains."""
    cut = repeats.remove_repeats(_read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in code points."""
    texts = main_text.main_texts(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, folder: str, context: int = 512) -> DataFrame:
    """The number of tokens of every document and whether it exceeds a model's context."""
    counts = token_counts.count_tokens(_read(spark, folder, "documents"), token_counts.load_tokenizer())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    found = docs.select("doc_id", periodic_runs.runs_column(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))), "")
    best = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"), lines.alias("lines"), "collapsed")
    return best.select("doc_id", "n_runs", F.col("best.s").alias("start"), (-F.col("best.l")).alias("length"), F.col("best.p").alias("period"),
                       F.floor(-1000 * F.col("best.l") / F.col("best.p")).alias("exponent_milli"),
                       F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


#: What a document's entry in the manifest vouches for.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def manifest_report(docs: DataFrame, claim: Column) -> DataFrame:
    """Every document's proof in the manifest by language, and whether ``claim`` passes as its leaf."""
    proven = manifest.prove(docs, MANIFEST_COLUMNS, "lang", claim=claim)
    checked = proven.withColumn("folded_root", manifest.folded(F.col("claim"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
