"""Learned estimates: card prices from stored attributes, card types from rules text.

Both are fitted with Spark (aggregates and MLlib), report their held-out error
against a simple baseline to a metrics table, and predict for every card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.edits import valid_edits
from cardmill.operators.merge import folded_cards
from cardmill.session import materialize, work_dir
from cardmill.sources import feeds
from cardmill.sources.tables import Inputs

#: Weights of a rarity's median against a group's, in cards; the best on training cards is used.
SHRINKAGE = (2, 8, 32, 128, 1_000_000_000)


def _price_estimates(cards: DataFrame, train: DataFrame) -> DataFrame:
    """``cards`` with ``baseline``, the median log price of the rarity, and ``group``, that of rarity and set, with its size ``n``.

    Medians are interpolated. Prices have two decimals, so an exact median keeps one
    count per distinct price.
    """
    overall = train.agg(F.median("y").alias("m")).first()["m"]
    by_rarity = train.groupBy("rarity_id").agg(F.median("y").alias("baseline"))
    by_group = train.groupBy("rarity_id", "set_id").agg(F.median("y").alias("group"), F.count(F.lit(1)).alias("n"))
    joined = cards.join(by_rarity, "rarity_id", "left").join(by_group, ["rarity_id", "set_id"], "left")
    filled = joined.withColumn("baseline", F.coalesce("baseline", F.lit(overall)))
    return filled.withColumn("group", F.coalesce("group", "baseline")).withColumn("n", F.coalesce("n", F.lit(0)))


def _shrunk(weight: int):
    return (F.col("n") * F.col("group") + weight * F.col("baseline")) / (F.col("n") + weight)


def predict_card_price(spark: SparkSession, root: str, metrics_path: str | None = None) -> DataFrame:
    """Predict each stored card's trend price from its rarity and set.

    The model is a mean of two medians in log space: that of the card's rarity and
    set, weighted by its number of cards, and that of its rarity. The rarity's weight is
    chosen on a fifth of the training cards. Cards whose id is divisible by 5
    are held out; the held-out median absolute log error of the model and of the
    per-rarity median baseline are written to a metrics table.
    """
    inp = Inputs(spark, root)
    latest = feeds.latest_prices(inp.price_pages, ["trend"])
    cards = inp.catalog_cards.select("id", "rarity_id", "set_id", "cardmarket_id")
    labelled = cards.join(latest, F.col("cardmarket_id") == F.col("id_product")).where(F.col("trend") > 0) \
        .select("id", "rarity_id", "set_id", F.log(F.col("trend").cast("double")).alias("y"))
    labelled = materialize(labelled, work_dir(spark, "price-labels"))
    train = labelled.where(F.col("id") % 5 != 0)
    trial = _price_estimates(train.where(F.col("id") % 5 == 1), train.where(F.col("id") % 5 != 1))
    errors = trial.agg(*(F.avg(F.abs(_shrunk(k) - F.col("y"))).alias(str(k)) for k in SHRINKAGE)).first()
    weight = min(SHRINKAGE, key=lambda k: (errors[str(k)] or 0.0, -k))
    scored = _price_estimates(cards, train).withColumn("pred", _shrunk(weight))
    held = labelled.where(F.col("id") % 5 == 0).select("id", "y").join(scored.select("id", "pred", "baseline"), "id")
    metrics = held.agg(
        F.median(F.abs(F.col("pred") - F.col("y"))).alias("model_median_abs_log_error"),
        F.median(F.abs(F.col("baseline") - F.col("y"))).alias("baseline_median_abs_log_error"),
        F.count(F.lit(1)).alias("held_out_cards"))
    metrics.write.parquet(metrics_path or work_dir(spark, "price-model-metrics"))
    return scored.select(F.col("id").alias("card_id"), F.exp("pred").alias("predicted_trend"))


def classify_card_type(spark: SparkSession, root: str, metrics_path: str | None = None) -> DataFrame:
    """Predict each card's main type from its folded rules text and stats.

    Label: the first non-empty type token of the card's last valid edit that
    names one. Features: hashed words of the description plus the four stats
    (and whether each is known). A multinomial logistic regression is trained
    on labelled cards except those ranked 5, 10, 15, ... by card key; held-out
    accuracy of the model and of the majority class go to a metrics table.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, VectorAssembler

    v = valid_edits(Inputs(spark, root).card_edits, dedupe=False)
    token = F.get(F.filter(F.transform(F.split("type_text", ","), lambda t: F.lower(F.trim(t, F.lit(" \t")))),
                           lambda t: t != ""), 0)
    labels = v.where(token.isNotNull()).groupBy("card_key").agg(
        F.max(F.struct("seq", token.alias("t"))).alias("l")).select("card_key", F.col("l.t").alias("label"))
    cards = folded_cards(v).select("card_key", "description", "energy", "might", "cost", "power")
    stats = ["energy", "might", "cost", "power"]
    feats = cards.select(
        "card_key",
        F.filter(F.split(F.lower(F.coalesce("description", F.lit(""))), r"[^\p{L}\p{N}\[\]]+"),
                 lambda w: w != "").alias("words"),
        *[F.coalesce(F.col(s), F.lit(0)).cast("double").alias(s) for s in stats],
        *[F.col(s).isNull().cast("double").alias(s + "_missing") for s in stats],
    ).join(labels, "card_key", "left")
    # Fitting reads the cards many times, so the edits are folded once.
    feats = materialize(feats, work_dir(spark, "type-features"))
    ranked = feats.where(F.col("label").isNotNull()).select("card_key")
    from cardmill.operators.ordering import ordered_offsets
    held_keys = ordered_offsets(ranked, ["card_key"]).where((F.col("before") + 1) % 5 == 0).select("card_key")
    train = feats.where(F.col("label").isNotNull()).join(held_keys, "card_key", "left_anti")
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    pipe = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", *stats, *[s + "_missing" for s in stats]], outputCol="x"),
        LogisticRegression(featuresCol="x", labelCol="y", maxIter=100, regParam=0.01, family="multinomial"),
    ])
    model = pipe.fit(train)
    names = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=names)
    scored = to_name.transform(_score(model, feats))
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    held = scored.join(held_keys, "card_key").where(F.col("label").isNotNull())
    held.agg(F.avg((F.col("predicted_type") == F.col("label")).cast("double")).alias("model_accuracy"),
             F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority_accuracy"),
             F.count(F.lit(1)).alias("held_out_cards")) \
        .write.parquet(metrics_path or work_dir(spark, "type-model-metrics"))
    return scored.select("card_key", "predicted_type")


def _score(model, feats: DataFrame) -> DataFrame:
    """Apply a fitted pipeline whose first stage indexes the label, to rows with or without labels."""
    out = feats
    for stage in model.stages[1:]:
        out = stage.transform(out)
    return out
