"""The learned scores on documents that their training has not seen, and on odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmill.llm import language_id, quality, queries, toxicity

ODD = [(1, None, 5), (2, "", 5), (3, "12 + 34 = 46 !!", 5), (None, "word " * 200_000, 5), (4, "ein Satz", 5), (4, "ein Satz", 5)]
ODD_TYPE = "doc_id long, text string, score int"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.1")


def chance_above(scored, label):
    """How often a random row with the label scores above a random row without it."""
    rows = scored.where("held_out").select("score", F.col(label).alias("label")).toPandas()
    ranks = rows["score"].rank().to_numpy()
    good = rows["label"].to_numpy() == 1
    return (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_language_of_unseen_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = queries.documents_by_language(spark, folder).where("held_out and lang_pred <> 'und'").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


@pytest.mark.parametrize(("job", "label"), [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_labels_of_unseen_documents(spark, folder, job, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label).dropna()
    assert chance_above(job(spark, folder).join(labels, "doc_id"), label) > 0.85


def test_language_of_odd_rows(spark):
    rows = spark.createDataFrame(ODD, ODD_TYPE)
    texts = ["der Hund und die Katze", "the dog and the cat"] * 40
    network = language_id.train(texts, ["de", "en"] * 40)
    got = rows.select("doc_id", language_id.language_column(F.col("text"), network).alias("found")).collect()
    assert [r.found.lang == "und" for r in got] == [True, True, True, False, False, False]
    assert all(0 <= r.found.score <= 1 for r in got) and got[4].found == got[5].found
    assert language_id.fit(rows.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r[0].lang for r in rows.select(language_id.language_column(F.col("text"), None)).collect()} == {"und"}


def test_scores_of_odd_rows(spark):
    rows = spark.createDataFrame(ODD, ODD_TYPE)
    labels = spark.createDataFrame([(2, 1, 1), (4, 0, 0), (4, 0, 0), (None, 1, 1), (3, None, None)], "doc_id long, toxic int, quality int")
    for module, column in ((toxicity, toxicity.toxicity_column), (quality, quality.quality_column)):
        for known in (labels, labels.limit(0)):
            model = module.fit(rows, known)
            got = [r[0] for r in rows.select(column(F.col("text"), model)).collect()]
            assert len(got) == len(ODD) and all(0 <= s <= 1 for s in got) and got[0] == got[1] and got[4] == got[5]
        assert rows.limit(0).select(column(F.col("text"), model)).count() == 0


def test_terms_weigh_more_together():
    """Made-up texts that are toxic only where two words meet, which no sum of single weights can tell."""
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for _ in range(4000):
        one, two = (rng.random(2) < 0.4).tolist()
        texts.append(" ".join(["alpha"] * one + ["omega"] * two + [f"w{rng.integers(50)}" for _ in range(4)]))
        labels.append(int(one and two))
    model = toxicity.train([toxicity.terms(t) for t in texts], np.array(labels))
    both, first, second = model.scores([toxicity.terms(t) for t in ("alpha omega", "alpha", "omega")])
    assert both > 0.9 and max(first, second) < 0.1


def test_a_neutral_term_can_turn_another_toxic():
    """Made-up texts: "omega" is as common in toxic texts as in others, but only beside it "alpha" is toxic."""
    rng = np.random.default_rng(4)
    texts, labels = [], []
    for _ in range(6000):
        alpha, omega, zeta = (rng.random(3) < (0.3, 0.4, 0.3)).tolist()
        zeta = zeta and not omega
        texts.append(" ".join(["alpha"] * alpha + ["omega"] * omega + ["zeta"] * zeta + [f"w{rng.integers(50)}" for _ in range(4)]))
        labels.append(int(alpha and omega or zeta))
    model = toxicity.train([toxicity.terms(t) for t in texts], np.array(labels))
    both, insult, neutral, plain = model.scores([toxicity.terms(t) for t in ("alpha omega", "alpha", "omega", "zeta")])
    assert min(both, plain) > 0.9 and max(insult, neutral) < 0.15


@pytest.mark.parametrize("share", [0.2, 0.6, 0.9])
def test_share_of_good_texts_is_estimated_without_bad_examples(share):
    rng = np.random.default_rng(6)
    good, bad = (rng.normal(m, 1, (4000, quality.N_FEATURES)) for m in (0.4, -0.4))
    mixed = rng.permutation(np.concatenate((good[2000:2000 + int(2000 * share)], bad[:2000 - int(2000 * share)])))
    assert abs(quality.class_prior(good[:2000], mixed) - share) < 0.06


def test_good_texts_are_told_apart_without_bad_examples():
    rng = np.random.default_rng(5)
    good, bad = (rng.normal(m, 1, (3000, quality.N_FEATURES)) for m in (0.5, -0.5))
    model = quality.train(good[:1000], np.concatenate((good[1000:2000], bad[:1500])), 0.4)
    assert (model.scores(good[2000:]) > 0.5).mean() > 0.9 and (model.scores(bad[1500:]) < 0.5).mean() > 0.9
