"""Piece encoding against the reference tokenizer library, and exact round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardmill.llm import pieces, queries

TEXTS = ["", " ", "Hello  world\n\nthe end. ", "a" * 3000, "ß 你好 😀\t\x00", "    four   spaces", "The the THE the", "\n", "naïve — “quotes”"]


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


def test_round_trip_is_exact(model):
    texts = pa.array([*TEXTS, None, "a marker ▁ in the text", "￿ ￾ ﷐ \x01 \x02\n\n  \n "])
    assert pieces.decode(model, pieces.encode(model, texts)).to_pylist() == texts.to_pylist()


def test_same_pieces_as_the_unigram_library(model):
    """The library reads the same pieces with the same log scores from a file built here."""
    sentencepiece = pytest.importorskip("sentencepiece")
    pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    import os

    proto = pb.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    for i, piece in enumerate(proto.pieces):
        piece.score = float(model.scores[i])
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(2)
    texts = [t for t in TEXTS if t and "\x00" not in t]
    texts += ["".join(rng.choice("abcdeéßst  .\n,XY你") for _ in range(rng.randrange(1, 80))) for _ in range(300)]
    mine = pieces.encode(model, pa.array(texts)).to_pylist()

    def score(ids):
        return sum(model.scores[i] for i in ids)

    for text, a, b in zip(texts, mine, library.encode(texts), strict=True):
        assert a == b or len(a) and abs(score(a) - score(b)) < 1e-3, text


def test_best_path_by_brute_force():
    names = ["<unk>", *(f"<0x{i:02X}>" for i in range(256)), "▁", "a", "b", "ab", "▁a", "bab", "aba", "▁ab"]
    scores = np.array([0.0] * 257 + [-3, -3.1, -2.9, -4.2, -5.3, -4.4, -5.5, -6.9])
    model = pieces.make_model(names, scores, [i > 256 for i in range(len(names))], [0 < i < 257 for i in range(len(names))])
    table = {model.pieces[i]: i for i in range(257, len(names))}

    def best(text):
        if not text:
            return 0.0, ()
        options = [(best(text[len(p):]), i) for p, i in table.items() if text.startswith(p)]
        return max((s + scores[i], (i, *path)) for (s, path), i in options)

    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice("ab ") for _ in range(rng.randrange(9)))
        got = pieces.encode(model, pa.array([text]))[0].as_py()
        assert sum(scores[i] for i in got) == pytest.approx(best(b" " + text.encode())[0])


def test_columns_keep_nulls_and_other_columns(spark, model):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "two words", "z")], "doc_id int, text string, ids string")
    got = rows.withColumn("ids", pieces.encode_column(F.col("text"), model)).withColumn("back", pieces.decode_column(F.col("ids"), model))
    assert [(r.text, r.back) for r in got.orderBy("doc_id").collect()] == [(None, None), ("", ""), ("two words",) * 2]
    assert got.limit(0).count() == 0


def test_documents_reach_python_in_small_batches(spark, tmp_path):
    """Whole texts are large, so a worker must not hold ten thousand at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.unset(setting)
    spark.createDataFrame([(1, "a text made up for the test")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.round_trip for r in queries.document_pieces(spark, str(tmp_path)).collect()] == [True]
    assert int(spark.conf.get(setting)) <= 1000
    spark.conf.unset(setting)
