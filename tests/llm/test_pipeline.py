"""The corpus pipeline on a small folder; texts and credentials are made up for the test."""

import random

import corpus_pipeline

TYPE = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(n))


def write(spark, folder, rows, items):
    spark.createDataFrame(rows, TYPE).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    item = words("item", 12)
    texts = {1: words(1), 2: words(1), 3: words(2) + " " + item.upper() + " " + words(3), 4: words(4) + " password=hunter2hunter2 end",
             5: None, 6: "", 7: "12 34 !?", 8: words(8, 20_000), 9: words(9) + " é ▁ 😀\n\n  x "}
    rows = [(i, t, ("xx", "yy", None)[i % 3], "s", None if t is None else len(t)) for i, t in texts.items()]
    write(spark, tmp_path, [*rows, rows[0]], [(1, item), (2, None)])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 4, 8, 9]
    assert got[4].text == words(4) + " [SECRET] end" and got[4].n_chars == len(got[4].text)
    assert all(got[i].text == texts[i] for i in (1, 8, 9))
    assert all(r.round_trip and r.tokens for r in got.values())


def test_unrelated_texts_with_one_id_stay_and_columns_keep_their_values(spark, tmp_path):
    rows = [(1, words(1), "xx", 5, "a", "b"), (1, words(2), "xx", 6, "c", "d"), (None, words(3), "yy", 7, "e", "f"),
            (None, words(3) + " more", None, 8, "g", "h")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, secrets int, _text string, _id string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(r.doc_id, r.text, r.lang, r.secrets, r["_text"], r["_id"]) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got >= set(rows[:2]) and got <= set(rows) and len(got) in (3, 4)


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
