"""Token counts against the tokenizer itself."""

import random

import pytest

from cardmill.llm import queries, token_counts

TEXTS = [None, "", " ", "\n\n  \n x", "It's   the<|endoftext|> end <|endoftext|><|endoftext|>", "<|endoftext", "你好 мир ʼn ½ ²\u0085   a​b", "\x1c\x1d x\x1f",
         "new letters ꟏꟒ ౜", "a" * 5000, "the " * 20_000, "tab\tand\r\nline  ", "é😀👍🏽 naïve", "don't DON'T 'sx"]


@pytest.mark.parametrize("shared", [1, 400_000])
def test_counts_match_the_library(spark, tmp_path, monkeypatch, shared):
    monkeypatch.setattr(token_counts, "SHARED", shared)
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("ab'st  \n12.,é你😀 ") for _ in range(rng.randrange(80))) for _ in range(200)]
    rows = [(i % 150 or None, t, 1, 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, token int, row int").write.parquet(f"{tmp_path}/documents.parquet")
    library = token_counts.load_tokenizer().load()
    want = sorted((i or 0, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False)), n > 512) for i, t, _, _ in rows)
    assert sorted((r[0] or 0, *r[1:]) for r in queries.document_tokens(spark, str(tmp_path)).collect()) == want


def test_settled_characters_are_cut_alike():
    own = token_counts.load_tokenizer().load().pre_tokenizer
    for c in map(chr, range(0x20000)):
        if not 0xD800 <= ord(c) < 0xE000 and not token_counts.UNSETTLED.search(c):
            text = f"x{c}1{c}{c}."
            assert token_counts.PRE_TOKEN.findall(text) == [text[a:b] for _, (a, b) in own.pre_tokenize_str(text)], hex(ord(c))


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, token_counts.load_tokenizer()).count() == 0
