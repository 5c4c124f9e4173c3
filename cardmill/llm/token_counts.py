"""Token counts of texts without their tokens.

A byte-level tokenizer first cuts a text into pre-tokens and then each of these
into pieces, whatever stands around it. So the pieces are counted once per distinct
pre-token of the whole corpus, and a text's count is the sum over its pre-tokens
and their frequencies. No list of ids is ever built for a text.

Pre-tokens that many texts share go to every task in a table of bounded size,
so none of them becomes a hot join key. All others are joined by a shuffle.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.session import materialize, work_dir

#: How byte-level tokenizers of this family cut texts.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters outside these ranges may be letters in one version of Unicode only; texts with them are cut by the tokenizer itself.
UNSETTLED = re.compile(r"[^\x00-\u0557\u2000-\u206f\u20a0-\ua7cd\uac00-\ud7a3\U0001f300-\U0001f64f]")
#: Most pre-tokens in the table that every task gets, and the longest of them.
SHARED, LONGEST = 400_000, 40
#: Characters of text whose pre-tokens are gathered before they leave a task.
GATHERED = 1 << 24


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file's content. Texts are cut at its added tokens, each of which is one token."""

    source: str

    def load(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer as Library

        return Library.from_str(self.source)

    def cutter(self):
        """A function from a text to (pre-tokens, number of added tokens)."""
        added = [t["content"] for t in json.loads(self.source)["added_tokens"]]
        at_added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        own = self.load().pre_tokenizer

        def cut(text: str) -> tuple[list[str], int]:
            parts = at_added.split(text)
            if UNSETTLED.search(text):
                return [part[a:b] for part in parts for _, (a, b) in own.pre_tokenize_str(part)], len(parts) - 1
            return [t for part in parts for t in PRE_TOKEN.findall(part)], len(parts) - 1

        return cut


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Read a tokenizer file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        source = f.read()
    parts = json.loads(source)
    splitter = parts["pre_tokenizer"] or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    if not plain or parts["normalizer"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]):
        raise ValueError("only byte-level tokenizers without normalizer, prefix space and stripping tokens are supported")
    return Tokenizer(source)


def _vocabulary(tokenizer: Tokenizer):
    """Texts to (token, texts): distinct pre-tokens and in how many texts each occurs, summed up within a task."""
    schema = pa.schema([("token", pa.string()), ("texts", pa.int64())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen, size = tokenizer.cutter(), Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                seen.update(set(cut(text)[0]))
                size += len(text)
                if size > GATHERED:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], schema=schema)
                    seen, size = Counter(), 0
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], schema=schema)

    return of


def _pieces(token: Column, tokenizer: Tokenizer) -> Column:
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = tokenizer.load()
        for tokens in batches:
            yield pa.array([len(e) for e in library.encode_batch(tokens.to_pylist(), add_special_tokens=False)], pa.int64())

    return F.arrow_udf(of, "bigint").asNondeterministic()(token)


def _frequencies(text: Column, tokenizer: Tokenizer, shared: dict[str, int]) -> Column:
    """(known, others): tokens of a text by its added tokens and shared pre-tokens, and the frequencies of its other ones."""
    kind = pa.list_(pa.struct([("token", pa.string()), ("times", pa.int64())]))

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cut = tokenizer.cutter()
        for texts in batches:
            known, others = [], []
            for text in texts:
                found, total = cut(text.as_py() or "")
                rest = []
                for token, times in Counter(found).items():
                    if (pieces := shared.get(token)) is None:
                        rest.append({"token": token, "times": times})
                    else:
                        total += pieces * times
                known.append(total)
                others.append(rest)
            yield pa.StructArray.from_arrays([pa.array(known, pa.int64()), pa.array(others, kind)], ["known", "others"])

    return F.arrow_udf(of, "known bigint, others array<struct<token:string,times:bigint>>").asNondeterministic()(text)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens): one row per row of ``docs``, whatever its id.

    Null and empty texts have no bytes and no tokens. Long texts are counted whole.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text != ''")
    distinct = texts.mapInArrow(_vocabulary(tokenizer), "token string, texts bigint").groupBy("token").agg(F.sum("texts").alias("texts"))
    counted = materialize(distinct.select("token", "texts", _pieces(F.col("token"), tokenizer).alias("pieces")), work_dir(docs.sparkSession, "pre-tokens"))
    # Fewer than SHARED pre-tokens can each make up more than this part of all frequencies.
    often = (counted.agg(F.sum("texts")).first()[0] or 0) / SHARED
    common = (F.col("texts") > often) & (F.length("token") <= LONGEST)
    shared = {r.token: r.pieces for r in counted.where(common).select("token", "pieces").toLocalIterator()}

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       _frequencies(F.col(text_col), tokenizer, shared).alias("found"))
    key = ["row", "doc_id", "n_bytes", "known"]
    others = rows.select("row", "doc_id", "n_bytes", "found.known", F.inline_outer("found.others"))
    joined = others.join(counted.where(~common).select("token", "pieces"), "token", "left")
    return joined.groupBy(*key).agg(F.sum(F.col("times") * F.col("pieces")).alias("rest")).select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
