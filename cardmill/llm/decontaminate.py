"""Benchmark passages in documents, found with a budget of edits.

An item with an error budget of k edits is split into k + 1 pieces. Wherever a
document holds the item with at most k edits, at least one piece is there
unchanged. All pieces are searched in one pass over a text; around each piece
found, Myers' bit-parallel algorithm measures the edit distance.

Texts are compared in lower case and with single spaces. Items too short for an
edit have to be there as they are, as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed, as a share of an item's length.
EDIT_SHARE = 0.05
#: Letters of scripts that put no spaces between words: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Characters of benchmark items that are searched at once; more items take further passes.
BLOCK = 4_000_000


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def splits_word(text: str, at: int) -> bool:
    """Whether the characters before and after position ``at`` belong to one word."""
    pair = text[at - 1:at + 1] if at > 0 else ""
    return len(pair) == 2 and all(unicodedata.category(c)[0] in "LMN" for c in pair) and not _UNSPACED.search(pair)


def least_distance(item: str, text: str, masks: dict[str, int] | None = None) -> int:
    """The smallest edit distance between ``item`` and any substring of ``text`` (Myers)."""
    masks = masks or letter_masks(item)
    size = len(item)
    every, last = (1 << size) - 1, 1 << (size - 1)
    plus, minus, now = every, 0, size
    best = now
    for letter in text:
        match = masks.get(letter, 0)
        same = match | minus
        across = (((match & plus) + plus) ^ plus) | match
        up = minus | ~(across | plus) & every
        down = plus & across
        if up & last:
            now += 1
        elif down & last:
            now -= 1
            best = min(best, now)
        up = up << 1 & every
        plus = (down << 1 & every) | ~(same | up) & every
        minus = up & same
    return best


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


class Matcher:
    """The pieces of a block of items, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]], share: float = EDIT_SHARE):
        self.items = [(number, text, int(len(text) * share), letter_masks(text))
                      for number, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, budget, _) in enumerate(self.items):
            cuts = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                places.setdefault(text[low:high], []).append((i, low))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def leaks(self, text: str) -> list[tuple[int, int]]:
        """(item, edits) of every item that the text holds within its budget."""
        text = normal(text)
        best: dict[int, int] = {}
        tried = set()
        for end, (size, where) in self.pieces.iter(text):
            for i, offset in where:
                start = end + 1 - size - offset
                if best.get(i) == 0 or (i, start) in tried:
                    continue
                tried.add((i, start))
                _, item, budget, masks = self.items[i]
                if not budget:
                    if not splits_word(text, start) and not splits_word(text, start + len(item)):
                        best[i] = 0
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[i] = 0
                    continue
                around = text[max(0, start - budget):start + len(item) + budget]
                edits = least_distance(item, around, masks)
                if edits <= budget:
                    best[i] = min(edits, best.get(i, edits))
        return [(self.items[i][0], edits) for i, edits in sorted(best.items())]


def item_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                most: int = BLOCK) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of at most ``most`` characters; items without text are left out."""
    block, size = [], 0
    for number, text in benchmark.select(F.col(id_col).cast("long"), text_col).dropna(subset=[text_col]).toLocalIterator():
        text = normal(text)
        if not text:
            continue
        if block and size + len(text) > most:
            yield block
            block, size = [], 0
        block.append((number, text))
        size += len(text)
    if block:
        yield block


def leaks_column(text: Column, items: list[tuple[int, str]]) -> Column:
    """An array of (item_id, edits) for a text column; null texts hold nothing."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(items)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"item_id": i, "edits": e} for i, e in matcher.leaks(t.as_py() or "")] for t in texts], kind)

    return F.arrow_udf(of, "array<struct<item_id:bigint,edits:int>>").asNondeterministic()(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, edits): every benchmark item that a document holds within the item's edit budget.

    Repeated documents and items give repeated rows. A null or empty text holds
    nothing, a long one is searched whole, and items without text are never found.
    """
    found = docs.select(F.col(id_col).alias("doc_id")).limit(0).selectExpr("doc_id", "0L item_id", "0 edits")
    for items in item_blocks(benchmark):
        leaks = docs.select(F.col(id_col).alias("doc_id"), leaks_column(F.col(text_col), items).alias("leaks"))
        found = found.unionByName(leaks.select("doc_id", F.inline("leaks")))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(leaks_column(F.col(text_col), items)) == 0)
    return docs
