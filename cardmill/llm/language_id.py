"""Language identification by a convolutional network over bytes.

A text is lower-cased, encoded as UTF-8 and cut into windows of ``WINDOW``
bytes that overlap by three, so every byte sequence that a filter can see lies
in a window. Filters 2, 3 and 4 bytes wide slide over each window, max pooling keeps each
filter's strongest answer, and a softmax layer turns them into probabilities.
A text's prediction is the mean over all of its windows, weighted by length.

The network is trained in numpy on a bounded sample of labelled texts. For
scoring, the filters are rewritten as tables over pairs of bytes: a filter up
to four bytes wide then needs two look-ups per position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.samples import bounded_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
OVERLAP = max(WIDTHS) - 1
#: Most labelled texts that training uses.
TRAINING_TEXTS = 6000
#: Passes over the texts. Each takes another window of a text, from its start to its end.
EPOCHS = 12
BATCH = 64
RATE = 0.01
#: Windows scored at once; bounds memory for long texts.
CHUNK = 128
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``tables[k]`` holds every filter's weight for each byte at offset k; filter columns are ordered by width."""

    tables: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    languages: list[str]

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        first = (self.tables[0][:, None] + self.tables[1][None]).reshape(65536, -1)
        second = (self.tables[2][:, None] + self.tables[3][None]).reshape(65536, -1)
        return np.ascontiguousarray(first), np.ascontiguousarray(second)


def windows(data: bytes) -> np.ndarray:
    """The windows of a text as rows; the last is filled up with zero bytes."""
    step = WINDOW - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    flat = np.zeros(count * step + OVERLAP, np.uint8)
    flat[:len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(flat, WINDOW)[::step]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _pooled(rows: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each filter's strongest answer in each window."""
    two = rows[:, :-1].astype(np.int32) << 8 | rows[:, 1:]
    answers = pairs[0].take(two[:, :-2], axis=0)
    answers += pairs[1].take(two[:, 2:], axis=0)
    return answers.max(1)


def train(texts: list[str], labels: list[str], seed: int = 7) -> ByteNetwork:
    """Fit the network; the same rows in the same order give the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    flat = [np.frombuffer(t.lower().encode().ljust(WINDOW, b"\0"), np.uint8) for t in texts]
    y = np.searchsorted(languages, labels)
    n = FILTERS * len(WIDTHS)
    used = np.repeat([[w > k for w in WIDTHS] for k in range(4)], FILTERS, axis=1)[:, None, :]
    net = ByteNetwork((rng.normal(0, 0.3, (4, 256, n)) * used).astype(np.float32), np.zeros(n, np.float32),
                      rng.normal(0, 0.3, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32), languages)
    parts = [net.tables, net.bias, net.dense, net.dense_bias]
    sums = [np.full_like(p, 1e-6) for p in parts]
    columns = np.arange(n)
    for epoch in range(EPOCHS):
        places = [(len(f) - WINDOW) * epoch // (EPOCHS - 1) for f in flat]
        x = np.stack([f[a:a + WINDOW] for f, a in zip(flat, places, strict=True)])
        order = rng.permutation(len(x))
        for at in range(0, len(order), BATCH):
            pick = order[at:at + BATCH]
            rows = x[pick]
            answers = sum(net.tables[k].take(rows[:, k:WINDOW - 3 + k], axis=0) for k in range(4))
            best = answers.argmax(1)
            top = np.take_along_axis(answers, best[:, None], 1)[:, 0] + net.bias
            hidden = np.maximum(top, 0)
            error = _softmax(hidden @ net.dense + net.dense_bias)
            error[np.arange(len(pick)), y[pick]] -= 1
            error /= len(pick)
            back = (error @ net.dense.T) * (top > 0)
            tables = np.zeros_like(net.tables)
            for k in range(4):
                np.add.at(tables[k], (rows[np.arange(len(pick))[:, None], best + k], columns), back)
            for part, total, slope in zip(parts, sums, (tables * used, back.sum(0), hidden.T @ error, error.sum(0)), strict=True):
                total += slope ** 2
                part -= RATE * 3 * slope / np.sqrt(total)
    return net


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        most: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Train on a bounded sample of rows with a language and a text; None if there is no such row.

    A text longer than all the windows that training takes of it is sent as that
    many pieces, evenly spread from its start to its end.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    text, spare = F.col(text_col), F.length(text_col).cast("long") - WINDOW
    pieces = [F.substring(text, F.floor(spare * i / (EPOCHS - 1)).cast("int") + 1, F.lit(WINDOW)) for i in range(EPOCHS)]
    seen = F.when(F.length(text) <= EPOCHS * WINDOW, text).otherwise(F.concat(*pieces))
    got = bounded_sample(rows, id_col, most).select(seen.alias("text"), F.col(lang_col).alias("lang")).toPandas()
    if got.empty:
        return None
    got = got.sort_values(["text", "lang"])
    return train(got["text"].tolist(), got["lang"].tolist())


def _scores(network: ByteNetwork, pairs, texts: list[str]) -> np.ndarray:
    """Mean probabilities per text; all windows of all texts pass in chunks of equal size."""
    cut = [windows(t.lower().encode()) for t in texts]
    owner = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
    rows = np.concatenate(cut)
    weight = (rows != 0).sum(1).astype(np.float64)
    total = np.zeros((len(texts), len(network.languages)))
    for at in range(0, len(rows), CHUNK):
        part = slice(at, at + CHUNK)
        hidden = np.maximum(_pooled(rows[part], pairs) + network.bias, 0)
        shares = _softmax(hidden @ network.dense + network.dense_bias) * weight[part, None]
        np.add.at(total, owner[part], shares)
    return total / total.sum(1, keepdims=True)


def language_column(text: Column, network: ByteNetwork | None) -> Column:
    """A struct (lang, score) for a text column.

    Texts that are null or hold no letter get ``und`` and score 0, and so does
    every text if there was nothing to learn from.
    """

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = network.pair_tables()
        for texts in batches:
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            group, size = [], 0
            for i in range(len(texts) + 1):
                if i == len(texts) or size > 1 << 20:
                    if group:
                        found = _scores(network, pairs, [texts[j].as_py() for j in group])
                        for j, best, score in zip(group, found.argmax(1), found.max(1), strict=True):
                            langs[j], scores[j] = network.languages[best], score
                    group, size = [], 0
                if i < len(texts) and texts[i].is_valid:
                    group.append(i)
                    size += len(texts[i].as_py())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    worded = F.when(text.rlike(r"\p{L}"), text)
    return F.arrow_udf(of, "lang string, score double").asNondeterministic()(worded)
