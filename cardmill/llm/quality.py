"""Text quality learned from trusted good texts and unlabelled ones.

No bad text is shown to the training. A small network is fitted by
minimising the non-negative unbiased risk: the loss of the unlabelled texts as
negatives, less the share of it that the good texts among them cause, may not
fall below zero. That share needs the class prior, the part of good texts among
all texts. It is estimated from the same two samples: above any score, the part
of all texts is at least the prior times the part of good texts, and nearly
equal to it where next to no bad text scores so high.

Texts are described by how they are written, not by their words: the mix of
ASCII characters, capitals, letters outside ASCII, word and line lengths, and
how much of the text repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.samples import bounded_sample

#: Most trusted texts, and most unlabelled texts, that training uses.
TRAINING_TEXTS = 8000
HIDDEN = 16
STEPS = 800
BATCH = 512
RATE = 0.01
#: Chance that a confidence bound of the class prior is wrong.
DOUBT = 0.1
MARKS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
N_FEATURES = len(MARKS) + 10


def features(text: str) -> np.ndarray:
    """How a text is written, as numbers that don't grow with its length."""
    data = text.encode()
    if not data.strip():
        return np.zeros(N_FEATURES, np.float32)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.splitlines()
    capitals, smalls, foreign = counts[65:91].sum(), counts[97:123].sum(), counts[128:].sum()
    n = len(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    out = [capitals / max(1, capitals + smalls), smalls / len(data), foreign / len(data), counts[48:58].sum() / len(data),
           counts[:32].sum() / len(data), min(1, (len(data) - n) / n / 20), len(set(words)) / n, pairs / max(1, n - 1),
           len(set(lines)) / len(lines), min(1, n / 50)]
    return np.concatenate((np.minimum(1, np.sqrt(counts[MARKS] / n)), out)).astype(np.float32)


def features_column(text: Column) -> Column:
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or "") for t in texts], pa.list_(pa.float32()))

    return F.arrow_udf(of, "array<float>").asNondeterministic()(text)


@dataclass
class QualityNetwork:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    parts: list[np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward(np.clip((x - self.mean) / self.scale, -5, 5), self.parts)[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(x: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ parts[0] + parts[1])
    return hidden, hidden @ parts[2] + parts[3][0]


def _slopes(x: np.ndarray, parts: list[np.ndarray], target: float) -> tuple[float, list[np.ndarray]]:
    """Mean logistic loss of ``x`` against ``target``, and its gradient."""
    hidden, out = _forward(x, parts)
    p = _sigmoid(out)
    loss = -np.log(np.maximum(p if target else 1 - p, 1e-12)).mean()
    error = (p - target) / len(x)
    inner = error[:, None] * parts[2] * (1 - hidden ** 2)
    return loss, [x.T @ inner, inner.sum(0), hidden.T @ error, np.array([error.sum()])]


def _fitted(good: np.ndarray, unlabelled: np.ndarray, slope: Callable, seed: int) -> QualityNetwork:
    """Descend along ``slope``, a function of some good rows, some unlabelled rows and the network's parts."""
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 0.02
    g, u = (np.clip((x - mean) / scale, -5, 5) for x in (good, unlabelled))
    parts = [rng.normal(0, 0.2, (N_FEATURES, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        down = slope(g[rng.integers(0, len(g), BATCH)], u[rng.integers(0, len(u), BATCH)], parts)
        for p, a, b, s in zip(parts, first, second, down, strict=True):
            s = s + 1e-4 * p
            a += 0.1 * (s - a)
            b += 0.001 * (s ** 2 - b)
            p -= RATE * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return QualityNetwork(mean, scale, parts)


def class_prior(good: np.ndarray, unlabelled: np.ndarray, seed: int = 11) -> float:
    """The share of good rows among the unlabelled.

    A network learns to tell both samples apart on one half of each. On the other
    halves, the share is read at the score where its upper confidence bound is least.
    """

    def slope(some_g: np.ndarray, some_u: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
        return [a + b for a, b in zip(_slopes(some_g, parts, 1)[1], _slopes(some_u, parts, 0)[1], strict=True)]

    network = _fitted(good[::2], unlabelled[::2], slope, seed)
    g, u = (np.sort(network.scores(x[1::2] if len(x) > 1 else x)) for x in (good, unlabelled))
    above_g, above_u = (1 - np.searchsorted(x, g) / len(x) for x in (g, u))
    doubt = np.sqrt(np.log(4 / DOUBT) / 2 / len(g)) + np.sqrt(np.log(4 / DOUBT) / 2 / len(u))
    best = ((above_u + doubt) / above_g).argmin()
    return float(np.clip(above_u[best] / above_g[best], 1 / len(unlabelled), 1))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 11) -> QualityNetwork:
    """Minimise the non-negative unbiased risk for a given share of good texts among the unlabelled."""

    def slope(some_g: np.ndarray, some_u: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
        _, as_good = _slopes(some_g, parts, 1)
        over, g_bad = _slopes(some_g, parts, 0)
        under, u_bad = _slopes(some_u, parts, 0)
        if under - prior * over >= 0:
            return [prior * a + c - prior * b for a, b, c in zip(as_good, g_bad, u_bad, strict=True)]
        # The estimate has gone below zero, so it is raised again.
        return [prior * b - c for b, c in zip(g_bad, u_bad, strict=True)]

    return _fitted(good, unlabelled, slope, seed)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        most: int = TRAINING_TEXTS) -> QualityNetwork | None:
    """Train on bounded samples of texts labelled good and of all texts; None if either is empty. No other label is read."""
    trusted = labels.where((F.col(label_col) == 1) & F.col(id_col).isNotNull())
    chosen = bounded_sample(trusted, id_col, most, [id_col]).distinct()
    described = [F.col(id_col).alias("id"), features_column(F.col(text_col)).alias("f")]

    def gathered(rows: DataFrame) -> np.ndarray:
        # Rows that share an id are ordered by their features, so that equal tables give equal networks.
        found = sorted(zip(*rows.toPandas()[["id", "f"]].to_dict("list").values(), strict=True), key=lambda r: (str(r[0]), tuple(r[1])))
        return np.array([f for _, f in found], np.float64).reshape(-1, N_FEATURES)

    good = gathered(docs.join(F.broadcast(chosen), id_col).select(*described))
    unlabelled = gathered(bounded_sample(docs, id_col, most, described))
    return train(good, unlabelled, class_prior(good, unlabelled)) if len(good) and len(unlabelled) else None


def quality_column(text: Column, model: QualityNetwork | None) -> Column:
    """The probability that a text is good; null counts as empty. Without a model every score is 0.5."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([features(t.as_py() or "") for t in texts]).reshape(-1, N_FEATURES)
            yield pa.array(model.scores(rows), pa.float64())

    return F.lit(0.5) if model is None else F.arrow_udf(of, "double").asNondeterministic()(text)
