"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its distinct lower-cased words and the first ``STEM`` bytes
of longer words, each hashed to a slot. Besides a weight, every slot has a small
vector; the product of two vectors is the weight of both terms occurring
together. An insult beside the mention of a group can so count for more than
the two apart, which a sum of single weights can't express.

The model is trained in numpy on a bounded sample of labelled texts. A slot has
a weight only if at least ``LEAST_TEXTS`` of them use it and its share of toxic
texts differs from the overall share by ``LEAST_DEVIATIONS`` standard
deviations, or if it changes how toxic the texts of such a slot are: a word that
is neutral by itself can make another one an insult. Thousands of chance words
would otherwise drown the few that matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.samples import bounded_sample

SLOTS = 1 << 18
STEM = 4
FACTORS = 4
LEAST_TEXTS = 4
LEAST_DEVIATIONS = 4.0
#: Least likelihood ratio statistic of a partner; chance exceeds it once in 20 million pairs.
LEAST_EVIDENCE = 30.0
#: Most labelled texts that training uses.
TRAINING_TEXTS = 12000
EPOCHS = 10
BATCH = 128
RATE = 0.1
DECAY = 1e-4
#: Part of a slot's log odds ratio that its weight starts from.
START = 0.3
_SPACES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def terms(text: str) -> np.ndarray:
    """The slots of a text, each once."""
    words = set(text.lower().encode().translate(_SPACES).split())
    words |= {w[:STEM] + b"*" for w in words if len(w) > STEM}
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % SLOTS).astype(np.int32)


def terms_column(text: Column) -> Column:
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([terms(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    return F.arrow_udf(of, "array<int>").asNondeterministic()(text)


@dataclass
class FactorizationMachine:
    """``weights`` has a row per used slot: its own weight, then its factors. Row 0 stands for all other slots."""

    bias: float
    rows: np.ndarray
    weights: np.ndarray

    def scores(self, lists: list[np.ndarray]) -> np.ndarray:
        """Probabilities for texts given by their slots."""
        ends = np.cumsum([0] + [len(x) for x in lists])
        flat = self.rows[np.concatenate([*lists, np.zeros(0, np.int32)])]
        owner = np.repeat(np.arange(len(lists)), np.diff(ends))
        owner, flat = owner[flat > 0], flat[flat > 0]
        return 1 / (1 + np.exp(-np.clip(_outputs(self.bias, self.weights, flat, owner, len(lists))[0], -40, 40)))


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Column sums of ``values`` per owner; owners ascend."""
    out = np.zeros((n, values.shape[1]))
    if len(owner):
        starts = np.flatnonzero(np.r_[True, np.diff(owner) > 0])
        out[owner[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def _outputs(bias, weights, flat, owner, n) -> tuple[np.ndarray, np.ndarray]:
    """Model output and factor sums per text."""
    x = weights[flat]
    sums, squares = _sums(x, owner, n), _sums(x[:, 1:] ** 2, owner, n)
    return bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1), sums[:, 1:]


def _partners(lists: list[np.ndarray], labels: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Slots beside which the texts of a slot in ``used`` are toxic clearly more or less often than otherwise."""
    flat = np.concatenate([*lists, np.zeros(0, np.int32)])
    by = np.argsort(flat, kind="stable")
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])[by]
    low, high = (np.searchsorted(flat[by], used, side) for side in ("left", "right"))
    found = [np.zeros(0, np.int64)]
    for a, b in zip(low, high, strict=True):
        texts = owner[a:b]
        beside, toxic = np.concatenate([lists[i] for i in texts]), np.repeat(labels[texts], [len(lists[i]) for i in texts])
        slots, place, count = np.unique(beside, return_inverse=True, return_counts=True)
        hits = np.bincount(place, toxic)
        share = (labels[texts].sum() + 0.5) / (len(texts) + 1)
        clean = count - hits
        evidence = 2 * (hits * np.log(np.maximum(hits, 1) / (count * share)) + clean * np.log(np.maximum(clean, 1) / (count * (1 - share))))
        found.append(slots[(count >= LEAST_TEXTS) & (evidence >= LEAST_EVIDENCE)])
    return np.unique(np.concatenate(found))


def train(lists: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    rate = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    flat = np.concatenate([*lists, np.zeros(0, np.int32)])
    count = np.bincount(flat, minlength=SLOTS)
    toxic = np.bincount(flat, np.repeat(labels, [len(x) for x in lists]), SLOTS)
    odd = np.abs(toxic - count * rate) >= LEAST_DEVIATIONS * np.sqrt(count * rate * (1 - rate))
    used = np.flatnonzero((count >= LEAST_TEXTS) & odd)
    used = np.union1d(used, _partners(lists, labels, used))
    rows = np.zeros(SLOTS, np.int32)
    rows[used] = np.arange(1, len(used) + 1)
    lists = [r[r > 0] for r in (rows[x] for x in lists)]
    weights = np.zeros((len(used) + 1, 1 + FACTORS))
    # A slot starts from its own evidence; terms that mostly occur together would otherwise share one weight.
    odds = np.log((toxic[used] + rate) / (count[used] - toxic[used] + 1 - rate)) - np.log(rate / (1 - rate))
    weights[1:, 0] = START * odds
    weights[1:, 1:] = rng.normal(0, 0.01, (len(used), FACTORS))
    bias, totals, bias_total = float(np.log(rate / (1 - rate))), np.full_like(weights, 1e-2), 1e-2
    for _ in range(EPOCHS):
        order = rng.permutation(len(lists))
        for at in range(0, len(order), BATCH):
            pick = order[at:at + BATCH]
            flat = np.concatenate([lists[i] for i in pick])
            owner = np.repeat(np.arange(len(pick)), [len(lists[i]) for i in pick])
            out, sums = _outputs(bias, weights, flat, owner, len(pick))
            error = 1 / (1 + np.exp(-np.clip(out, -40, 40))) - labels[pick]
            each = error[owner, None] * np.c_[np.ones(len(flat)), sums[owner] - weights[flat, 1:]]
            slots, place = np.unique(flat, return_inverse=True)
            slope = np.stack([np.bincount(place, each[:, c], len(slots)) for c in range(1 + FACTORS)], 1) + DECAY * len(pick) * weights[slots]
            totals[slots] += slope ** 2
            weights[slots] -= RATE * slope / np.sqrt(totals[slots])
            bias_total += error.sum() ** 2
            bias -= RATE * error.sum() / np.sqrt(bias_total)
    return FactorizationMachine(float(bias), rows, weights.astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        most: int = TRAINING_TEXTS) -> FactorizationMachine:
    """Train on a bounded sample of ``labels``; null labels don't count. Without any label every score is 0.5."""
    chosen = bounded_sample(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()), id_col, most)
    chosen = chosen.groupBy(id_col).agg(F.max(label_col).cast("int").alias("_label"))
    got = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
           .select(F.col(id_col).alias("id"), terms_column(F.col(text_col)).alias("terms"), "_label").toPandas().sort_values("id"))
    if got.empty:
        return FactorizationMachine(0.0, np.zeros(SLOTS, np.int32), np.zeros((1, 1 + FACTORS), np.float32))
    return train([np.array(x, np.int32) for x in got["terms"]], got["_label"].to_numpy())


def toxicity_column(text: Column, model: FactorizationMachine) -> Column:
    """The probability that a text is toxic; null and empty texts get the score of a text without terms."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(
                model.scores([terms(t.as_py() or "") for t in texts[i:i + 256]]) for i in range(0, len(texts), 256))]), pa.float64())

    return F.arrow_udf(of, "double").asNondeterministic()(text)
