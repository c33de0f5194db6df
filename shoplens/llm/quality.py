"""Text quality by a generalised additive model with pairwise interactions.

Boosting visits the features in turn and adds a small tree on that one feature to a lookup table
of log-odds by bin; afterwards it does the same for the pairs of features that explain most of
what is left. A text's score is the sum of its bins' entries, looked up for a whole batch at once.

The model is fitted on a bounded sample of labelled texts (``most_rows``, those with the smallest
hashed ids); their features are computed by Spark, and only the features reach the driver. Scores
depend on nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import SPACED, slices, split

FEATURES = (
    "log words", "mean word length", "longest word", "distinct words", "repeats of the word before", "share of the commonest word",
    "capitals", "words in capitals", "digits", "symbols", "words that end in a symbol", "full stops and commas", "bars",
    "beyond ASCII", "log words per line", "distinct lines",
)
_CLASS = {
    "capitals": range(0x41, 0x5B), "small": range(0x61, 0x7B), "digits": range(0x30, 0x3A), "stops": b".,;:'\"()-?",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~", "bars": b"|", "beyond": range(0x80, 0x100), "lines": b"\n",
}


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; a text without words has zeros."""
    texts = texts.cast(pa.string()).fill_null("")
    out = np.zeros((len(texts), len(FEATURES)))
    for start, stop in slices(texts):
        part = texts.slice(start, stop - start)
        words, at, _, first, last = split(part, SPACED)
        if not len(words):
            continue
        offsets = np.frombuffer(part.buffers()[1], np.int32, len(part) + 1, part.offset * 4).astype(np.int64)
        data = np.frombuffer(part.buffers()[2], np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0]))
        offsets = offsets - offsets[0]
        member = {}
        for name, chars in _CLASS.items():
            table = np.zeros(256, np.int32)
            table[[*chars]] = 1
            member[name] = np.concatenate([[0], np.cumsum(table[data])])
        rate = lambda name: np.diff(member[name][offsets])
        inside = lambda name: member[name][last] - member[name][first]
        size, count = np.maximum(np.diff(offsets), 1), np.diff(at)
        some = np.flatnonzero(count)
        length = last - first
        per_text = lambda x, f=np.add: f.reduceat(x, at[:-1][some])
        n = count[some]
        again = np.concatenate([[False], words[1:] == words[:-1]])
        again[at[:-1][some]] = False
        shouted = (inside("capitals") >= 2) & (inside("small") == 0)
        symbol_end = member["symbols"][last] - member["symbols"][last - 1]
        groups = [np.unique(words[a:b], return_counts=True)[1] for a, b in zip(at[:-1][some], at[1:][some])]
        lines = [x.split("\n") for x in part.take(pa.array(some)).to_pylist()]
        out[start + some] = np.column_stack([
            np.log(n), per_text(length) / n, np.minimum(per_text(length, np.maximum), 200), [len(g) for g in groups] / n,
            per_text(again.astype(int)) / n, [g.max() for g in groups] / n, rate("capitals")[some] / size[some],
            per_text(shouted.astype(int)) / n, rate("digits")[some] / size[some], rate("symbols")[some] / size[some],
            per_text(symbol_end) / n, rate("stops")[some] / size[some], rate("bars")[some] / size[some], rate("beyond")[some] / size[some],
            np.log(n / (rate("lines")[some] + 1)), [len(set(x)) / len(x) for x in lines],
        ])
    return out


@dataclass
class AdditiveModel:
    """Log-odds as a sum of lookup tables over one or two binned features."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x[:, j], "right") for j, c in enumerate(self.cuts)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _step(gradient: np.ndarray, weight: np.ndarray, damping: float) -> np.ndarray:
    """A one-split tree along the last axis: the steps that lower the loss most, for each bin."""
    g, h = np.cumsum(gradient, -1), np.cumsum(weight, -1)
    left_g, left_h, right_g, right_h = g, h, g[..., -1:] - g, h[..., -1:] - h
    gain = left_g**2 / (left_h + damping) + right_g**2 / (right_h + damping)
    best = np.argmax(gain, -1)[..., None]
    take = lambda x: np.take_along_axis(x, best, -1)
    left = np.arange(g.shape[-1]) <= best
    return np.where(left, take(left_g) / (take(left_h) + damping), take(right_g) / (take(right_h) + damping))


def fit(x: np.ndarray, y: np.ndarray, bins: int = 64, rounds: int = 150, pairs: int = 8, rate: float = 0.1, damping: float = 5.0) -> AdditiveModel:
    """Fit the tables by cyclic boosting. Without both labels, every score is the labels' mean."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    if len(np.unique(y)) < 2:
        return model
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = (np.bincount(b[:, j], v, len(table)) for v in slopes())
            step = rate * _step(g, h, damping)
            table += step
            total += step[b[:, j]]

    def grid(i: int, j: int, v: np.ndarray) -> np.ndarray:
        shape = len(model.tables[i]), len(model.tables[j])
        return np.bincount(b[:, i] * shape[1] + b[:, j], v, shape[0] * shape[1]).reshape(shape)

    g, h = slopes()
    left = {p: (grid(*p, g) ** 2 / (grid(*p, h) + damping)).sum() for p in combinations(range(x.shape[1]), 2)}
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in sorted(left, key=left.get)[-pairs:]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            g, h = (grid(i, j, v) for v in slopes())
            # Depth two: the first feature is split at its middle bin, each side by the second feature.
            middle = max(1, len(table) // 2)
            step = np.zeros_like(table)
            for side in (slice(None, middle), slice(middle, None)):
                if len(table[side]):
                    step[side] = rate * _step(g[side].sum(0), h[side].sum(0), damping)
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", most_rows: int = 20_000) -> AdditiveModel:
    """Fit on the texts of at most ``most_rows`` labelled ids. NULL ids and labels are left out."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(most_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])

    chosen = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("id")).join(F.broadcast(known), "id")
    rows = chosen.select("text", "label").mapInArrow(measure, "label int, x array<double>").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    order = np.lexsort([*x.T, rows["label"]])  # rows arrive in any order; sums should not depend on it
    return fit(x[order], rows["label"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the chance from 0 to 1 that a text is good. NULL is scored as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)))

    return docs.withColumn(name, scored(F.col(text)))
