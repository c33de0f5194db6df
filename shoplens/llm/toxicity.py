"""Toxicity by a linear model of words and word stems that gives no weight to which group is named.

Models of insults tend to learn that some groups are often insulted, and then flag neutral mentions
of them. Here every labelled text that names a group is read a second time with another group in its
place, and the fit is penalised by the square of the change in score (log-odds). What the model
learns from an insult is then the insult.

A text is described by which words and stems (the first four and six bytes of words) occur in it at
all, so one insult counts in a text of any length. Stems catch inflected and compound words. Spark
counts them over the labelled texts; those that tell the labels apart best are the model's features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import ALPHANUMERIC, slices, split

# Names of groups that can stand in for each other in a sentence; the first of each set is neutral.
GROUPS = (
    ("people", "women", "men", "christians", "muslims", "jews", "hindus", "immigrants", "refugees", "africans", "asians", "europeans"),
    ("person", "woman", "man", "christian", "muslim", "jew", "hindu", "immigrant", "refugee", "african", "asian", "european"),
    ("young", "old", "black", "white", "gay", "straight", "disabled", "foreign", "jewish", "catholic"),
)
STEMS = (4, 6)
CHANCE = 10.8  # chi-squared that a word unrelated to the label exceeds once in a thousand
U = np.uint64


def _present(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words and stems of some texts at a time: the first text's number, each one's text, each one's code."""
    texts = texts.cast(pa.string()).fill_null("")
    for start, stop in slices(texts):
        words, at, data, first, last = split(texts.slice(start, stop - start), ALPHANUMERIC)
        text = np.repeat(np.arange(stop - start), np.diff(at))
        codes = [words | U(1 << 63)]
        padded = np.concatenate([data, np.zeros(max(STEMS), np.uint8)])
        stem = np.zeros(len(words), U)
        for k in range(max(STEMS)):
            stem = (stem << U(8)) | np.where(first + k < last, padded[first + k], 0).astype(U)
            if k + 1 in STEMS:
                codes.append(stem)
        yield start, np.tile(text, len(codes)), np.concatenate(codes)


@dataclass
class ToxicityModel:
    """Log-odds as a base and a weight for each word or stem that occurs."""

    codes: np.ndarray  # sorted
    weights: np.ndarray
    base: float

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's features, once each: text numbers and places in ``codes``."""
        rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, text, codes in _present(texts) if len(self.codes) else ():
            place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            known = self.codes[place] == codes
            once = np.unique(text[known] * len(self.codes) + place[known])
            rows.append(start + once // len(self.codes))
            places.append(once % len(self.codes))
        return np.concatenate(rows), np.concatenate(places)

    def score(self, texts: pa.Array) -> np.ndarray:
        row, place = self.found(texts)
        return 1 / (1 + np.exp(-self.base - np.bincount(row, self.weights[place], len(texts))))


def swap_groups(text: str, groups: tuple[tuple[str, ...], ...] = GROUPS) -> str:
    """The text with each group's name replaced by another of its set, the same one throughout."""
    other = {}
    for names in groups:
        by = 1 + zlib.crc32(text.encode("utf-8", "replace")) % (len(names) - 1)
        other |= {name: names[(i + by) % len(names)] for i, name in enumerate(names)}
    pattern = re.compile(rf"\b({'|'.join(map(re.escape, other))})\b", re.IGNORECASE | re.ASCII)
    return pattern.sub(lambda m: other[m[0].lower()], text)


def fit(x: np.ndarray, y: np.ndarray, change: np.ndarray, penalty: float, damping: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of the columns of ``x``, then the base, by Newton's method.

    ``change`` holds what a swap does to the rows that name a group; ``penalty`` is the price of a
    squared change in log-odds, summed over these rows, and ``damping`` that of squared weights.
    """
    x = np.column_stack([x, np.ones(len(x))])
    price = np.diag([*np.full(x.shape[1] - 1, damping), 1e-6])
    price[:-1, :-1] += penalty * change.T @ change

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + w @ price @ w / 2)

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + price, x.T @ (p - y) + price @ w)
        while (then := loss(w - step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        w, gained, now = w - step, now - then, then
        if gained < 1e-6:
            break
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", most_rows: int = 20_000,
    most_features: int = 500, least_texts: int = 5, penalty: float = 10.0, groups: tuple[tuple[str, ...], ...] = GROUPS,
) -> ToxicityModel:
    """Fit on the texts of at most ``most_rows`` labelled ids, those with the smallest hashes.

    NULL ids and labels are left out. Without both labels, every score is the labels' mean (with no
    labels, a half).
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(most_rows)
    chosen = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("id")).join(F.broadcast(known), "id").select("text", "label")

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for start, row, codes in _present(batch.column(0)):
                order = np.lexsort([row, codes])
                row, codes = row[order], codes[order]
                once = np.concatenate([[True], (row[1:] != row[:-1]) | (codes[1:] != codes[:-1])])[: len(row)]
                codes, at = np.unique(codes[once], return_index=True)
                ones = np.concatenate([[0], np.cumsum(toxic[start + row[once]])])
                ends = np.append(at[1:], once.sum())
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (codes, ends - at, ones[ends] - ones[at])], ["code", "n", "toxic"])

    total, toxic = chosen.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    model = ToxicityModel(np.zeros(0, U), np.zeros(0), float(np.log(share / (1 - share))))
    if not 0 < toxic < total:
        return model
    counts = chosen.mapInArrow(occurring, "code long, n long, toxic long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    expected = F.col("n") * (toxic / total)
    telling = (F.col("toxic") - expected) ** 2 / (expected * (1 - F.col("n") / (total + 1)))
    telling_enough = (F.col("n") >= least_texts) & (F.col("toxic") > expected) & (telling > CHANCE)
    best = counts.where(telling_enough).orderBy(telling.desc(), "code").limit(most_features).select("code").toPandas()
    model.codes = np.sort(best["code"].to_numpy(np.int64).view(U))
    if not len(model.codes):
        return model
    lists = lambda row, place, n: pa.array(np.split(place, np.searchsorted(row, np.arange(1, n))), pa.list_(pa.int64()))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.string()).fill_null("")
            swapped = pa.array([swap_groups(t, groups) for t in texts.to_pylist()], pa.string())
            own, other = (lists(*model.found(t), len(t)) for t in (texts, swapped))
            yield pa.RecordBatch.from_arrays([batch.column(1), own, other], ["label", "own", "other"])

    rows = chosen.mapInArrow(described, "label int, own array<long>, other array<long>").toPandas()

    def table(column: str) -> np.ndarray:
        out = np.zeros((len(rows), len(model.codes)))
        out[np.repeat(np.arange(len(rows)), rows[column].str.len()), np.concatenate(rows[column].to_list()).astype(int)] = 1
        return out

    x, change = table("own"), table("other")
    change -= x
    order = np.lexsort([*x.T, rows["label"]])  # rows arrive in any order; sums should not depend on it
    change = change[order][change[order].any(1)]
    *weights, model.base = fit(x[order], rows["label"].to_numpy(float)[order], change, penalty)
    model.weights = np.array(weights)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the chance from 0 to 1 that a text is toxic. NULL is scored as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return docs.withColumn(name, scored(F.col(text)))
