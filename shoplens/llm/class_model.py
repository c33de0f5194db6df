"""Scoring texts by a Brown class-based bigram model.

Every word of the training texts has a class. Exchange clustering settles the ``most_clustered`` most
frequent words: each in turn moves to the class that raises the likelihood of the corpus's class
bigrams most. Every other word then joins the class that makes the classes seen around it likeliest.
A text's probability is the product of class transitions and of words within their classes:

    P(word | before) = P(class | last class before) * P(word | class)

Each class keeps one place for unseen words, which leave the last class in memory as it was. Class
transitions are smoothed towards the classes' own frequencies.

Counts cover the whole training part. The classes of the ``most_known`` most frequent words travel
to the tasks; rarer words get theirs by a join, so the vocabulary may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.tables import cut
from shoplens.llm.words import SPACED, U, slices, split

END = U(0x5BD1E9955BD1E995)  # stands for the end of a text, which is a token like others
SMOOTHING = 20.0
SCORES = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts: first row, the hashes of all words and ends, and where each text begins."""
    for start, stop in slices(texts):
        words, at, *_ = split(texts.slice(start, stop - start), SPACED)
        yield start, np.insert(words, at[1:], END), at + np.arange(len(at))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """The class of each word, from the counts of words (rows) followed by words (columns)."""
    n = len(pairs)
    own = np.arange(n) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # by word: counts of the next and last class
    joint = member.T @ after
    f = lambda x: x * np.log(np.maximum(x, 1.0))
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            old, self_count = own[w], pairs[w, w]
            r, l = after[w].copy(), before[w].copy()
            r[old] -= self_count
            l[old] -= self_count
            joint[old] -= r
            joint[:, old] -= l
            joint[old, old] -= self_count
            diagonal = joint.diagonal()
            gain = (f(joint + r) - f(joint)).sum(1) + (f(joint + l[:, None]) - f(joint)).sum(0)
            gain += f(diagonal + r + l + self_count) - f(diagonal + r) - f(diagonal + l) + f(diagonal)
            rows, columns = joint.sum(1) + l, joint.sum(0) + r  # these grow wherever the word goes
            gain -= f(rows + r.sum() + self_count) - f(rows) + f(columns + l.sum() + self_count) - f(columns)
            new = int(gain.argmax())
            joint[new] += r
            joint[:, new] += l
            joint[new, new] += self_count
            if new != old:
                own[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
                moved += 1
        if moved <= n // 200:
            break
    return own


@dataclass
class ClassModel:
    """What the tasks need to score a text, but for the counts and classes of rare words."""

    words: np.ndarray  # the known words' hashes, in order
    counts: np.ndarray  # their counts
    classes: np.ndarray  # their classes
    transitions: np.ndarray  # log10 P(class | last class); the last row is the start of a text
    places: np.ndarray  # by class: its tokens, its distinct words and the place for unseen words
    total: int
    distinct: int

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the known ones, and whether it is one."""
        if not len(self.words):
            return np.zeros(len(words), int), np.zeros(len(words), bool)
        found = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return found, self.words[found] == words


def last_class(classes: np.ndarray, other: int, at: np.ndarray) -> np.ndarray:
    """For each token the last class before it in its text, skipping ``other``; at first ``other``."""
    place = np.where(classes != other, np.arange(len(classes)), -1)
    latest = np.maximum.accumulate(np.concatenate([[-1], place[:-1]]))
    inside = latest >= np.repeat(at[:-1], np.diff(at))
    return np.where(inside, classes[latest], other)


def _transitions(joint: np.ndarray) -> np.ndarray:
    """log10 P(class | last class) from the counts of last classes (rows) and classes (columns)."""
    share = (joint.sum(0) + 1) / (joint.sum() + joint.shape[1])
    return np.log10((joint + SMOOTHING * share) / (joint.sum(1, keepdims=True) + SMOOTHING))


def fit_classes(
    docs: DataFrame, text: str = "text", classes: int = 40, most_clustered: int = 1024, most_known: int = 1 << 18
) -> tuple[ClassModel, DataFrame]:
    """The model learnt from all texts, and the counts and classes of all their words (word, n, class)."""
    model, counts = _fit_words(docs, text, classes, most_clustered, most_known)
    model.transitions = _fit_transitions(_classed(docs.select(text), model, counts, text), classes)
    return model, counts


def _fit_words(docs: DataFrame, text: str, classes: int, most_clustered: int, most_known: int) -> tuple[ClassModel, DataFrame]:
    """The model but for its transitions, and the counts and classes of all words."""
    if not 0 < classes < 256:
        raise ValueError("classes must be from 1 to 255")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [words for _, words, _ in tokens(batch.column(0))]
            word, n = np.unique(np.concatenate(parts or [np.zeros(0, U)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    texts = docs.select(text)
    counts = cut(texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    seeds = counts.orderBy(F.desc("n"), "word").limit(most_clustered).toArrow()
    word, n = seeds.column("word").to_numpy().view(U), seeds.column("n").to_numpy()
    order, clustered = np.argsort(word), len(word)
    word, n = word[order], n[order]
    seed = ClassModel(word, n, np.arange(clustered), np.zeros((0, 0)), np.zeros(0), 0, 0)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of each clustered word, or the start, followed by each clustered word or another."""
        seen = np.zeros((clustered + 1) ** 2, np.int64)
        for batch in batches:
            for _, words, at in tokens(batch.column(0)):
                place, found = seed.look_up(words)
                own = np.where(found, place, clustered)
                np.add.at(seen, last_class(own, clustered, at) * (clustered + 1) + own, 1)
        pair = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int32()), pa.array(seen[pair])], ["pair", "n"])

    pairs = np.zeros((clustered + 1) ** 2)
    summed = texts.mapInArrow(follow, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[summed.column("pair").to_numpy()] = summed.column("n").to_numpy()
    pairs = pairs.reshape(clustered + 1, clustered + 1)[:, :-1]
    own = exchange_classes(pairs[:-1], min(classes, max(clustered, 1)))
    joint = np.eye(classes + 1)[np.append(own, classes)].T @ pairs @ np.eye(classes)[own]
    seed.classes = own
    counts = cut(_join_classes(texts, seed, _transitions(joint), classes).union(
        docs.sparkSession.createDataFrame(list(zip(word.view(np.int64).tolist(), n.tolist(), own.tolist())), "word bigint, n bigint, class int")
    ))

    places = np.ones(classes)
    for number, size, distinct in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        places[number] += size + distinct
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = counts.orderBy(F.desc("n"), "word").limit(most_known).toArrow()
    word = known.column("word").to_numpy().view(U)
    order = np.argsort(word)
    n, own = known.column("n").to_numpy()[order], known.column("class").to_numpy()[order]
    return ClassModel(word[order], n, own, np.zeros((0, 0)), places, total, distinct), counts


def _fit_transitions(rows: DataFrame, classes: int) -> np.ndarray:
    """log10 P(class | last class) over classed texts."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of each class, or the start, followed by each class."""
        seen = np.zeros((classes + 1) ** 2, np.int64)
        for batch in batches:
            for _, own, at, *_ in _sequences(batch, classes):
                seen += np.bincount(last_class(own, classes, at) * (classes + 1) + own, minlength=len(seen))
        pair = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int32()), pa.array(seen[pair])], ["pair", "n"])

    joint = np.zeros((classes + 1) ** 2)
    summed = rows.select("_classes", "_rare").mapInArrow(change, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    joint[summed.column("pair").to_numpy()] = summed.column("n").to_numpy()
    return _transitions(joint.reshape(classes + 1, classes + 1)[:, :-1])


def _join_classes(texts: DataFrame, seed: ClassModel, transitions: np.ndarray, classes: int) -> DataFrame:
    """(word, n, class) for all words but the clustered ones, by the clustered words around them."""
    wide = classes + 1
    sizes = np.bincount(seed.classes, seed.counts, classes) if len(seed.words) else np.zeros(classes)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each word stands between the same two classes."""
        for batch in batches:
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint16))]
            for _, words, at in tokens(batch.column(0)):
                place, found = seed.look_up(words)
                own = np.where(found, seed.classes[place], classes) if len(seed.words) else np.full(len(words), classes)
                after = last_class(own[::-1], classes, len(own) - at[::-1])[::-1]
                around = last_class(own, classes, at) * wide + after
                parts.append((words[~found].view(np.int64), around[~found].astype(np.uint16)))
            word, around = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort([around, word])
            word, around = word[order], around[order]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (around[1:] != around[:-1])
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(word)))
            yield pa.RecordBatch.from_arrays([pa.array(word[first]), pa.array(around[first], pa.int32()), pa.array(n, pa.int64())], ["word", "around", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The class under which a word and what surrounds it are likeliest."""
        for batch in batches:
            around, n = batch.column("seen").flatten().flatten()
            around, n = around.to_numpy(), n.to_numpy()
            row = np.repeat(np.arange(len(batch)), batch.column("seen").value_lengths().to_numpy())
            table = lambda side: np.bincount(row * wide + side, n, len(batch) * wide).reshape(-1, wide)
            before, after, total = table(around // wide), table(around % wide), np.bincount(row, n, len(batch))
            gain = before @ transitions + after[:, :-1] @ transitions[:-1].T - total[:, None] * np.log10(np.maximum(sizes, 1))
            gain[:, sizes == 0] = -np.inf
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(total.astype(np.int64)), pa.array(gain.argmax(1), pa.int32())], ["word", "n", "class"])

    # Dealt by word alone, the rows serve both groupings and are shuffled once.
    seen = texts.mapInArrow(surround, "word bigint, around int, n bigint").repartition("word").groupBy("word", "around").agg(F.sum("n").alias("n"))
    return seen.groupBy("word").agg(F.collect_list(F.struct("around", "n")).alias("seen")).mapInArrow(choose, "word bigint, n bigint, class int")


def _classed(docs: DataFrame, model: ClassModel, counts: DataFrame, text: str) -> DataFrame:
    """Each text as its words' classes, a byte each, with the rare words' counts and classes beside it.

    ``_seen`` and ``_inner`` sum up the known words' log10 counts and shares of their classes.
    """
    names = [c for c in docs.columns if c != text]
    missing = len(model.places)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        seen = np.log10(model.counts + 1)
        inner = seen - np.log10(model.places)[model.classes]
        for batch in batches:
            columns = [[], [], [], [], []]
            for _, words, at in tokens(batch.column(text)):
                place, found = model.look_up(words)
                take = lambda x, default: np.where(found, x[place], default) if len(x) else np.full(len(words), default)
                sums = lambda x: np.add.reduceat(x, at[:-1])
                own = take(model.classes, missing).astype(np.uint8).tobytes()
                rare = np.split(words[~found].view(np.int64), np.cumsum(sums((~found).astype(int)))[:-1])
                spans = [own[i:j] for i, j in zip(at, at[1:])]
                for column, x in zip(columns, (sums(found.astype(int)), sums(take(seen, 0.0)), sums(take(inner, 0.0)), spans, rare)):
                    column.extend(x)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.int64())))]
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, *arrays], [*names, "_known", "_seen", "_inner", "_classes", "_words"])

    schema = docs.select(*names).schema
    kinds = {"_known": T.LongType(), "_seen": T.DoubleType(), "_inner": T.DoubleType(), "_classes": T.BinaryType(), "_words": T.ArrayType(T.LongType())}
    for name, kind in kinds.items():
        schema = schema.add(name, kind)
    rows = cut(docs.mapInArrow(classify, schema)).withColumn("_row", F.monotonically_increasing_id())
    rare = rows.select("_row", F.posexplode("_words").alias("at", "word")).join(counts, "word")
    rare = rare.groupBy("_row").agg(F.collect_list(F.struct("at", "n", "class")).alias("_rare"))
    return rows.drop("_words").join(rare, "_row", "left").drop("_row")


def _sequences(batch: pa.RecordBatch, missing: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of classed texts: the rows, all classes, where each text begins, and by rare word its row, count and class."""
    for start, stop in slices(batch.column("_classes")):
        part = batch.slice(start, stop - start)
        column, rare = part.column("_classes"), part.column("_rare")
        at = np.frombuffer(column.buffers()[1], np.int32, len(part) + 1, column.offset * 4).astype(np.int64)
        own = np.frombuffer(column.buffers()[2], np.uint8)[at[0] : at[-1]].astype(np.int64)
        at = at - at[0]
        place, n, number = (x.to_numpy() for x in rare.flatten().flatten())
        row = np.repeat(np.arange(len(part)), rare.value_lengths().fill_null(0).to_numpy())
        open_places = np.flatnonzero(own == missing)
        own[open_places[np.searchsorted(open_places, at[:-1])[row] + place]] = number
        yield part, own, at, row, n, number


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Add the scores of whole texts to all rows; a NULL text is an empty one, which still has its end.

    n_tokens, n_known (tokens that the training part holds), train_tokens, base_score (log10 of the
    product of add-one word frequencies) and score (log10 of the model's probability).
    """
    names = [c for c in docs.columns if c not in (text, *SCORES)]
    return _scored(_classed(docs.select(*names, text), model, counts, text), model, names)


def score_by_own_model(
    docs: DataFrame, learn: str, text: str = "text", classes: int = 40, most_clustered: int = 1024, most_known: int = 1 << 18
) -> DataFrame:
    """As ``score_texts``, under the model learnt from the rows whose column ``learn`` is true.

    All texts are turned into classes once, for learning and scoring alike.
    """
    names = [c for c in docs.columns if c not in (text, *SCORES)]
    model, counts = _fit_words(docs.where(learn), text, classes, most_clustered, most_known)
    classed = _classed(docs.select(*names, text), model, counts, text)
    model.transitions = _fit_transitions(classed.where(learn), classes)
    return _scored(classed, model, names)


def _scored(classed: DataFrame, model: ClassModel, names: list[str]) -> DataFrame:
    """Scores of classed texts, beside the columns ``names``."""
    missing = len(model.places)
    everything = np.log10(model.total + model.distinct + 1)
    # By last class: the next class, or a word that no class has seen.
    unseen = np.log10((10**model.transitions / model.places).sum(1, keepdims=True))
    changes = np.hstack([model.transitions, unseen])
    total, places = model.total, np.log10(model.places)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own, at, row, n, number in _sequences(batch, missing):
                sums = lambda x: np.bincount(row, x, len(part))
                rarely, size = np.log10(n + 1), np.diff(at)
                known = part.column("_known").to_numpy() + np.bincount(row, minlength=len(part))
                base = part.column("_seen").to_numpy() + sums(rarely) - size * everything
                moved = np.add.reduceat(changes[last_class(own, missing, at), own], at[:-1])
                likely = moved + part.column("_inner").to_numpy() + sums(rarely - places[number])
                added = [pa.array(x) for x in (size, known, np.full(len(part), total, np.int64), base, likely)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *added], [*names, *SCORES])

    schema = classed.select(*names).schema
    for name, kind in SCORES.items():
        schema = schema.add(name, kind)
    return classed.mapInArrow(score, schema)
