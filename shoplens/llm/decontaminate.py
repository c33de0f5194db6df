"""Finding benchmark passages in training texts by suffix arrays over the training words.

Each task sorts the suffixes of its documents' words into suffix arrays and looks every benchmark
suffix up in them by binary search. Suffixes count up to a window's length, and those that begin
with a word run that the benchmark cannot hold are left out, so the arrays stay small. Matches that
continue each other are joined into the longest verbatim ones.

The benchmark goes to the tasks in blocks of a bounded size; one pass over the documents is made
for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.tables import cut, free_name
from shoplens.llm.words import ALPHANUMERIC, slices, split

WINDOW = 10
BLOCK_CHARS = 32_000_000
_MATCHES = "array<struct<item_id:string,first_word:bigint,words:bigint>>"


class Passages:
    """The suffixes of one block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words, at, *_ = split(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.vocabulary = np.unique(words)
        ranks = self.rank(words)
        self.ids = np.array([item for item, _ in items], object)
        self.suffixes = {}  # by window length: the distinct keys, and the places and items behind each
        length = np.diff(at)
        for size in {min(int(n), window) for n in length if n}:
            own = np.flatnonzero(length >= window if size == window else length == size)
            places = np.concatenate([np.arange(at[i], at[i + 1] - size + 1) for i in own])
            owners = np.repeat(own, length[own] - size + 1)
            keys, inverse = np.unique(suffix_keys(ranks, places, size), return_inverse=True)
            order = np.argsort(inverse, kind="stable")
            first = np.searchsorted(inverse[order], np.arange(len(keys) + 1))
            self.suffixes[size] = keys, first, places[order], owners[order]

    def rank(self, words: np.ndarray) -> np.ndarray:
        """1 and up for the benchmark's words in order, 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        found = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[found] == words, found + 1, 0)

    def find(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
        """(document, item, first word in the document, words) of each longest match."""
        ranks = self.rank(words)
        document = np.repeat(np.arange(len(at) - 1), np.diff(at))
        unknown = np.concatenate([[0], np.cumsum(ranks == 0)])
        for size, (keys, first, places, owners) in self.suffixes.items():
            starts = np.arange(max(0, len(words) - size + 1))
            starts = starts[(unknown[size:] == unknown[: len(starts)]) & (document[starts] == document[starts + size - 1])]
            suffixes = suffix_keys(ranks, starts, size)
            order = np.argsort(suffixes, kind="stable")
            array = suffixes[order]
            low, high = np.searchsorted(array, keys, "left"), np.searchsorted(array, keys, "right")
            hits = [
                (np.repeat(order[a:b], f - e), np.tile(np.arange(e, f), b - a))
                for a, b, e, f in zip(low, high, first, first[1:]) if b > a
            ]
            if not hits:
                continue
            here, there = starts[np.concatenate([x for x, _ in hits])], np.concatenate([x for _, x in hits])
            line = np.lexsort([here, here - places[there], owners[there]])
            here, there = here[line], there[line]
            shift, item = here - places[there], owners[there]
            new = np.ones(len(here), bool)
            new[1:] = (np.diff(here) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(document[here]) != 0)
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(here)) - 1
            for a, b in zip(begin, end):
                doc = int(document[here[a]])
                yield doc, self.ids[item[a]], int(here[a] - at[doc]), int(here[b] - here[a]) + size


def suffix_keys(ranks: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The first words of each suffix as bytes that sort in the order of their ranks."""
    if not len(starts):
        return np.zeros(0, f"S{4 * size}")
    return np.ascontiguousarray(ranks.astype(">u4")[starts[:, None] + np.arange(size)]).view(f"S{4 * size}").ravel()


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterable[list[tuple[str, str]]]:
    block, size = [], 0
    for item, content in benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        if block and size + len(content) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, content))
        size += len(content)
    yield block


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Add n_words and ``matches``, the longest verbatim matches with benchmark items.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. A
    match has at least ``window`` words, or all of an item that has fewer. Each gives the item's id
    as text, the first word in the document (from 0) and the number of words. NULL and empty texts
    and items have no words and match nothing. Existing columns of the added names are replaced.
    """
    docs = docs.drop("n_words", "matches").withColumns({
        "n_words": F.lit(0).cast("bigint"), "matches": F.array().cast(_MATCHES),
    })
    kind = docs.schema["matches"].dataType
    schema = T.StructType([*docs.schema.fields[:-2], T.StructField("n_words", T.LongType()), T.StructField("matches", kind)])
    arrow = pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))

    for k, block in enumerate(_blocks(benchmark, item_id, item_text)):
        passages = docs.sparkSession.sparkContext.broadcast(Passages(block, window))

        def search(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, earlier = batch.column(text), batch.column("matches").to_pylist()
                counts, matches = [], [list(x or []) for x in earlier]
                for start, stop in slices(texts):
                    words, at, *_ = split(texts.slice(start, stop - start), ALPHANUMERIC)
                    counts.append(np.diff(at))
                    for doc, item, first, length in passages.value.find(words, at):
                        matches[start + doc].append({"item_id": item, "first_word": first, "words": length})
                counts = pa.array(np.concatenate(counts) if counts else [], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], counts, pa.array(matches, arrow)], [*batch.schema.names]
                )

        docs = (cut(docs) if k else docs).mapInArrow(search, schema)
    return docs


def words_hit(matches: str = "matches") -> Column:
    """The number of a document's words that lie in any match."""
    start = F.struct(F.lit(0).cast("bigint").alias("until"), F.lit(0).cast("bigint").alias("n"))

    def step(at: Column, match: Column) -> Column:
        end = match["first_word"] + match["words"]
        more = F.greatest(end - F.greatest(match["first_word"], at["until"]), F.lit(0))
        return F.struct(F.greatest(end, at["until"]).alias("until"), (at["n"] + more).alias("n"))

    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["first_word"].alias("first_word"), m["words"].alias("words"))))
    return F.aggregate(ordered, start, step, lambda at: at["n"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns."""
    # The columns that the search adds would replace the caller's of the same names.
    own = {c: free_name(docs, f"own_{c}") for c in docs.columns if c in ("n_words", "matches")}
    kept = find_passages(docs.withColumnsRenamed(own), benchmark, own.get(text, text), window=window).where(F.size("matches") == 0)
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
