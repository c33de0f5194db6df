"""Documents whose sets of word n-grams overlap: a blocked sparse product of the incidence matrix.

The matrix has a row per distinct text and a column per n-gram. Multiplying it by its transpose
gives every pair's overlap, but nearly all pairs have none worth counting. So texts are first put
into families: texts that agree in one of many min-hash keys, and whatever those reach. A pair at
the threshold, whatever it is, shares no key with a chance below 1e-8. Each family's rows are multiplied in
blocks of documents, in order of size: a block meets only those whose size lets them reach the
threshold, and pairs whose overlap stays below the bound that their two sizes set are dropped. A
large family is spread over many tasks, one for each two of its blocks.

Exact copies are one row of the matrix, and a block reports its groups, not its pairs, so large
groups of copies cost little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.linked import block_roots
from shoplens.llm.tables import components, cut, small_side
from shoplens.llm.words import U, mix, shingles

WORDS = 5
PERCENT = 80
KEYS, PER_KEY = 52, 5  # for PERCENT and above
MISSED = 2e-9  # the chance that a pair at the threshold shares no key
BLOCK = 256
_COLUMNS = 4096


def key_shape(percent: int) -> tuple[int, int]:
    """How many keys a set needs, and of how many minima each, so that pairs at ``percent`` share one.

    Fewer minima make keys that less similar sets share; with one each, the lowest thresholds need
    more than KEYS keys.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    if percent >= PERCENT:
        return KEYS, PER_KEY
    for per_key in range(PER_KEY, 0, -1):
        keys = math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** per_key)))
        if keys <= KEYS:
            break
    return keys, per_key


def family_keys(grams: np.ndarray, keys: int = KEYS, per_key: int = PER_KEY) -> np.ndarray:
    """Min-hash keys of a set, each from ``per_key`` minima."""
    factors = np.random.default_rng(11).integers(1, 2**63, keys * per_key, dtype=U) * U(2) + U(1)
    least = np.full(len(factors), ~U(0))
    for start in range(0, len(grams), 512):
        np.minimum(least, (grams[start : start + 512, None] * factors).min(0), out=least)
    weights = mix(np.arange(1, per_key + 1, dtype=U)) | U(1)
    return mix((least.reshape(keys, per_key) * weights).sum(1, dtype=U) + np.arange(keys, dtype=U))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets overlap by ``percent`` of their union: the blocked product over shared columns."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    joined = np.concatenate([sets[i] for i in order])
    _, gram, held = np.unique(joined, return_inverse=True, return_counts=True)
    shared = held > 1
    use = shared[gram]
    row, column = np.repeat(np.arange(len(sets)), sizes)[use], (np.cumsum(shared) - 1)[gram[use]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    # The largest partner that a set of each size can have.
    reach = np.searchsorted(sizes * percent, sizes * 100, "right")
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        part = np.zeros((len(sets), min(_COLUMNS, int(shared.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        for first in range(0, len(sets), 64):
            last = min(first + 64, len(sets))
            overlap[first:last, first : reach[last - 1]] += part[first:last] @ part[first : reach[last - 1]].T
    # |A n B| * 100 >= percent * (|A| + |B| - |A n B|)
    linked = overlap * (100 + percent) >= percent * (sizes[:, None] + sizes).astype(np.float64)
    linked |= linked.T
    back = np.empty(len(order), int)
    back[order] = np.arange(len(order))
    return linked[back][:, back]


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT, n: int = WORDS) -> DataFrame:
    """One row per document: its id, ``text_key`` (a hash of its text), ``n_shingles`` and ``component_id``.

    Words are runs of non-space characters with A-Z lower-cased. A document's set holds its
    distinct n-word shingles; with fewer words it holds them all as one. Documents link when the
    sets' overlap is at least ``percent`` of their union, and ``component_id`` is the smallest id
    that links reach. Without words a document has an empty set and links with nothing. Repeated
    rows are kept. A NULL id takes part, but is never the smallest unless all are NULL.
    """
    schema = f"{doc_id} {docs.schema[doc_id].dataType.simpleString()}, text_key bigint, n_shingles bigint, keys array<bigint>"

    shape = key_shape(percent)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for grams in shingles(batch.column(2), n):
                sizes.append(len(grams))
                keys.append(family_keys(grams, *shape).view(np.int64) if len(grams) else None)
            keys = pa.array(keys, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), keys], [doc_id, "text_key", "n_shingles", "keys"])

    keyed = docs.select(doc_id, F.xxhash64(text).alias("text_key"), text)
    rows = cut(keyed.mapInArrow(measure, schema))
    held = rows.where("n_shingles > 0").select(F.col(doc_id).alias("id"), F.col("text_key").alias("node"), "keys")
    texts = cut(held.groupBy("node").agg(F.min("id").alias("first_id")))

    spread = held.dropDuplicates(["node"]).select("node", F.explode("keys").alias("key"))
    shared = spread.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    family = components(spread.join(cut(shared.select("key", "least")), "key").select(F.col("node").alias("a"), F.col("least").alias("b")))
    family = cut(family)
    sizes = small_side(family.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = family.join(sizes, "root").join(texts, "node").select("node", "first_id", "root", "blocks", own_block.alias("block"))
    members = small_side(members, 1_000_000)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([g.tobytes() for g in shingles(batch.column("text"), n)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], grams], ["node", "root", "blocks", "block", "grams"])

    d, m = keyed.alias("d"), members.alias("m")
    chosen = d.join(m, (F.col("d.text_key") == F.col("m.node")) & F.col(f"d.{doc_id}").eqNullSafe(F.col("m.first_id")))
    chosen = chosen.select(F.col(f"d.{text}").alias("text"), "m.node", "m.root", "m.blocks", "m.block")
    sets = chosen.mapInArrow(gather, "node bigint, root bigint, blocks bigint, block bigint, grams binary")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: b != F.col("block"))
    )).alias("other")
    parts = sets.select("node", "grams", "root", "block", other)
    # Small families share tasks; each two blocks of a large one have a task of their own size.
    task = F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))
    count = max(1, int(members.agg(F.sum(F.greatest(F.lit(1), F.col("blocks") - 1))).first()[0] or 0) // (2 * BLOCK))

    def link(table: pa.Table) -> pa.Table:
        group, node = table.column("unit").to_numpy(), table.column("node").to_numpy()
        grams = table.column("grams").to_pylist()
        order = np.lexsort([node, group])
        edges = [np.flatnonzero(np.diff(group[order], prepend=group[order[0]] - 1)), [len(order)]]
        edges = np.concatenate(edges).astype(int)
        a, b = [], []
        for start, stop in zip(edges, edges[1:]):
            own = order[start:stop]
            own = own[np.diff(node[own], prepend=node[own[0]] - 1) != 0]  # repeated rows
            if len(own) > 1:
                root = block_roots(linked_sets([np.frombuffer(grams[i], U) for i in own], percent))
                moved = np.flatnonzero(root != np.arange(len(own)))
                a.append(node[own[moved]])
                b.append(node[own[root[moved]]])
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    grouped = parts.withColumn("unit", task).groupBy(F.pmod("unit", F.lit(count)).alias("task"))
    found = components(grouped.applyInArrow(link, "a bigint, b bigint"))
    found = cut(found)
    least = cut(found.join(texts, "node").groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = found.join(least, "root").select("node", "component_id")
    named = texts.join(named, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    r, c = rows.drop("keys").alias("r"), cut(named).alias("c")
    return r.join(c, F.col("r.text_key") == F.col("c.node"), "left").select("r.*", F.coalesce("c.component_id", f"r.{doc_id}").alias("component_id"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; all columns kept.

    Of rows with the same id and text one stays. Documents without words all stay, but for such
    repeated rows.
    """
    groups = near_copy_groups(docs, doc_id, text, percent)
    kept = groups.where(F.col(doc_id).eqNullSafe(F.col("component_id"))).groupBy(F.col(doc_id).alias("id"), "text_key").count()
    k, d = small_side(kept, 1_000_000).alias("k"), docs.alias("d")
    rows = d.join(k, F.col(f"d.{doc_id}").eqNullSafe(F.col("k.id")) & (F.xxhash64(F.col(f"d.{text}")) == F.col("k.text_key")))
    once, more = rows.where("k.count = 1").select("d.*"), rows.where("k.count > 1").select("d.*")
    return once.union(more.dropDuplicates([doc_id, text]))
