"""Near-copies among embeddings: spherical k-means cells, and blocked cosine products between them.

Every vector lives in the cell of its nearest centre. Two cells are compared unless exact bounds
rule out any link between them: angles obey the triangle inequality, so a cell whose vectors lie
within some angle of its centre has no partner farther away than that angle plus the threshold's.
The same bounds leave single vectors out of a product. No link is lost, however vectors are spread.

Cells are packed into blocks, a row each, and blocks are paired without a shuffle, so vectors aren't
copied on disk for each cell that they are compared with. Products are in double precision.

Equal vectors are compared once, with their count. Blocks report counts and groups, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.linked import pair_roots
from shoplens.llm.tables import components, cut

BLOCK = 1024
CELL = 1024
BLOCKS_PER_PART, MOST_PARTS = 8, 256
ROUNDING = 1e-6  # bounds are this much wider, as angles are rounded


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column scaled to length 1, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return _unit_rows(flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1)))


def _unit_rows(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_means(x: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of length 1 for unit vectors; a cell that empties keeps its centre."""
    centres = x[np.random.default_rng(5).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def similar_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least_cosine: float = 0.95, most_sampled: int = 20_000, most_cells: int = 1024
) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    n_links counts the other rows at a cosine of ``least_cosine`` or more, component_id is the
    smallest id that links reach, and kept marks the row of that id. Vectors that are NULL, zero or
    hold NULL or non-finite components link with nothing, as do those of different lengths. Centres
    are fitted on at most ``most_sampled`` vectors; every vector is compared.
    """
    values = F.col(embedding)
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(values, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(vec_id).alias("id"), F.when(usable, F.xxhash64(F.transform(values, lambda v: v + 0.0))).alias("node"), values.alias("v"))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("v").alias("v")
    )
    distinct = cut(distinct)
    lengths = [r[0] for r in distinct.select(F.size("v")).distinct().collect()]
    results = []
    for length in lengths:
        results.append(_links(distinct.where(F.size("v") == length), length, least_cosine, most_sampled, most_cells))
    spark = vectors.sparkSession
    found = spark.createDataFrame([], "node bigint, n bigint, root bigint")
    for result in results:
        found = found.union(result)
    found = cut(found)
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = cut(components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    ids = distinct.select("node", "first_id", "copies")
    least = cut(groups.join(ids, "node").groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = groups.join(least, "root").select("node", "component_id")
    named = ids.join(links, "node", "left").join(named, "node", "left").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    out = rows.drop("v").join(cut(named), "node", "left")
    component = F.coalesce("component_id", F.col("id").cast("bigint"))
    return out.select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def _links(vectors: DataFrame, length: int, least_cosine: float, most_sampled: int, most_cells: int) -> DataFrame:
    """(node, n, root): links with other vectors, and a vector of the same group, block by block."""
    sample = vectors.orderBy(F.xxhash64("node")).select("v").limit(most_sampled).toArrow().column("v").combine_chunks()
    cells = int(min(most_cells, max(1, vectors.count() // CELL), max(1, len(sample) // 8)))
    centres = spherical_means(_unit(sample), cells)
    kind = vectors.schema["v"].dataType.simpleString()
    stored = np.float32 if kind == "array<float>" else np.float64

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _unit(batch.column("v")) @ centres.T
            home = near.argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), pa.array(near[np.arange(len(near)), home])], ["node", "copies", "v", "cell", "near"])

    homes = cut(vectors.select("node", "copies", "v").mapInArrow(place, f"node bigint, copies bigint, v {kind}, cell int, near double"))
    sizes = homes.groupBy("cell").agg(F.min("near").alias("least"), F.ceil(F.count("*") / BLOCK).alias("blocks")).collect()
    # The largest angle between a cell's centre and a vector that links with one of the cell's.
    reach = np.full(len(centres), -1.0)
    for cell, least, _ in sizes:
        reach[cell] = np.arccos(np.clip(least, -1, 1)) + np.arccos(least_cosine) + ROUNDING
    radius = reach - np.arccos(least_cosine)
    apart = np.arccos(np.clip(centres @ centres.T, -1, 1))
    partners = [(cell, blocks, np.flatnonzero(apart[cell] <= reach[cell] + radius).tolist()) for cell, _, blocks in sizes]
    partners = vectors.sparkSession.createDataFrame(partners, "cell int, blocks bigint, partners array<int>")

    def pack(table: pa.Table) -> pa.Table:
        v = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(stored)
        node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        packed = {name: pa.array([x.tobytes()], pa.binary()) for name, x in (("node", node), ("copies", copies), ("v", v))}
        return pa.table({"cell": table.column("cell")[:1], "block": table.column("block")[:1], **packed})

    homes = homes.join(F.broadcast(partners.select("cell", "blocks")), "cell")  # a row per cell, of which there are at most most_cells
    homes = homes.select("node", "copies", "v", "cell", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    packed = homes.groupBy("cell", "block").applyInArrow(pack, "cell int, block bigint, node binary, copies binary, v binary")
    packed = cut(packed.join(F.broadcast(partners.select("cell", "partners")), "cell"))
    parts = int(min(MOST_PARTS, 1 + sum(row.blocks for row in sizes) // BLOCKS_PER_PART))
    a, b = packed.coalesce(parts).alias("a"), packed.drop("partners").coalesce(parts).alias("b")
    once = F.struct("a.cell", "a.block") <= F.struct("b.cell", "b.block")
    pairs = a.join(b.hint("shuffle_replicate_nl"), once & F.array_contains("a.partners", F.col("b.cell")))
    pairs = pairs.select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("cell", "block", "node", "copies", "v")])

    def within(x: np.ndarray, home: int, cell: int) -> np.ndarray:
        """Which vectors of one cell may link with vectors of another."""
        if home == cell:
            return np.arange(len(x))
        near, own = x @ centres[cell], x @ centres[home]
        chord = np.sqrt(2 - 2 * least_cosine) * np.linalg.norm(centres[home] - centres[cell])
        return np.flatnonzero((near >= np.cos(min(reach[cell], np.pi))) & (own - near <= chord + ROUNDING))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                cell, block = [row[f"cell_{side}"].as_py() for side in "ab"], [row[f"block_{side}"].as_py() for side in "ab"]
                node, copies, x = [], [], []
                for side, home, other in (("a", *cell), ("b", *cell[::-1])):
                    v = _unit_rows(np.frombuffer(row[f"v_{side}"].as_buffer(), stored).reshape(-1, length))
                    some = within(v, home, other)
                    x.append(v[some])
                    node.append(np.frombuffer(row[f"node_{side}"].as_buffer(), np.int64)[some])
                    copies.append(np.frombuffer(row[f"copies_{side}"].as_buffer(), np.int64)[some])
                linked = x[0] @ x[1].T >= least_cosine
                itself = cell[0] == cell[1] and block[0] == block[1]
                if itself:
                    np.fill_diagonal(linked, False)
                    linked |= linked.T
                if not linked.any():
                    continue
                n = np.concatenate([linked @ copies[1], np.zeros(len(x[1]), np.int64) if itself else copies[0] @ linked])
                both, root = np.concatenate(node), np.concatenate(pair_roots(linked))
                some = np.concatenate([linked.any(1), linked.any(0)])
                yield pa.RecordBatch.from_arrays([pa.array(both[some]), pa.array(n[some]), pa.array(both[root][some])], ["node", "n", "root"])

    return pairs.mapInArrow(compare, "node bigint, n bigint, root bigint")
