"""Sharding by extendible hashing: only a bucket above the byte limit is split, by its next bit.

A row's address is 60 bits: 40 of its key's hash, then 20 of its place in the input, so that even
many rows of one key can be split. The directory starts with enough bits for the total size. From
the bytes under each of its prefixes follow those under all shorter ones; a shard is the shortest
prefix within the limit. Prefixes still above it are measured again with more bits.

A single row above the limit has a shard of its own. NULL keys and texts are rows like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import cut, small_side

BITS = 60
STEP = 6


def _address(keys: list[str]) -> Column:
    own = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 44)
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(*keys), 24), 20).bitwiseOR(own)


def _prefix(bits: Column | int) -> Column:
    """The first bits of an address as a number."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.call_function("shiftright", F.col("address"), F.lit(BITS) - bits)


def assign_shards(df: DataFrame, size: str, limit: int, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``shard`` (the hash bits that its rows share) and ``shard_bytes`` to each row.

    ``size`` is the column of a row's bytes (NULL counts as 0) and ``limit`` the most that a shard
    may hold. The rows are read more than once and must then be the same: ``df`` should come from
    files or a checkpoint. Existing columns of the added names are replaced.
    """
    df = df.drop("shard", "shard_bytes")
    amount = F.coalesce(F.col(size), F.lit(0)).cast("bigint")
    rows = df.select(_address([*keys]).alias("address"), amount.alias("bytes"))
    total = df.agg(F.sum(amount)).first()[0] or 0
    base = min(BITS, max(1, (total // limit).bit_length() + STEP // 2))

    sizes = cut(rows.groupBy(_prefix(base).alias("path")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
    depth, found = base, []
    while True:
        # Every prefix of 0 (first round) or more bits than the last round, down to the new depth.
        shortest = 0 if not found else depth - STEP + 1
        each = F.explode(F.sequence(F.lit(shortest), F.lit(depth))).alias("bits")
        under = sizes.select("path", "bytes", "rows", each)
        under = under.withColumn("prefix", F.call_function("shiftright", F.col("path"), F.lit(depth) - F.col("bits")))
        summed = under.groupBy("bits", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        fits = summed.where((F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("bits") == BITS))
        chosen = under.select("path", "bits", "prefix").join(fits, ["bits", "prefix"]).groupBy("path").agg(
            F.min(F.struct("bits", "prefix", "bytes")).alias("shard")
        )
        chosen = cut(chosen)
        found.append(chosen.select("shard.*").distinct())
        over = small_side(sizes.select("path").join(chosen, "path", "left_anti"))
        if over.isEmpty():
            break
        deeper = min(BITS, depth + STEP)
        sizes = rows.withColumn("path", _prefix(depth)).join(over, "path").groupBy(_prefix(deeper).alias("path"))
        sizes = cut(sizes.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
        depth = deeper

    shards = found[0]
    for more in found[1:]:
        shards = shards.union(more)
    # One directory entry for each prefix of the first depth, with the shards that begin there.
    first = F.when(F.col("bits") < base, F.sequence(
        F.call_function("shiftleft", F.col("prefix"), F.greatest(F.lit(base) - F.col("bits"), F.lit(0))),
        F.call_function("shiftleft", F.col("prefix") + 1, F.greatest(F.lit(base) - F.col("bits"), F.lit(0))) - 1,
    )).otherwise(F.array(F.call_function("shiftright", F.col("prefix"), F.greatest(F.col("bits") - base, F.lit(0)))))
    directory = shards.withColumn("entry", F.explode(first)).groupBy("entry").agg(
        F.collect_list(F.struct("bits", "prefix", "bytes")).alias("below")
    )
    placed = df.select(F.struct("*").alias("row"), _address([*keys]).alias("address")).withColumn("entry", _prefix(base))
    placed = placed.join(small_side(directory), "entry")
    own = F.filter("below", lambda s: F.call_function("shiftright", F.col("address"), F.lit(BITS) - s["bits"]) == s["prefix"])[0]
    name = F.when(own["bits"] == 0, "").otherwise(F.lpad(F.bin(own["prefix"]), own["bits"], "0"))
    return placed.select("row", name.alias("shard"), own["bytes"].alias("shard_bytes")).select("row.*", "shard", "shard_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard; the folder must be new."""
    named = sharded.withColumn("shard", F.concat(F.lit("bits_"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)
