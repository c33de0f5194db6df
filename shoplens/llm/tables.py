"""Reading corpus tables, cutting lineage and joining groups of linked rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import checkpoint_dir


LINKS_PER_PART = 250_000


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table, ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def cut(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder, so that what follows starts from them.

    A lost executor then costs no earlier step, a join of the rows can split its hot keys, and
    rows whose order decides something stay as they are when they are read again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A table for the other side of a join: written once, and broadcast if it has few rows.

    With more rows, the join shuffles both sides and can split hot keys.
    """
    df = cut(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not use yet: ``name``, with underscores after it as needed."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def words(text: str | Column) -> Column:
    """Number of words, runs of anything but blank and tab to carriage return (0 for NULL)."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC of its id as text (never for NULL)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node in ``links`` (a, b), with the smallest node that it can reach.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the smallest of them. Neighbour lists are never gathered: each step is an
    aggregation of minima joined back to the links, so a node with very many links is no burden.
    """
    pairs = cut(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    )
    # Few links need few files: a step on a small graph should not write one per shuffle partition.
    parts = 1 + pairs.count() // LINKS_PER_PART
    short = lambda df: cut(df.coalesce(parts))
    pairs, before = pairs.coalesce(parts), None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(parts)
        least = short(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = short(larger.distinct())
        least = short(larger.groupBy("a").agg(F.min("b").alias("m")))
        smaller = larger.join(least, "a")
        smaller = smaller.select("a", F.col("m").alias("b")).union(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")))
        pairs = short(smaller.where("a != b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
