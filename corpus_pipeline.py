"""Turns a corpus of documents into shards for training, in five stages.

``run`` reads ``documents.parquet`` from a folder, with ``labels.parquet`` and ``benchmark.parquet``
beside it, and applies STAGES in order. Each stage takes (spark, docs, folder) and works on all that
the one before kept; its result is written as Parquet and read again, so a lost machine costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jobs
from shoplens.llm.decontaminate import decontaminate
from shoplens.llm.mixing import mix_sources, mixed_documents
from shoplens.llm.near_copies import drop_near_copies
from shoplens.llm.quality import score_quality
from shoplens.llm.sharding import assign_shards
from shoplens.llm.tables import free_name, read, words
from shoplens.sources.tables import materialize


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality model does not reject."""
    score = free_name(docs, "score")
    scored = score_quality(docs, jobs.quality_model(spark, root, docs), name=score)
    return scored.where(F.col(score) >= jobs.GOOD).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return decontaminate(docs, read(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    rows = docs.select("doc_id", "source", words("text").alias("size"), F.struct("*").alias("row"))
    return mixed_documents(mix_sources(rows, "size")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document with its shard."""
    size = free_name(docs, "size")
    return assign_shards(docs.withColumn(size, F.octet_length("text")), size, jobs.SHARD_BYTES).drop(size)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
