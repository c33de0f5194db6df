"""One job per operator over a corpus folder: read the tables, run the operator, report by document.

Each takes a session and the folder that holds ``documents.parquet``, ``embeddings.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, and covers every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import class_model, decontaminate, line_copies, mixing, near_copies, quality, sharding, similar_vectors, token_counts, toxicity, url_rules
from shoplens.llm.tables import held_out, read, words

CONTEXT_TOKENS = 1024
GOOD = 0.7
SHARD_BYTES = 32 << 20
SITE_RULES = (
    url_rules.site_rule("net/", "block"),
    url_rules.site_rule("example.net/en/", "allow"),
    url_rules.site_rule("example.com/de/", "block"),
    url_rules.site_rule("org/fr/", "allow"),
)


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, root, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = token_counts.count_tokens(docs, path)
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shared five-word shingles."""
    groups = near_copies.near_copy_groups(read(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def near_copy_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-copies among all embeddings, with the one vector kept per group."""
    return similar_vectors.similar_vectors(read(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, and the shards that get its copies."""
    docs = read(spark, root, "documents").select("doc_id", "source", words("text").alias("size"))
    return mixing.mix_sources(docs, "size").drop("source")


def documents_without_line_copies(spark: SparkSession, root: str) -> DataFrame:
    """The documents without lines that repeat an earlier line up to one edit."""
    return line_copies.drop_line_copies(read(spark, root, "documents").select("doc_id", "text"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents under a class-based model, learnt from six folds of seven."""
    docs = read(spark, root, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    return class_model.score_by_own_model(docs.withColumn("learn", ~F.col("held_out")), "learn").drop("learn")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of each page's URL under the site rules."""
    judged = url_rules.judge_urls(read(spark, root, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_model(spark: SparkSession, root: str, docs: DataFrame) -> quality.AdditiveModel:
    """The quality model learnt from three folds of four of the labelled documents."""
    return quality.fit_quality(docs, read(spark, root, "labels").where(~held_out("doc_id", 4, 2)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is good, and whether that reaches 0.7."""
    docs = read(spark, root, "documents")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality_model(spark, root, docs))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages of ten words or more that each document holds."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    hit = decontaminate.words_hit("matches")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"), "matches",
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard that each document goes to; none holds more than 32 MiB of text."""
    docs = read(spark, root, "documents").select("doc_id", F.octet_length("text").alias("n_bytes"))
    return sharding.assign_shards(docs, "n_bytes", SHARD_BYTES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learnt from four folds of five of the labels."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read(spark, root, "labels").where(~held_out("doc_id", 5, 0)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
