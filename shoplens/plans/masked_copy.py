"""A copy of the shop's tables without personal data, for analysts and testers."""

from __future__ import annotations

import logging
import secrets
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.masking import MASKED, MASKED_JSON, addresses, mask_table
from shoplens.schemas import SHOP_TABLES
from shoplens.sources.tables import staging_path, table_path, write_snapshot

log = logging.getLogger(__name__)

COPIED = (*SHOP_TABLES, "product_variants")


def _addresses(spark: SparkSession, root: str, wanted: dict[str, list[str]]) -> DataFrame:
    """(table_name, column_name, address) over the given columns of the tables under ``root``."""
    found = [
        addresses(spark.read.parquet(table_path(root, name)), columns).withColumn("table_name", F.lit(name))
        for name, columns in wanted.items()
        if columns
    ]
    return reduce(DataFrame.unionByName, found)


def addresses_left(spark: SparkSession, root: str, copy: str) -> DataFrame:
    """Per column of the copy, how many of the stored email addresses can still be read in it."""
    personal = {name: [*MASKED.get(name, ()), *MASKED_JSON.get(name, ())] for name in COPIED}
    texts = {name: [c for c, t in spark.read.parquet(table_path(copy, name)).dtypes if t == "string"] for name in COPIED}
    stored = _addresses(spark, root, personal).select("address").distinct()
    left = _addresses(spark, copy, texts).distinct().join(stored, "address", "left_semi")
    return left.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("addresses"))


def publish_masked_copy(
    spark: SparkSession, root: str, out_dir: str | None = None, version: str = "masked", key: str | None = None
) -> DataFrame:
    """Publish all thirteen tables with stand-ins for personal data, as one version under ``out_dir``.

    Gives the changed rows per masked column. Copies made with the same secret ``key`` share their
    stand-ins; without one, a fresh key is used and forgotten. Stored email addresses that the copy
    still holds, in columns that are not masked, are logged as warnings.
    """
    secret = (key or secrets.token_hex(32)).encode()
    copies, counts = {}, {}
    for name in COPIED:
        stored = spark.read.parquet(table_path(root, name))
        masked, changed = mask_table(name, stored, secret)
        if changed:
            counts[name] = Observation(name)
            masked = masked.observe(counts[name], *changed.values())
        copies[name] = masked.select(*[F.col(f"new_{c}").alias(c) if c in changed else c for c in stored.columns])
    base = write_snapshot(copies, out_dir or staging_path(spark, "masked-copy"), version)
    for row in addresses_left(spark, root, base).collect():
        log.warning("%s.%s of the copy still holds %d stored email addresses", *row)
    rows = [(name, column, n) for name, seen in counts.items() for column, n in seen.get.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, changed_rows bigint")
