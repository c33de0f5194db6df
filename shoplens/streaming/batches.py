"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Each micro-batch writes its rows under ``<table>/batch_id=<n>/`` with overwrite, so a batch
that is replayed after a failure (Spark re-runs the same batch id with the same input)
replaces its own earlier partial output instead of adding to it. Readers read the table
folder, and ``batch_id`` appears as a partition column.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_path(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def read_table(spark: SparkSession, root: str, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All batches of an output table (optionally only those before ``before``)."""
    path = os.path.join(root, table)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)  # no batch has written this table yet
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def read_batch(spark: SparkSession, root: str, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What one batch wrote to a table, without looking at the others; nothing before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, table, batch_id))
