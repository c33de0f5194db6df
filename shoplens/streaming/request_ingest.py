"""Continuous ingest of the request log.

The log arrives as Parquet files in a folder, in arrival (logged_at) order. The stream:

* reads new files with the declared schema. ``max_files_per_trigger`` bounds a micro-batch; with None
  all that has arrived is one, so the fixed cost of a micro-batch is not paid for every file;
* drops replayed requests with a streaming ``dropDuplicates(["request_id"])`` and no
  watermark, so a replay is recognised however late it arrives; the seen ids live in the
  state store (use the RocksDB provider for very large logs);
* classifies each request (endpoint, path parameter, body check) with the same expressions
  as the batch ingest;
* writes typed commands (partitioned by endpoint) and quarantined bodies per micro-batch with
  ``foreachBatch``, overwriting the batch's own folder so a replayed batch never duplicates
  output.

Progress and dedup state are kept in the checkpoint folder, so the job can be stopped and
restarted at any point, and a restart over already-processed files writes nothing new.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import TABLES
from shoplens.sources.requests import classify
from shoplens.streaming import batches

COMMAND_COLUMNS = ("request_id", "endpoint", "target", "user_id", "requested_at", "body_ok")
COMMAND_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("endpoint", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("body_ok", T.BooleanType()),
    T.StructField("body", T.StringType()),
])


def request_files(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The request log folder as a stream, copies of requests included."""
    stream = spark.readStream.schema(TABLES["api_requests"])
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(feed_dir)


def _write_batch(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            batches.write_batch(rows.filter(F.col("body_ok")), out_dir, "commands", batch_id)
            batches.write_batch(rows.filter(~F.col("body_ok")), out_dir, "quarantine", batch_id)
        finally:
            rows.unpersist()
    return handle


def run_request_ingest(
    spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = 1
) -> None:
    """Process every file available now, in micro-batches, then stop.

    Requests are classified before copies are dropped, so only what is written is shuffled.
    """
    query = (
        classify(request_files(spark, feed_dir, max_files_per_trigger)).select(*COMMAND_COLUMNS, "body")
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", os.path.join(checkpoint, "request_ingest"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingest result so far: one row per distinct request, quarantined ones included."""
    good = batches.read_table(spark, out_dir, "commands", COMMAND_SCHEMA)
    bad = batches.read_table(spark, out_dir, "quarantine", COMMAND_SCHEMA)
    return good.unionByName(bad).select(*COMMAND_COLUMNS)
