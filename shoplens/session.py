"""SparkSession settings the jobs are written for.

On a cluster the session comes from the platform; ``configure`` only fills in what is unset.
``local_session`` builds a local session for command-line runs and tests.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC wall time, adaptive execution with skew-join splitting.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# On a cluster, streams keep their state in RocksDB: request de-duplication remembers every
# request id it has seen, which outgrows executor memory on a large log.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Fill in the job defaults (cluster ones included) that the session does not already set."""
    for key, value in {**DEFAULTS, **CLUSTER_DEFAULTS}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, checkpoint_root: str | None = None) -> SparkSession:
    """A local session for development runs: no web UI, a private checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("shoplens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "16g")
    )
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    path = checkpoint_root or tempfile.mkdtemp(prefix="run-shoplens-")
    spark = builder.config("spark.checkpoint.dir", path).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or path)
    return spark
