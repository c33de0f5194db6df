"""Typed reads of the shop tables and versioned snapshot writes.

Tables are Parquet files named ``<table>.parquet`` under one folder (a single file or a
folder of part files both work). They are always read with the declared schema of
``shoplens.schemas`` so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, verify: bool = False) -> DataFrame:
    """Read one shop table under its declared schema.

    With ``verify`` the files' own schema (from the Parquet footers) must carry every declared
    column with the declared type, or the read fails; without it a missing column would
    silently read as NULL.
    """
    path = table_path(root, name)
    if verify:
        check_schema(name, spark.read.parquet(path).schema)
    return spark.read.schema(TABLES[name]).parquet(path)


def check_schema(name: str, found: T.StructType) -> None:
    """Raise when ``found`` lacks a declared column of ``name`` or types it differently."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in TABLES[name].fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


class Tables:
    """Lazy accessor for the shop tables under one folder: ``Tables(spark, root).products``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write under this folder, which on a
    cluster must be shared storage, so a cluster session without the setting is refused. Only
    a local-mode session without it gets a private temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="run-shoplens-ckpt-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def staging_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one intermediate table of this run."""
    return os.path.join(checkpoint_dir(spark), "shoplens-stage", f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared staging area and read it back.

    Used to cut lineage between rounds of iterative jobs, so a lost executor recomputes from
    the written table instead of replaying every earlier round.
    """
    spark = df.sparkSession
    path = staging_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_snapshot(tables: dict[str, DataFrame], out_root: str, version: str) -> str:
    """Publish a set of next table states as one version.

    Each table is written under ``<out_root>/v=<version>/<table>.parquet``; once every table is
    written a ``_PUBLISHED`` marker naming the version is added, so readers never see half a
    version. Writing an existing version fails instead of overwriting a folder being read.
    """
    base = os.path.join(out_root, f"v={version}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(base, f"{name}.parquet"))
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("errorifexists").text(
        os.path.join(base, "_PUBLISHED")
    )
    return base


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read one shop table from a relational database, in parallel ranges of its key.

    The key's bounds are read first; the table is then split into ``num_partitions`` ranges
    of the key read by separate tasks, and columns are cast to the declared schema so the
    result is interchangeable with the Parquet snapshot.
    """
    from pyspark.sql import functions as F

    props = dict(properties or {})
    schema = TABLES[name]
    key = schema.fields[0].name
    # Quote the key the way the database expects (backticks, double quotes, ...).
    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(key)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {name}) b", properties=props
    ).first()
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, name, properties=props)
    else:
        df = spark.read.jdbc(
            url, name, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
            numPartitions=num_partitions, properties=props,
        )
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
