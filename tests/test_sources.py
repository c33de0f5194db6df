"""Sources and sinks: JDBC reads, JSON-lines export round trip, versioned publishing."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

from shoplens.plans.orders import export_order_documents, write_order_documents
from shoplens.sources.tables import read_table, read_table_jdbc


def test_jdbc_read_matches_parquet(spark, sf_tiny):
    # An in-process embedded database, private to this test.
    url = f"jdbc:derby:memory:shop{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    parquet = read_table(spark, sf_tiny, "shop_orders")
    parquet.write.jdbc(url, "shop_orders", properties=props)
    got = read_table_jdbc(spark, url, "shop_orders", props, num_partitions=4)
    assert got.schema == parquet.schema
    assert got.rdd.getNumPartitions() == 4
    assert sorted(got.collect(), key=repr) == sorted(parquet.collect(), key=repr)


def test_order_documents_round_trip(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="run-docs-")
    path = write_order_documents(spark, sf_tiny, out)
    written = [json.loads(line) for f in sorted(os.listdir(path)) if f.endswith(".txt")
               for line in open(os.path.join(path, f), encoding="utf-8")]
    docs = {r.order_id: json.loads(r.document) for r in export_order_documents(spark, sf_tiny).collect()}
    assert len(written) == len(docs)
    assert {d["id"]: d for d in written} == docs
    assert all("notes" in d and "updated_at" in d for d in written)


def test_clean_snapshots_partition_the_input(spark, odd_dir):
    from shoplens.plans.quality import publish_clean_snapshots

    out = tempfile.mkdtemp(prefix="run-clean-")
    report = {r.table_name: (r.row_count, r.rejected_count) for r in publish_clean_snapshots(spark, odd_dir, out).collect()}
    quarantine = spark.read.parquet(os.path.join(out, "quarantine.parquet"))
    for name, (accepted, rejected) in report.items():
        assert spark.read.parquet(os.path.join(out, "clean", f"{name}.parquet")).count() == accepted
        assert quarantine.filter(quarantine.table_name == name).count() == rejected
        raw = read_table(spark, odd_dir, name)
        collapsed = raw.count() - raw.dropDuplicates().count() if name == "api_requests" else 0
        assert accepted + rejected == raw.count() - collapsed


def test_schema_check_rejects_missing_and_retyped_columns():
    import pytest
    from pyspark.sql import types as T

    from shoplens.schemas import TABLES
    from shoplens.sources.tables import check_schema

    check_schema("cart", TABLES["cart"])
    retyped = T.StructType([T.StructField(f.name, T.StringType() if f.name == "quantity" else f.dataType)
                            for f in TABLES["cart"].fields])
    with pytest.raises(ValueError, match="quantity"):
        check_schema("cart", retyped)
    with pytest.raises(ValueError, match="missing column updated_at"):
        check_schema("cart", T.StructType(TABLES["cart"].fields[:-1]))
