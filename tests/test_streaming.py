"""Streaming jobs: equal to the batch results, exactly once across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

import shop_model as M
from shoplens.functions.times import epoch_micros
from shoplens.sources.requests import typed_commands
from shoplens.sources.tables import Tables
from shoplens.streaming import request_ingest, settlement


def _stage(spark, root, feed, first, last, files=5):
    """Lay the request log out as arrival-ordered folders (chunks first..last-1 of files)."""
    log = Tables(spark, root).api_requests.withColumn("__us", epoch_micros(F.col("logged_at")))
    lo, hi = log.agg(F.min("__us"), F.max("__us")).first()
    width = max(hi - lo, 1) / files
    chunked = log.withColumn("__c", F.least(F.greatest(F.floor((F.col("__us") - F.lit(lo)) / F.lit(width)), F.lit(0)),
                                            F.lit(files - 1))).drop("__us")
    for i in range(first, last):
        chunked.filter(F.col("__c") == i).drop("__c").write.parquet(os.path.join(feed, f"arrival-{i:04d}"))


def test_request_ingest_stream_restarts(spark, sf_small):
    run = tempfile.mkdtemp(prefix="run-stream-")
    feed, out, ckpt = (os.path.join(run, d) for d in ("feed", "out", "ckpt"))
    _stage(spark, sf_small, feed, 0, 2)
    request_ingest.run_request_ingest(spark, os.path.join(feed, "*"), out, ckpt)
    partial = request_ingest.ingested(spark, out).count()
    _stage(spark, sf_small, feed, 2, 5)
    request_ingest.run_request_ingest(spark, os.path.join(feed, "*"), out, ckpt)
    got = request_ingest.ingested(spark, out)
    want = typed_commands(Tables(spark, sf_small).api_requests)
    assert 0 < partial < got.count()
    assert sorted(got.collect()) == sorted(want.collect())
    # A further run over the same files writes nothing new.
    request_ingest.run_request_ingest(spark, os.path.join(feed, "*"), out, ckpt)
    assert request_ingest.ingested(spark, out).count() == want.count()


def _batches(out, table):
    return len([d for d in os.listdir(os.path.join(out, table)) if d.startswith("batch_id=")])


def test_an_arrival_of_many_files_is_one_micro_batch(spark, sf_tiny):
    run = tempfile.mkdtemp(prefix="run-files-")
    feed = os.path.join(run, "feed")
    t = Tables(spark, sf_tiny)
    t.api_requests.repartition(7).write.parquet(os.path.join(feed, "arrival-0000"))
    out, ckpt = os.path.join(run, "ingest"), os.path.join(run, "ckpt")
    request_ingest.run_request_ingest(spark, os.path.join(feed, "*"), out, ckpt, max_files_per_trigger=None)
    assert _batches(out, "commands") == 1
    assert sorted(request_ingest.ingested(spark, out).collect()) == sorted(typed_commands(t.api_requests).collect())

    tables = {"payments": t.payments, "shop_orders": t.shop_orders, "cart": t.cart, "products": t.products}
    out = os.path.join(run, "settle")
    static = settlement.static_inputs(t.payments, t.cart, t.products)
    settlement.run_settlement(spark, os.path.join(feed, "*"), tables, out, ckpt, max_files_per_trigger=None, static=static)
    assert _batches(out, "settlements") == 1
    p = M.load_pandas(sf_tiny)
    want = M.settle_webhooks(p["api_requests"], p["payments"], p["cart"], p["products"])
    assert {r.reference for r in settlement.settlements(spark, out).collect()} == set(want)


def test_settlement_stream_matches_sequential_model(spark, sf_small):
    run = tempfile.mkdtemp(prefix="run-settle-")
    feed, out, ckpt = (os.path.join(run, d) for d in ("feed", "out", "ckpt"))
    t = Tables(spark, sf_small)
    tables = {"payments": t.payments, "shop_orders": t.shop_orders, "cart": t.cart, "products": t.products}
    _stage(spark, sf_small, feed, 0, 3)
    settlement.run_settlement(spark, os.path.join(feed, "*"), tables, out, ckpt)
    _stage(spark, sf_small, feed, 3, 5)
    settlement.run_settlement(spark, os.path.join(feed, "*"), tables, out, ckpt)
    got = {r.reference: (r.payment_id, r.user_id, r.subtotal, r.shipping, r.total, r.paid_amount, r.amount_mismatch,
                         r.payment_method) for r in settlement.settlements(spark, out).collect()}
    p = M.load_pandas(sf_small)
    want = M.settle_webhooks(p["api_requests"], p["payments"], p["cart"], p["products"])
    assert got == want
    # Replaying the stream settles nothing twice.
    settlement.run_settlement(spark, os.path.join(feed, "*"), tables, out, ckpt)
    assert settlement.settlements(spark, out).count() == len(want)
    orders = settlement.settled_orders(spark, out).collect()
    assert len(orders) == len(want) and len({o.id for o in orders}) == len(want)
    assert all(o.status == "pending" and o.payment_status == "paid" for o in orders)
    assert settlement.history_rows(spark, out).count() == len(want)
    assert {r.user_id for r in settlement.emptied_carts(spark, out).collect()} == {v[1] for v in want.values()}


def test_settlement_over_both_feeds_settles_each_reference_once(spark, sf_small):
    run = tempfile.mkdtemp(prefix="run-settle-both-")
    feed, out, ckpt = (os.path.join(run, d) for d in ("feed", "out", "ckpt"))
    t = Tables(spark, sf_small)
    tables = {"payments": t.payments, "shop_orders": t.shop_orders, "cart": t.cart, "products": t.products}
    _stage(spark, sf_small, feed, 0, 5)
    settlement.run_settlement(spark, os.path.join(feed, "*"), tables, out, ckpt, include_verifies=True)
    got = {r.reference: (r.payment_id, r.user_id, r.subtotal, r.shipping, r.total, r.paid_amount, r.amount_mismatch,
                         r.payment_method) for r in settlement.settlements(spark, out).collect()}
    p = M.load_pandas(sf_small)
    want = M.settle_webhooks(p["api_requests"], p["payments"], p["cart"], p["products"], include_verifies=True)
    assert got == want
    assert settlement.settlements(spark, out).count() == len(want)
