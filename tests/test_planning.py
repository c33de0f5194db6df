"""Planning jobs against plain versions: trial limits, stored daily sales (rows are made up)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import daily_sales as ds
from shoplens.operators import order_figures
from shoplens.operators.rate_limit import trial_rate_limit
from shoplens.schemas import TABLES
from shoplens.sources.tables import read_table

T0 = dt.datetime(2024, 12, 1)


def table(spark, name, rows):
    """A shop table from dicts; missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in TABLES[name].fields) for r in rows], TABLES[name])


def plain_trial(rows, limit, window):
    callers = defaultdict(set)
    for r in rows:
        callers[f"user:{r['user_id']}" if r["user_id"] is not None else f"ip:{r['ip_address']}"].add((r["requested_at"], r["request_id"]))
    out = {}
    for caller, times in callers.items():
        times = [t for t, _ in sorted(times)]
        accepted, refused = [], []
        for t in times:
            (refused if sum(t - a < window for a in accepted) >= limit else accepted).append(t)
        peak = max(sum(dt.timedelta(0) <= t - s < window for s in times[: i + 1]) for i, t in enumerate(times))
        out[caller] = (len(times), len(refused), min(refused, default=None), peak)
    return out


def test_trial_limit_equals_plain_count(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        # Whole minutes make ties and requests that are exactly one window apart.
        at = T0 + dt.timedelta(minutes=rng.randrange(6000))
        rows.append({"request_id": i, "requested_at": at, "logged_at": at, "http_method": "GET", "path": "/",
                     "user_id": rng.choice([1, 1, 1, 2, 3, None]), "ip_address": rng.choice(["192.0.2.1", "192.0.2.2"])})
    api = table(spark, "api_requests", rows + rows[:50])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        for limit, minutes in ((1, 60), (5, 60), (3, 7), (1000, 60)):
            window = dt.timedelta(minutes=minutes)
            got = {r.caller: tuple(r)[1:] for r in trial_rate_limit(api, limit, window).collect()}
            assert got == plain_trial(rows, limit, window)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert trial_rate_limit(api.limit(0)).count() == 0


def test_daily_sales_do_not_depend_on_how_days_are_spread_over_runs(spark, sf_small, tmp_path):
    orders = read_table(spark, sf_small, "shop_orders")
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    ds.refresh_daily_sales(orders, whole)

    moved = F.when(F.col("id") % 3 == 0, F.lit("cancelled")).otherwise(F.col("status"))
    old = orders.filter(F.col("id") % 5 != 0).withColumn("status", moved)
    gone = old.limit(1).withColumn("created_at", F.lit("1999-05-05 10:00:00").cast("timestamp_ntz"))
    ds.refresh_daily_sales(old.unionByName(gone), parts)
    days = [r.day for r in orders.select(F.to_date("created_at").alias("day")).distinct().collect()]
    ds.refresh_daily_sales(orders, parts, [*days[::2], dt.date(1999, 5, 5)])
    ds.refresh_daily_sales(orders, parts, days[1::2])
    ds.refresh_daily_sales(orders, parts, days[1::4])

    def figures(path):
        return sorted(ds.daily_sales(ds.stored_days(spark, path)).collect())

    assert figures(parts) == figures(whole)
    first, last = min(days), max(days)
    exact = orders.select("user_id").distinct().count()
    for path in (whole, parts):
        assert abs(ds.distinct_buyers(ds.stored_days(spark, path), first, last).first()[0] - exact) <= 0.05 * exact


def test_refresh_reads_only_the_given_days(spark, sf_small):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 5, 1)]
    orders = read_table(spark, sf_small, "shop_orders").filter(ds._on_days(F.col("created_at"), days))
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(created_at,2024-03-01" in plan
    assert {r.day for r in orders.select(F.to_date("created_at").alias("day")).collect()} <= set(days)


def test_order_revenue_splits_shipping_and_discounts_to_the_cent(spark):
    money = Decimal
    orders = table(spark, "shop_orders", [
        {"id": 1, "user_id": 7, "total": money("10.01"), "created_at": T0},
        {"id": 2, "user_id": 7, "total": money("2.99"), "created_at": T0},
        {"id": 3, "user_id": 8, "total": money("5.00"), "created_at": T0},
    ])
    lines = table(spark, "order_items", [
        {"id": 1, "order_id": 1, "product_id": 1, "quantity": 1, "subtotal": money("0.00")},
        {"id": 2, "order_id": 1, "product_id": 1, "quantity": 1, "subtotal": money("0.00")},
        {"id": 3, "order_id": 2, "product_id": 1, "quantity": 1, "subtotal": money("1.50")},
        {"id": 4, "order_id": 2, "product_id": 2, "quantity": 1, "subtotal": money("1.50")},
        {"id": 5, "order_id": 9, "product_id": 2, "quantity": 1, "subtotal": money("1.50")},
    ])
    products = table(spark, "products", [{"id": 1, "category_id": 4}])
    got = order_figures.order_line_revenue(orders, lines, products).collect()
    assert {(r.order_id, r.line_id): (r.category_id, r.revenue) for r in got} == {
        (1, 1): (4, money("5.01")), (1, 2): (4, money("5.00")),
        # One cent too little: each half is rounded down to a whole cent off, the first line gets one back.
        (2, 3): (4, money("1.50")), (2, 4): (None, money("1.49")),
        (3, None): (None, money("5.00")),
    }
