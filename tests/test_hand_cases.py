"""Small hand-worked cases, on rows built here (accounts, requests and ids are made up)."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions.jsonbody import is_object
from shoplens.functions.text import integer_of, is_email
from shoplens.operators import account_merge, catalog, reports
from shoplens.schemas import TABLES

T0 = dt.datetime(2024, 12, 10, 9, 0)


def table(spark, name, rows):
    """A shop table from dicts; missing columns are NULL."""
    cols = [f.name for f in TABLES[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], TABLES[name])


def requests(spark, *items):
    """Request-log rows from (method, path, user_id, body) tuples, in request order."""
    rows = []
    for i, (method, path, user, body) in enumerate(items, start=1):
        rows.append({
            "request_id": i, "requested_at": T0 + dt.timedelta(minutes=i), "logged_at": T0 + dt.timedelta(minutes=i),
            "http_method": method, "path": path, "user_id": user,
            "body": None if body is None else (body if isinstance(body, str) else json.dumps(body)),
            "ip_address": "192.0.2.1", "user_agent": "test",
        })
    return table(spark, "api_requests", rows)


def product(pid, price="10.00", stock=5, **extra):
    return {"id": pid, "name": f"P{pid}", "slug": f"p{pid}", "price": Decimal(price), "stock": stock,
            "is_active": "active", "is_flash": 0, "discount": Decimal("0.00"), "created_at": T0, **extra}


def codes(df):
    return [r.code for r in df.orderBy("request_id").collect()]


def test_unsold_products_rank_last_and_low_stock(spark):
    prods = table(spark, "products", [product(1, stock=0), product(2, stock=5), product(3, stock=6)])
    items = table(spark, "order_items", [{"id": 1, "order_id": 1, "product_id": 3, "name": "x", "quantity": 2,
                                          "price": Decimal("1.50"), "subtotal": Decimal("3.00")}])
    top = reports.top_products(prods, items, 5).orderBy("position").collect()
    assert [(r.id, r.order_count, r.total_sold) for r in top] == [(3, 1, 2), (1, 0, None), (2, 0, None)]
    assert [r.id for r in reports.low_stock(prods, 5).orderBy("position").collect()] == [1, 2]


def test_paging_clamps_and_runs_past_the_end(spark):
    prods = table(spark, "products", [product(i) for i in range(1, 6)])
    assert catalog.products_page(prods, page=0, limit=0).count() == 1
    assert catalog.products_page(prods, page=9, limit=2).count() == 0
    row = catalog.products_page(prods, page=3, limit=2).first()
    assert (row.position, row.total_products, row.pages) == (5, 5, 3)


def test_only_one_whole_json_object_is_a_body(spark):
    cases = {'{"a":1}': True, ' {"a":null} ': True, "{}": True, '{"a":1,"a":2}': True, "{'a':1}": False, '{"a":1} xyz': False,
             '{"a":1}}': False, '{"a":1}]xyz': False, '{"a":1},{"b":2}': False, "null": False, "[1]": False, "": False, None: False}
    rows = spark.createDataFrame([(c,) for c in cases], "body string")
    assert {r.body: r.ok for r in rows.select("body", is_object(F.col("body")).alias("ok")).collect()} == cases


def test_integers_are_exact_and_end_at_the_range(spark):
    cases = {"9007199254740993": 9007199254740993, "-2.7": -2, "1e30": 2**63 - 1, "-1e30": -(2**63), "1e-30": 0, "two": None, None: None}
    rows = spark.createDataFrame([(c,) for c in cases], "v string")
    assert {r.v: r.n for r in rows.select("v", integer_of(F.col("v")).alias("n")).collect()} == cases


def test_an_email_ends_where_the_text_ends(spark):
    rows = spark.createDataFrame([("a@x.test",), ("a@x.test\n",)], "v string")
    assert [r.ok for r in rows.select(is_email(F.col("v")).alias("ok")).collect()] == [True, False]


def test_not_a_number_is_no_json(spark):
    rows = spark.createDataFrame([('{"a":NaN}',), ('{"a":-Infinity}',), ('{"a":"NaN"}',), ('{"a":1},"end":1} x',), ('{"a":1}] x',)], "body string")
    assert [r.ok for r in rows.select(is_object(F.col("body")).alias("ok")).collect()] == [False, False, True, False, False]


def test_dashboards_show_the_figures_of_a_small_shop(spark):
    """Made-up shop: two customers and an admin, three orders (one of a missing user), two products."""
    users = table(spark, "users", [
        {"id": i, "first_name": n, "last_name": "X", "email": f"{n}@x.test", "role": role, "created_at": T0}
        for i, n, role in ((1, "ann", "user"), (2, "bob", "user"), (3, "cat", "admin"))])
    orders = table(spark, "shop_orders", [
        {"id": i, "user_id": u, "total": Decimal(t), "status": s, "payment_status": p, "created_at": T0 + dt.timedelta(days=d)}
        for i, u, t, s, p, d in ((1, 1, "10.00", "pending", "paid", 0), (2, 9, "20.00", "shipped", "unpaid", 40), (3, 2, "5.50", "completed", "unpaid", 30))])
    prods = table(spark, "products", [product(1, stock=9), product(2, stock=1)])
    items = table(spark, "order_items", [{"id": 1, "order_id": 1, "product_id": 2, "name": "P2", "quantity": 3, "price": Decimal("2.00"), "subtotal": Decimal("6.00")}])
    row = reports.admin_dashboard(users, orders, prods, items).first()
    assert (row.total_users, row.total_orders, row.total_products, row.total_revenue, row.pending_orders) == (2, 3, 2, Decimal("15.50"), 1)
    assert [(r.id, r.first_name) for r in row.recent_orders] == [(3, "bob"), (1, "ann")]
    assert [(r.id, r.total_sold, r.total_revenue) for r in row.top_products] == [(2, 3, Decimal("6.00")), (1, None, None)]
    assert [tuple(r) for r in row.sales_by_month] == [("2025-01", 1, Decimal("5.50")), ("2024-12", 1, Decimal("10.00"))]
    assert [tuple(r) for r in row.user_growth] == [("2024-12", 2)] and [r.id for r in row.low_stock] == [2]
    row = reports.order_dashboard(orders, users).first()
    assert (row.total_orders, row.total_revenue, row.pending_orders, row.shipped_orders, row.delivered_orders) == (3, Decimal("35.50"), 1, 1, 0)
    assert [(r.id, r.first_name) for r in row.recent_orders] == [(2, None), (3, "bob"), (1, "ann")]


def test_accounts_of_one_person_are_merged_along_chains(spark):
    """Made-up accounts: 1 and 2 share an email, 2 and 3 a Google id; 4 is alone and 5 is staff."""
    users = table(spark, "users", [
        {"id": i, "email": e, "google_id": g, "role": role}
        for i, e, g, role in ((1, "a@x.test", None, "user"), (2, " A@x.test", "G", "user"), (3, "c@x.test", "G", "user"), (4, "", "", "user"), (5, "a@x.test", "G", "admin"))])
    survivors = account_merge.account_survivors(users)
    assert sorted(tuple(r) for r in survivors.collect()) == [(2, 1), (3, 1)]
    lines = [{"id": i, "user_id": u, "product_id": p, "quantity": q} for i, u, p, q in ((1, 3, 7, 2), (2, 1, 7, 1), (3, 4, 7, 1), (4, 4, 7, 1))]
    after = account_merge.merged_tables(
        survivors, users, table(spark, "shop_orders", [{"id": 1, "user_id": 2}]), table(spark, "payments", []), table(spark, "cart", lines), table(spark, "wishlist", lines))
    assert sorted((r.id, r.user_id, r.quantity) for r in after["cart"].collect()) == [(1, 1, 3), (3, 4, 1), (4, 4, 1)]
    assert sorted((r.id, r.user_id) for r in after["wishlist"].collect()) == [(1, 1), (3, 4), (4, 4)]
    assert [r.user_id for r in after["shop_orders"].collect()] == [1] and account_merge.account_survivors(after["users"]).isEmpty()
