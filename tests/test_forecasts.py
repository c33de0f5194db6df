"""Demand forecasts and recommendations on made-up orders with a known pattern, and on held-out ones."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplens.operators.forecast import first_midnight_after, forecast_demand
from shoplens.operators.recommend import _ranked_products, recommend_products
from shoplens.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1, 12)


def shop(spark, orders, lines, products):
    return (
        spark.createDataFrame(products, "id bigint, stock int, is_active string"),
        spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int"),
        spark.createDataFrame(orders, "id bigint, user_id bigint, created_at timestamp_ntz"),
    )


def test_steady_sales_are_forecast_as_they_are(spark):
    orders = [(w, 1, T0 + dt.timedelta(weeks=w)) for w in range(52)]
    lines = [(w, p, p * 10) for w in range(52) for p in (1, 2)] + [(999, 3, 5)]
    rows, _ = forecast_demand(*shop(spark, orders, lines, [(1, 25, "active"), (2, 100, None), (3, 4, "active")]))
    got = {(r.product_id, r.week): (r.week_start, r.expected_units, r.stock_after) for r in rows.collect()}
    start = dt.datetime(2024, 12, 24)
    assert len(got) == 12
    for w in range(1, 5):
        at = start + dt.timedelta(weeks=w - 1)
        assert got[1, w] == (at, 10.0, 25 - 10.0 * w)
        assert got[2, w] == (at, 20.0, 100 - 20.0 * w)
        assert got[3, w] == (at, 0.0, 4.0)


def test_no_orders_no_forecast(spark):
    assert forecast_demand(*shop(spark, [], [], [(1, 5, "active")]))[0].count() == 0


def test_left_out_weeks_are_forecast_no_worse_than_by_eight_week_means(spark, sf_small):
    t = Tables(spark, sf_small)
    end = first_midnight_after(t.shop_orders)
    start = end - dt.timedelta(weeks=4)
    rows, _ = forecast_demand(t.products, t.order_items, t.shop_orders, start)
    units = t.order_items.join(t.shop_orders.select(F.col("id").alias("order_id"), "created_at"), "order_id").toPandas()
    units["week"] = (units["created_at"] - start) // dt.timedelta(weeks=1) + 1
    table = units.pivot_table(index="product_id", columns="week", values="quantity", aggfunc="sum", fill_value=0)
    mine = rows.toPandas().pivot(index="product_id", columns="week", values="expected_units")
    sold = table.reindex(index=mine.index, columns=range(-7, 5), fill_value=0)
    actual, usual = sold[[1, 2, 3, 4]], sold[list(range(-7, 1))].mean(axis=1)
    assert ((actual - mine) ** 2).sum().sum() <= (actual.sub(usual, axis=0) ** 2).sum().sum()


def test_customers_are_offered_products_of_their_own_group(spark):
    rng = random.Random(1)
    orders, lines = [], []
    for user in range(240):
        for _ in range(3):
            orders.append((len(orders), user, T0 + dt.timedelta(hours=len(orders))))
            lines += [(orders[-1][0], user % 3 * 30 + min(int(rng.expovariate(0.1)), 29), 1) for _ in range(2)]
    items, lines_df, orders_df = shop(spark, orders, lines, [(p, 1, "inactive" if p % 30 == 4 else "active") for p in range(90)])
    offers, shares = recommend_products(orders_df, lines_df, items)
    offers = offers.collect()
    owned = {(orders[o][1], p) for o, p, _ in lines}
    assert len(offers) == 2400 and len({(r.user_id, r.product_id) for r in offers}) == 2400
    assert not any((r.user_id, r.product_id) in owned or r.product_id % 30 == 4 for r in offers)
    assert sum(r.product_id // 30 == r.user_id % 3 for r in offers) > 0.8 * len(offers)
    assert shares["offered"] > shares["most_buyers"]
    by_user = {(r.user_id, r.position): r.score for r in offers}
    assert all(by_user[u, i] >= by_user[u, i + 1] for u in range(240) for i in range(1, 10))


def test_fewer_offers_only_where_no_more_products_exist(spark):
    orders = [(1, 1, T0), (2, 2, T0)]
    lines = [(1, 1, 1), (1, 2, 1), (2, 3, 1), (2, 99, 1)]
    offers, _ = recommend_products(*reversed(shop(spark, orders, lines, [(p, 1, "active") for p in (1, 2, 3, 4)])))
    got = {u: {r.product_id for r in offers.collect() if r.user_id == u} for u in (1, 2)}
    assert got == {1: {3, 4}, 2: {1, 2, 4}}


def test_product_lists_end_where_nobody_looks_further(spark):
    pairs = [(user, product) for user in range(12) for product in range(user % 5, 40, 1 + user)]
    taste = {user: user % 2 for user in range(12)}
    bought = spark.createDataFrame(pairs, "user_id bigint, product_id bigint")
    tastes = spark.createDataFrame(list(taste.items()), "user_id bigint, taste int")
    lists = _ranked_products(bought, tastes, spark.range(100).withColumnRenamed("id", "product_id"), (10.0, 1e9), 7)

    def best(group, weight):
        own = lambda p: sum(q == p and taste[u] == group for u, q in pairs)
        share = lambda p: sum(q == p for _, q in pairs) / 12
        return sorted(range(100), key=lambda p: (-(own(p) + weight * share(p)) / (6 + weight), p))[:7]

    got = {}
    for r in sorted(lists.collect(), key=lambda r: r.place):
        got.setdefault((r.taste, r.weight), []).append(r.product_id)
    assert got == {(group, weight): best(group, weight) for group in (0, 1) for weight in (10.0, 1e9)}
