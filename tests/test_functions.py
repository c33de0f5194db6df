"""Hand-worked cases for the column functions and single operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from shoplens.functions.money import minor_units, shipping_for
from shoplens.functions.ranking import assign_ids, rank_rows
from shoplens.functions.text import integer_of, is_email, is_numeric_text, normalise_email, slug_base
from shoplens.operators import catalog, categories, reports


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_slug_base(spark):
    df = one_col(spark, ["Men's  T-Shirt!!", "Café", "!!!", "a--b", "-x-"])
    assert [r.s for r in df.select(slug_base(F.col("v")).alias("s")).collect()] == ["men-s-t-shirt", "caf", "", "a-b", "x"]


def test_money_rules(spark):
    df = one_col(spark, [Decimal("19.99"), Decimal("99.99"), Decimal("100.00")], "decimal(12,2)")
    rows = df.select(minor_units(F.col("v")).alias("m"), shipping_for(F.col("v")).alias("s")).collect()
    assert [r.m for r in rows] == [1999, 9999, 10000]
    assert [r.s for r in rows] == [Decimal("10.00"), Decimal("10.00"), Decimal("0.00")]


def test_numeric_and_integer(spark):
    vals = ["12", "-3", "2.7", "1e3", " 5 ", ".5", "two", "", "1.", "0x1A", "+4", "--1"]
    rows = one_col(spark, vals).select(is_numeric_text(F.col("v")).alias("n"), integer_of(F.col("v")).alias("i")).collect()
    assert [r.n for r in rows] == [True, True, True, True, True, True, False, False, True, False, True, False]
    assert [r.i for r in rows] == [12, -3, 2, 1000, 5, 0, None, None, 1, None, 4, None]


def test_email_rules(spark):
    vals = ["a.b@example.com", "a@b", " a@b.co", "x@-a.com", "o'neil@mail.example", "a b@c.de"]
    rows = one_col(spark, vals).select(is_email(F.col("v")).alias("e"), normalise_email(F.col("v")).alias("n")).collect()
    assert [r.e for r in rows] == [True, False, False, False, True, False]
    assert rows[2].n == "a@b.co"
    tabbed = one_col(spark, ["\tMiXed@Case.COM \x0b"]).select(normalise_email(F.col("v")).alias("n")).first().n
    assert tabbed == "mixed@case.com"


def test_search_keeps_wildcards(spark):
    products = spark.createDataFrame(
        [(1, "Red widget", None, "active"), (2, "Blue", "a\\b", "active"), (3, "Rod", None, "Active")],
        "id long, name string, description string, is_active string",
    )
    assert [r.id for r in catalog.search_products(products, "R_D").collect()] == [1]
    assert sorted(r.id for r in catalog.search_products(products, "%").collect()) == [1, 2]
    assert [r.id for r in catalog.search_products(products, "a\\b").collect()] == [2]
    assert sorted(r.id for r in catalog.search_products(products, None).collect()) == [1, 2]


def test_ratings_example(spark):
    products = spark.createDataFrame([(1,), (2,)], "id long")
    reviews = spark.createDataFrame([(1, 1, 5), (2, 1, 4), (3, 1, 4), (4, 1, None), (5, 9, 1)], "id long, product_id long, rating int")
    rows = {r.product_id: (r.avg_rating, r.review_count) for r in catalog.product_ratings(products, reviews).collect()}
    assert rows == {1: (Decimal("4.3333"), 4), 2: (Decimal("0.0000"), 0)}


def test_revenue_examples(spark):
    orders = spark.createDataFrame(
        [("delivered", "unpaid", Decimal("50")), ("cancelled", "paid", Decimal("70")), ("completed", "unpaid", Decimal("30"))],
        "status string, payment_status string, total decimal(12,2)",
    )
    assert reports.recognised_revenue(orders).first().revenue == Decimal("100.00")
    assert reports.gross_revenue(orders).first().revenue == Decimal("150.00")
    assert reports.gross_revenue(orders.limit(0)).first().revenue == Decimal("0.00")


def test_category_tree_drops_orphans_and_cycles(spark):
    cats = spark.createDataFrame(
        [(1, "root", None), (2, "b", 1), (3, "orphan", 99), (4, "c1", 5), (5, "c2", 4), (6, "self", 6), (7, "a", 1), (8, "z", 0)],
        "id long, name string, parent_id long",
    )
    tree = {r.id: (r.root_id, r.depth, list(r.path), list(r.child_ids)) for r in categories.category_tree(cats).collect()}
    assert tree == {1: (1, 0, [1], [7, 2]), 2: (1, 1, [1, 2], []), 7: (1, 1, [1, 7], []), 8: (8, 0, [8], [])}


def test_rank_rows_equals_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("k"), (F.col("id") * 7919 % 5003).alias("v"), F.col("id").alias("u")
    )
    df = df.withColumn("k", F.when(F.col("k") == 3, F.lit(None)).otherwise(F.col("k")))
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("v"), "u")))
    got = rank_rows(df, [F.desc("v"), F.asc("u")], partition_by=["k"], num_partitions=6)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    glob = rank_rows(df, [F.asc("u")], num_partitions=5)
    assert sorted((r.u, r.position) for r in glob.collect()) == [(i, i + 1) for i in range(5000)]
    ids = assign_ids(df.filter(F.col("u") < 10), [F.desc("u")], 100)
    assert sorted((r.u, r.id) for r in ids.collect()) == [(i, 110 - i) for i in range(10)]


def test_flash_end_is_exclusive(spark):
    as_of = dt.datetime(2025, 1, 1)
    products = spark.createDataFrame(
        [(1, "a", Decimal("1"), None, None, as_of, "active", 1), (2, "b", Decimal("1"), None, as_of, as_of, "active", 1),
         (3, "c", Decimal("1"), None, as_of + dt.timedelta(seconds=1), as_of, "active", 1)],
        "id long, name string, price decimal(12,2), compare_price decimal(12,2), flash_ends_at timestamp_ntz, "
        "created_at timestamp_ntz, is_active string, is_flash int",
    )
    images = spark.createDataFrame([], "id long, product_id long, image_url string, is_primary int, sort_order int")
    reviews = spark.createDataFrame([], "id long, product_id long, rating int")
    assert sorted(r.id for r in catalog.flash_sales(products, images, reviews, as_of).collect()) == [1, 3]


def test_endpoint_traffic_counts_match_brute_force(spark, sf_tiny):
    import pandas as pd

    import shop_model as M
    from shoplens.plans.insights import endpoint_traffic_daily

    got = {(r.day, r.endpoint): r for r in endpoint_traffic_daily(spark, sf_tiny).collect()}
    raw = pd.read_parquet(f"{sf_tiny}/api_requests.parquet")
    raw["endpoint"] = [M.route(m, p)[0] for m, p in zip(raw.http_method, raw.path)]
    raw["day"] = raw.requested_at.dt.date
    dedup = raw.drop_duplicates("request_id")
    for (day, ep), grp in dedup.groupby(["day", "endpoint"]):
        row = got[(day, ep)]
        copies = len(raw[(raw.day == day) & (raw.endpoint == ep)])
        assert row.requests == len(grp) and row.replays == copies - len(grp)
        users = grp.user_id.dropna().nunique()
        assert abs(row.callers - users) <= max(1, 0.05 * users)
    assert len(got) == dedup.groupby(["day", "endpoint"]).ngroups


def test_last_before_equals_window(spark):
    from shoplens.functions.ranking import last_before

    df = spark.range(0, 3000).select(
        (F.col("id") % 5).alias("k"), F.col("id").alias("o"),
        F.when(F.col("id") % 7 == 0, F.col("id") * 10).alias("v"),
    ).withColumn("k", F.when(F.col("k") == 4, F.lit(None)).otherwise(F.col("k")))
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last("v", ignorenulls=True).over(w))
    got = last_before(df, F.col("v"), "o", ["k"], "prev", num_partitions=7)
    assert sorted(got.select("k", "o", "v", "prev").collect(), key=repr) == sorted(want.collect(), key=repr)


def test_wall_clock_helpers_ignore_the_session_zone(spark):
    from shoplens.functions.times import epoch_micros, wall_time

    moment = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    want = (moment - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(moment,)], "t timestamp_ntz")
            row = df.select(epoch_micros(F.col("t")).alias("m"), (F.col("t") == wall_time(moment)).alias("same")).first()
            assert (row.m, row.same) == (want, True), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
