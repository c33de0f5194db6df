"""Products that each customer is most likely to order next, learned from everybody's orders.

Customers are put into groups of similar taste: alternating least squares turns purchases into one
short vector per customer, and k-means groups the vectors. Each group ranks all products once, by
its own buyers and, with some weight, by everybody's. A customer gets the head of their group's list
without what they own. The work grows with the purchases, never with customers times products.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import assign_ids, rank_rows
from shoplens.operators.catalog import is_active_product
from shoplens.sources.tables import materialize

GROUPS = 16
SEED = 7
# How many customers everybody's taste counts for beside a group's own; the last leaves only everybody's.
WEIGHTS = (10.0, 100.0, 1e9)
EVERYBODY = WEIGHTS[-1]
# A group's own list must beat everybody's by this factor on held-out orders to be used.
CLEARLY = 1.05


def _taste_groups(bought: DataFrame) -> DataFrame:
    """(user_id, taste): customers by similar purchases."""
    users = assign_ids(bought.select("user_id").distinct(), [F.asc("user_id")], 0, "user")
    items = assign_ids(bought.select("product_id").distinct(), [F.asc("product_id")], 0, "item")
    ratings = bought.join(users, "user_id").join(items, "product_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).alias("rating")
    )
    als = ALS(rank=GROUPS, maxIter=8, implicitPrefs=True, alpha=20.0, userCol="user", itemCol="item", seed=SEED)
    vectors = als.fit(ratings).userFactors.select("id", array_to_vector("features").alias("raw"))
    vectors = materialize(Normalizer(inputCol="raw", outputCol="features").transform(vectors).select("id", "features"), "tastes")
    # Only the row solver takes fewer different vectors than groups.
    grouped = KMeans(k=GROUPS, seed=SEED, solver="row", predictionCol="taste").fit(vectors).transform(vectors)
    return users.join(grouped.select(F.col("id").alias("user"), "taste"), "user").select("user_id", "taste")


def _ranked_products(bought: DataFrame, tastes: DataFrame, active: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """The first ``most`` active products in the list of each taste and weight, with their ``place``."""
    sizes = {r["taste"]: r["count"] for r in tastes.groupBy("taste").count().collect()}  # at most GROUPS
    everyone = sum(sizes.values())
    own = [F.count_if(F.col("taste") == taste).alias(f"own{taste}") for taste in sizes]
    buyers = bought.join(tastes, "user_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), *own)
    buyers = materialize(active.join(buyers, "product_id", "left").na.fill(0), "buyers")
    share = F.col("buyers") / F.lit(everyone)
    lists = [
        F.struct(
            F.lit(taste).alias("taste"), F.lit(w).alias("weight"),
            ((F.col(f"own{taste}") + F.lit(w) * share) / (F.lit(members) + F.lit(w))).alias("score"),
        )
        for taste, members in sizes.items() for w in weights
    ]
    scored = buyers.select("product_id", F.inline(F.array(*lists)))
    # Few scores differ, so counting them finds how low a list must go before any product is ordered.
    counts = scored.groupBy("taste", "weight", "score").count()
    above = Window.partitionBy("taste", "weight").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("above", F.coalesce(F.sum("count").over(above), F.lit(0))).filter(F.col("above") < most)
    lowest = counts.groupBy("taste", "weight").agg(F.min("score").alias("lowest"))
    high = scored.join(F.broadcast(lowest), ["taste", "weight"]).filter(F.col("score") >= F.col("lowest")).drop("lowest")
    ranked = rank_rows(high, [F.desc("score"), F.asc("product_id")], ["taste", "weight"], name="place")
    return materialize(ranked.filter(F.col("place") <= most), "lists")


def _offered_places(bought: DataFrame, active: DataFrame, n: int, weights: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    """Per customer and weight, the ``places`` of the first ``n`` products of their list that they have
    not bought, and ``met``, whether one of them is a purchase that was ``left_out``; and the lists.

    Somebody who owns b products finds them within the first n + b places, so no list goes further.
    A customer's purchases are looked up in the lists and gathered once; what is offered stays with them.
    """
    known = bought.filter(~F.col("left_out"))
    own_lists = weights != (EVERYBODY,)
    tastes = _taste_groups(known) if own_lists else known.select("user_id", F.lit(0).alias("taste")).distinct()
    tastes = materialize(tastes, "taste-groups")
    most = known.groupBy("user_id").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0] + n
    lists = _ranked_products(known, tastes, active, weights, most)
    found = bought.join(tastes, "user_id").join(lists.drop("score"), ["taste", "product_id"], "left")
    place = F.when(F.col("place").isNotNull(), F.struct("weight", "place"))
    customers = found.groupBy("user_id").agg(
        F.first("taste").alias("taste"), F.collect_list(F.when(~F.col("left_out"), place)).alias("owned"),
        F.collect_list(F.when(F.col("left_out"), place)).alias("later"),
    ).withColumn("weight", F.explode(F.array(*[F.lit(w) for w in weights])))
    under = lambda column: F.transform(F.filter(column, lambda x: x["weight"] == F.col("weight")), lambda x: x["place"])
    customers = customers.withColumn("owned", under("owned"))
    free = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.size("owned").cast("bigint") + n), F.col("owned"))
    customers = customers.withColumn("places", F.slice(free, 1, n))
    return customers.select("user_id", "taste", "weight", "places", F.arrays_overlap("places", under("later")).alias("met")), lists


def held_out_shares(purchases: DataFrame, active: DataFrame, n: int) -> dict[float, float]:
    """Per weight, the share of customers with several orders who are offered something new to them
    from their latest order when it is left out. Empty when nobody has several orders."""
    when = F.struct("ordered_at", "order_id")
    latest = purchases.groupBy("user_id").agg(F.max(when).alias("latest"), F.min(when).alias("first"))
    latest = latest.filter(F.col("latest") > F.col("first")).drop("first")
    marked = purchases.join(latest, "user_id", "left").withColumn("left_out", F.coalesce(when == F.col("latest"), F.lit(False)))
    marked = materialize(marked.groupBy("user_id", "product_id").agg(F.min("left_out").alias("left_out")), "held-out")
    customers = latest.count()
    if not customers:
        return {}
    offers, _ = _offered_places(marked, active, n, WEIGHTS)
    found = {r["weight"]: r["count"] for r in offers.filter("met").groupBy("weight").count().collect()}
    return {w: found.get(w, 0) / customers for w in WEIGHTS}


def recommend_products(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, n: int = 10
) -> tuple[DataFrame, dict[str, float]]:
    """Up to ``n`` active products per customer that they never bought, the likeliest first.

    The second result tells how well the chosen lists did on held-out latest orders, beside offering
    everybody the products with most buyers. Customers are all who bought a product that still exists.
    """
    bought_in = order_items.select("order_id", "product_id").join(
        orders.select(F.col("id").alias("order_id"), "user_id", F.col("created_at").alias("ordered_at")), "order_id"
    )
    known = products.select(F.col("id").alias("product_id"), is_active_product(F.col("is_active")).alias("active"))
    purchases = materialize(bought_in.join(known.select("product_id"), "product_id", "left_semi").distinct(), "purchases")
    if purchases.isEmpty():
        return purchases.sparkSession.createDataFrame([], "user_id bigint, position int, product_id bigint, score double"), {}
    active = known.filter("active").select("product_id")
    shares = held_out_shares(purchases, active, n)
    weight = max(WEIGHTS, key=lambda w: shares[w] * (CLEARLY if w == EVERYBODY else 1)) if shares else WEIGHTS[0]
    bought = purchases.select("user_id", "product_id").distinct().withColumn("left_out", F.lit(False))
    offers, lists = _offered_places(bought, active, n, (weight,))
    offers = offers.select("user_id", "taste", "weight", F.posexplode("places").alias("before", "place"))
    offers = offers.join(lists, ["taste", "weight", "place"]).withColumn("position", F.col("before") + 1)
    report = {"offered": shares[weight], "most_buyers": shares[EVERYBODY]} if shares else {}
    return offers.select("user_id", "position", "product_id", "score"), report
