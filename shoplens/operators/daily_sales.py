"""A stored table of daily order figures that each run extends.

Every run appends its days to the table under a higher run number, and readers take each day's
latest row. So nothing stored is overwritten, a repeated run changes nothing, and a run that dies
leaves the table as it was. Distinct buyers are kept as sketches, which can be merged over any days.
One run at a time may write a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import SUM_MONEY, zero_money
from shoplens.functions.times import wall_time
from shoplens.operators.reports import is_revenue_order

# 2^14 registers: a typical error of 0.8%, in at most 8 KB a day.
SKETCH_BITS = 14

STORED = (
    f"day date, run int, orders bigint, gross_revenue {SUM_MONEY}, recognised_revenue {SUM_MONEY}, "
    "pending_orders bigint, buyers binary"
)


def _on_days(ts: Column, days: Iterable[dt.date]) -> Column:
    """Whether a timestamp falls on one of the days, as plain ranges that reach the Parquet scan."""
    spans: list[list[dt.date]] = []
    for day in sorted(set(days)):
        if spans and spans[-1][1] == day:
            spans[-1][1] = day + dt.timedelta(days=1)
        else:
            spans.append([day, day + dt.timedelta(days=1)])
    ends = [[wall_time(dt.datetime.combine(d, dt.time())) for d in span] for span in spans]
    return reduce(Column.__or__, [(ts >= start) & (ts < end) for start, end in ends], F.lit(False))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the stored table; None before the first run."""
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def refresh_daily_sales(orders: DataFrame, path: str, days: Iterable[dt.date] | None = None) -> None:
    """Store the figures of the given days, or of all days, in the table at ``path``.

    ``days`` are those with new, changed or deleted orders; no other day's orders are read.
    """
    spark = orders.sparkSession
    stored = _stored(spark, path)
    run = 1 if stored is None else (stored.agg(F.max("run")).first()[0] or 0) + 1
    if days is not None:
        days = sorted(set(days))
        orders = orders.filter(_on_days(F.col("created_at"), days))
        given = spark.createDataFrame([(d,) for d in days], "day date")
    else:
        given = spark.createDataFrame([], "day date") if stored is None else stored.select("day").distinct()
    revenue = is_revenue_order(F.col("status"), F.col("payment_status"))
    figures = orders.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        zero_money(F.sum("total")).alias("gross_revenue"),
        zero_money(F.sum(F.when(revenue, F.col("total")))).alias("recognised_revenue"),
        F.count_if(F.col("status") == "pending").alias("pending_orders"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"),
    )
    # A given day that has no orders any more is stored with 0 orders, which hides its earlier row.
    rows = figures.join(given, "day", "full").withColumn("orders", F.coalesce("orders", F.lit(0))).withColumn("run", F.lit(run))
    columns = [c.name for c in spark.createDataFrame([], STORED).schema]
    # One row a day fits one file, and one file appears whole or not at all.
    rows.select(*columns).coalesce(1).write.mode("append").parquet(path)


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored row of every day that has orders, the sketch of its ``buyers`` included."""
    rows = spark.read.schema(STORED).parquet(path)
    latest = rows.groupBy("day").agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ("day", "run")]), "run").alias("row"))
    return latest.select("day", "row.*").filter(F.col("orders") > 0)


def distinct_buyers(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct buyers from ``first`` to ``last``, both included, from ``stored_days`` alone."""
    merged = days.filter(F.col("day").between(F.lit(first), F.lit(last))).agg(F.hll_union_agg("buyers").alias("buyers"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("buyers"), F.lit(0)).alias("buyers"))


def daily_sales(days: DataFrame, recent: int = 28) -> DataFrame:
    """Figures per day from ``stored_days``, with the distinct buyers of the ``recent`` days up to it."""
    reaches = F.explode(F.sequence(F.col("day"), F.date_add("day", recent - 1))).alias("day")
    buyers = days.select(reaches, "buyers").groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("recent_buyers"))
    return days.drop("buyers").join(buyers, "day").select(
        "day", "orders", "gross_revenue", "recognised_revenue", "pending_orders", "recent_buyers"
    )
