"""Units that each product will sell in the coming weeks, from its own past weeks.

A product is expected to go on selling its mean of some past weeks. How many weeks to look back is
learned: each span in ``SPANS`` forecasts several past stretches of the same length as the forecast,
and the one with the least squared error over all products is taken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import epoch_micros, wall_time

WEEK = 7 * 86_400_000_000
AHEAD = 4
SPANS = (4, 8, 16, 26, 52)
USUAL_SPAN = 8
# Past stretches that each choice of a span is judged on.
TRIALS = 6
# Weeks of sales that are read: the earliest trial with the longest span before it.
REACH = (TRIALS + 1) * AHEAD + max(SPANS)


def first_midnight_after(orders: DataFrame) -> dt.datetime | None:
    """The first midnight after the latest order; None without orders."""
    latest = orders.agg(F.max("created_at")).first()[0]
    return latest and dt.datetime.combine(latest.date() + dt.timedelta(days=1), dt.time())


def weekly_units(products: DataFrame, order_items: DataFrame, orders: DataFrame, start: dt.datetime) -> DataFrame:
    """Per product, ``units`` sold in each of the last ``REACH`` weeks before ``start``, the latest first."""
    since = start - dt.timedelta(weeks=REACH)
    recent = orders.filter((F.col("created_at") >= wall_time(since)) & (F.col("created_at") < wall_time(start)))
    age = epoch_micros(wall_time(start)) - epoch_micros(F.col("created_at")) - 1
    recent = recent.select(F.col("id").alias("order_id"), F.floor(age / F.lit(WEEK)).cast("int").alias("week"))
    sold = order_items.select("order_id", "product_id", "quantity").join(recent, "order_id")
    sold = sold.groupBy("product_id", "week").agg(F.sum("quantity").cast("double").alias("units"))
    by_week = sold.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("by_week"))
    units = F.transform(F.sequence(F.lit(0), F.lit(REACH - 1)), lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0.0)))
    return products.select(F.col("id").alias("product_id"), "stock").join(by_week, "product_id", "left").select(
        "product_id", "stock", units.alias("units")
    )


def _mean(span: int, skipped: int, known: int) -> Column:
    """Mean weekly units of the ``span`` weeks before the last ``skipped``, as far as the shop's ``known`` weeks go."""
    past = F.slice("units", skipped + 1, span)
    return F.aggregate(past, F.lit(0.0), lambda total, u: total + u) / F.lit(float(max(1, min(span, known - skipped))))


def _squared_error(weeks: Column, expected: Column) -> Column:
    return F.aggregate(weeks, F.lit(0.0), lambda total, u: total + (u - expected) * (u - expected))


def _squared_errors(weekly: DataFrame, known: int) -> dict[tuple[int, int], float]:
    """Squared error over all products per (span, trial); trial 0 is the last ``AHEAD`` weeks."""
    found = []
    for span in SPANS:
        for trial in range(TRIALS + 1):
            expected = _mean(span, (trial + 1) * AHEAD, known)
            weeks = F.slice("units", trial * AHEAD + 1, AHEAD)
            found.append(F.sum(_squared_error(weeks, expected)).alias(f"{span}_{trial}"))
    row = weekly.agg(*found).first()
    return {(span, trial): row[f"{span}_{trial}"] or 0.0 for span in SPANS for trial in range(TRIALS + 1)}


def _best_span(errors: dict[tuple[int, int], float], first_trial: int) -> int:
    """The span that did best over ``TRIALS`` stretches; the usual one where none did better."""
    def total(span: int) -> float:
        return sum(errors[span, t] for t in range(first_trial, first_trial + TRIALS))

    return min(sorted(SPANS, key=lambda s: s != USUAL_SPAN), key=total)


def forecast_demand(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, start: dt.datetime | None = None
) -> tuple[DataFrame, dict[str, float]]:
    """Expected units per product and week from ``start``, and how well the method would have done.

    The second result holds the squared error over all products of forecasting the last ``AHEAD``
    weeks from those before them, and that of repeating each product's mean of eight weeks.
    ``stock_after`` below 0 means that the stock won't last. Without orders there are no rows.
    """
    start = start or first_midnight_after(orders)
    first = start and orders.filter(F.col("created_at") < wall_time(start)).agg(F.min("created_at")).first()[0]
    if not first:
        empty = products.sparkSession.createDataFrame(
            [], "product_id bigint, week int, week_start timestamp_ntz, expected_units double, stock_after double"
        )
        return empty, {"forecast": 0.0, "eight_week_mean": 0.0}
    known = (start - first) // dt.timedelta(weeks=1)
    weekly = weekly_units(products, order_items, orders, start).checkpoint()
    errors = _squared_errors(weekly, known)
    report = {"forecast": errors[_best_span(errors, 1), 0], "eight_week_mean": errors[USUAL_SPAN, 0]}
    expected = weekly.select("product_id", "stock", F.greatest(_mean(_best_span(errors, 0), 0, known), F.lit(0.0)).alias("expected_units"))
    weeks = expected.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(AHEAD))))
    return weeks.select(
        "product_id", "week", (wall_time(start) + F.make_dt_interval(days=(F.col("week") - 1) * 7)).alias("week_start"),
        "expected_units", (F.col("stock") - F.col("expected_units") * F.col("week")).alias("stock_after"),
    ), report
