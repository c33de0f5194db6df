"""Streaming settlement of card payments from the gateway's webhooks.

1. Webhooks are classified exactly as the batch classifier does (signature, payload, known and
   unsettled reference) and joined to the payer's cart. A payer with an empty cart settles nothing:
   the payment stays pending and a later webhook may still settle it.
2. Settling empties the cart, so a payer settles once and a reference at most once. Spark's keyed
   state remembers, per payer, whether that has happened; of a payer's webhooks in a micro-batch the
   earliest (logged_at, then request_id) settles. The state never expires and survives restarts.
3. Each micro-batch writes, under its own folder, the settlement log (one row per settled reference
   with its new order id, amounts and the payment's address), the new order lines, and the stock
   taken so far. It reads the last of these tables only from the batch before, so a batch costs the
   same however many came before it.

The new orders, payment updates, 'processing' history rows and emptied carts are one-to-one with
the settlement log and are read from it (``settled_orders``, ``payment_updates``, ``history_rows``,
``emptied_carts``). Order ids are the settling request's id above the stored orders.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.functions.money import line_amount
from shoplens.functions.ranking import with_base
from shoplens.operators.baskets import priced_lines
from shoplens.operators.folds import allocate_stock
from shoplens.operators.payments import TEST_WEBHOOK_SECRET, first_payment_by_reference
from shoplens.operators.settlements import paid_orders, settled_references, settlement_signals
from shoplens.sources.tables import checkpoint_dir
from shoplens.streaming import batches
from shoplens.streaming.request_ingest import request_files

SETTLEMENT_SCHEMA = T.StructType([
    T.StructField("reference", T.StringType()), T.StructField("payment_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("subtotal", T.DecimalType(12, 2)),
    T.StructField("shipping", T.DecimalType(12, 2)), T.StructField("total", T.DecimalType(12, 2)),
    T.StructField("paid_amount", T.DecimalType(12, 2)), T.StructField("amount_mismatch", T.BooleanType()),
    T.StructField("payment_method", T.StringType()), T.StructField("order_id", T.LongType()),
    T.StructField("request_id", T.LongType()), T.StructField("settled_at", T.TimestampNTZType()),
    T.StructField("address", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("notes", T.StringType()), T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("event_data", T.StringType()),
])
LINE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("stock_applied", T.BooleanType()),
])
SETTLEMENT_COLUMNS = (
    "reference", "payment_id", "user_id", "subtotal", "shipping", "total", "paid_amount", "amount_mismatch",
    "payment_method",
)


SIGNAL_SCHEMA = (
    "request_id long, reference string, logged_at timestamp_ntz, requested_at timestamp_ntz, channel string, payment_id long, "
    "user_id long, paid_amount decimal(12,2), event_data string"
)
TAKEN_SCHEMA = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("taken", T.LongType())])


def static_inputs(
    payments: DataFrame, cart: DataFrame, products: DataFrame, order_items: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Inputs that do not change while the stream runs, computed once and checkpointed.

    An order line's id is its cart line's id above those of ``order_items``, as at checkouts.
    """
    checkpoint_dir(cart.sparkSession)
    lines = priced_lines(cart.select(F.col("id").alias("cart_id"), "user_id", "product_id", "quantity"), products)
    return {
        "lookup": first_payment_by_reference(payments).checkpoint(),
        "lines": with_base(lines, order_items).withColumnRenamed("__base", "line_base").checkpoint(),
    }


def _first_signal(payer: tuple, signals: Iterator[pd.DataFrame], settled: GroupState) -> Iterator[pd.DataFrame]:
    """A payer's earliest signal, unless an earlier micro-batch had one."""
    if settled.exists:
        return
    earliest = None
    for some in signals:
        some = some if earliest is None else pd.concat([earliest, some])
        earliest = some.sort_values(["logged_at", "request_id"]).head(1)
    settled.update((True,))
    yield earliest


def settling_signals(signals: DataFrame, lines: DataFrame) -> DataFrame:
    """Of a stream of signals, the one with which each payer who has a cart settles."""
    ready = signals.join(lines.select("user_id").distinct(), "user_id").select(*[c.split()[0] for c in SIGNAL_SCHEMA.split(", ")])
    return ready.groupBy("user_id").applyInPandasWithState(
        _first_signal, SIGNAL_SCHEMA, "settled boolean", "append", GroupStateTimeout.NoTimeout
    )


def settle_batch(
    batch: DataFrame, batch_id: int, payments: DataFrame, orders: DataFrame, products: DataFrame, out_dir: str, lines: DataFrame
) -> None:
    """Write what one micro-batch of settling signals changes."""
    spark = batch.sparkSession
    batches.write_batch(settled_references(batch, lines, payments, orders), out_dir, "settlements", batch_id)
    settled = batches.read_batch(spark, out_dir, "settlements", SETTLEMENT_SCHEMA, batch_id)

    # Order lines from the payer's cart, taking stock left over by earlier batches.
    taken = batches.read_batch(spark, out_dir, "stock_taken", TAKEN_SCHEMA, batch_id - 1)
    stock = products.select(F.col("id").alias("product_id"), "stock").join(taken, "product_id", "left").select(
        "product_id", (F.col("stock") - F.coalesce("taken", F.lit(0))).alias("stock")
    )
    order_lines = lines.join(settled.select("user_id", "order_id", "request_id", "settled_at", "logged_at"), "user_id", "inner")
    allocated = allocate_stock(order_lines, stock, [F.col("logged_at"), F.col("request_id"), F.col("cart_id")])
    subtotal = line_amount(F.col("price"), F.col("quantity")).cast("decimal(12,2)")
    batches.write_batch(
        allocated.select(
            (F.col("line_base") + F.col("cart_id")).alias("id"), "order_id", "product_id", "quantity", "stock_applied", "name", "price",
            subtotal.alias("subtotal"), "cart_id",
        ),
        out_dir, "order_items", batch_id,
    )
    new = batches.read_batch(spark, out_dir, "order_items", LINE_SCHEMA, batch_id).filter("stock_applied")
    taken = taken.unionByName(new.select("product_id", F.col("quantity").cast("bigint").alias("taken")))
    batches.write_batch(taken.groupBy("product_id").agg(F.sum("taken").alias("taken")), out_dir, "stock_taken", batch_id)


def settled_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders created by settlements: pending, paid, with the payment's address."""
    return paid_orders(batches.read_table(spark, out_dir, "settlements", SETTLEMENT_SCHEMA))


def payment_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Payment rows marked successful by settlements, with their new order."""
    return batches.read_table(spark, out_dir, "settlements", SETTLEMENT_SCHEMA).select(
        "payment_id", "order_id", F.lit("success").alias("status"), F.col("settled_at").alias("paid_at"),
        "request_id", "payment_method", F.col("event_data").alias("gateway_response"),
    )


def history_rows(spark: SparkSession, out_dir: str, history: DataFrame | None = None) -> DataFrame:
    """One 'processing' status-history row per settled order, with ids above those of ``history``."""
    rows = with_base(batches.read_table(spark, out_dir, "settlements", SETTLEMENT_SCHEMA), history)
    return rows.select(
        (F.col("__base") + F.col("request_id")).alias("id"), "order_id", F.lit("processing").alias("status"), F.col("settled_at").alias("created_at"),
    )


def emptied_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Payers whose carts were emptied by a settlement."""
    return batches.read_table(spark, out_dir, "settlements", SETTLEMENT_SCHEMA).select("user_id", "settled_at")


def run_settlement(
    spark: SparkSession, feed_dir: str, tables: dict[str, DataFrame], out_dir: str, checkpoint: str,
    secret: str = TEST_WEBHOOK_SECRET, max_files_per_trigger: int | None = 1, include_verifies: bool = False,
    static: dict[str, DataFrame] | None = None,
) -> None:
    """Settle every webhook (and, with ``include_verifies``, browser verify call) available now, then stop.

    With ``max_files_per_trigger`` None all that has arrived is one micro-batch. ``static`` may pass
    the ``static_inputs`` of the same tables, which several runs can share.
    """
    payments, orders, cart, products = (tables[k] for k in ("payments", "shop_orders", "cart", "products"))
    static = static or static_inputs(payments, cart, products, tables.get("order_items"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        settle_batch(batch, batch_id, payments, orders, products, out_dir, static["lines"])

    log = request_files(spark, feed_dir, max_files_per_trigger)
    stream = settling_signals(settlement_signals(log, payments, secret, static["lookup"], include_verifies), static["lines"])
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(checkpoint, "settlement"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def settlements(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per settled reference, across all micro-batches so far."""
    return batches.read_table(spark, out_dir, "settlements", SETTLEMENT_SCHEMA).select(*SETTLEMENT_COLUMNS)
