"""Dense 1-based ranks over a total order, without funnelling rows through one task.

``row_number().over(Window.orderBy(...))`` with no partition moves every row into a single
task, and a window partitioned by a hot key (one user with a third of the rows) does the same
for that key. ``rank_rows`` instead:

1. range-partitions the rows on (partition keys, order) so even one key's rows spread over
   many tasks, and sorts within each partition;
2. numbers rows inside each partition with ``monotonically_increasing_id`` (partition index
   in the upper bits, ordinal in the lower 33 bits) and writes that numbered layout once as a
   reliable checkpoint in the shared checkpoint folder, so every later use (and any retry
   after a lost executor) sees the same numbering;
3. aggregates a small table of (partition, key) -> first ordinal and row count, turns it into
   the number of the key's rows in earlier partitions with a window over that small table;
4. joins it back (broadcast at runtime by adaptive execution when small) and adds it up.

The order must be total (end it with a unique column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import checkpoint_dir

_ORD_BITS = 33


def _range_layout(df: DataFrame, cols: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on ``cols``. Without an explicit count, adaptive execution may merge
    neighbouring ranges of small data; merged ranges stay in order, so numbering holds."""
    if num_partitions:
        return df.repartitionByRange(num_partitions, *cols)
    return df.repartitionByRange(*cols)


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 1-based rank within ``partition_by`` under ``order`` (BIGINT)."""
    checkpoint_dir(df.sparkSession)
    keys = [F.col(k) for k in partition_by]
    laid_out = _range_layout(df, [*keys, *order], num_partitions).sortWithinPartitions(*keys, *order)
    tagged = (
        laid_out.withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright(F.col("__mid"), _ORD_BITS))
        .withColumn("__ord", F.col("__mid").bitwiseAND(F.lit((1 << _ORD_BITS) - 1)))
        .drop("__mid")
    ).checkpoint(eager=True)
    stats = tagged.groupBy("__pid", *partition_by).agg(
        F.min("__ord").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    s = stats.alias("__s")
    t = tagged.alias("__t")
    cond = F.col("__t.__pid") == F.col("__s.__pid")
    for k in partition_by:
        cond = cond & F.col(f"__t.{k}").eqNullSafe(F.col(f"__s.{k}"))
    joined = t.join(s, cond, "inner")
    rank = (F.col("__t.__ord") - F.col("__s.__first") + F.col("__s.__before") + F.lit(1)).cast("bigint")
    return joined.select("__t.*", rank.alias(name)).drop("__pid", "__ord")


def assign_ids(df: DataFrame, order: Sequence[Column], start: Column | int, name: str = "id") -> DataFrame:
    """Give rows consecutive ids ``start + 1, start + 2, ...`` in ``order``.

    ``start`` is typically the current maximum id of the target table, as a one-row scalar
    already joined in, or a Python int.
    """
    ranked = rank_rows(df, order, name="__rank")
    base = start if isinstance(start, Column) else F.lit(start)
    return ranked.withColumn(name, (base + F.col("__rank")).cast("bigint")).drop("__rank")


def with_base(rows: DataFrame, table: DataFrame | None, after: int | None = None) -> DataFrame:
    """Add ``__base``, above which new rows take their ids: ``after``, else the table's highest id.

    A new row adds a number that is unique among the new rows, such as its request's id, so ids
    need no ranking. They are increasing but not dense.
    """
    if after is not None or table is None:
        return rows.withColumn("__base", F.lit(after or 0).cast("bigint"))
    return rows.crossJoin(table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("__base")))


def last_before(
    df: DataFrame,
    value: Column,
    order_col: str,
    partition_by: Sequence[str],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among the key's rows before each row.

    Equivalent to ``last(value, ignorenulls=True)`` over a window partitioned by the key,
    ordered by ``order_col`` (ascending, unique within the key) and ending at the previous
    row, but no key is confined to one task: rows are range-partitioned on
    (key, ``order_col``) and written once as a checkpoint; each partition scans its own piece
    of every key, and a small table of (partition, key) -> last value carries each key's
    value out of earlier partitions.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (
        _range_layout(df.withColumn("__val", value), [*[F.col(k) for k in partition_by], F.col(order_col)], num_partitions)
        .withColumn("__pid", F.spark_partition_id())
    ).checkpoint(eager=True)
    local = Window.partitionBy("__pid", *partition_by).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = tagged.withColumn("__local", F.last("__val", ignorenulls=True).over(local))
    last_in_part = F.max(F.when(F.col("__val").isNotNull(), F.struct(F.col(order_col).alias("o"), F.col("__val").alias("v"))))
    parts = tagged.groupBy("__pid", *partition_by).agg(last_in_part.alias("__last"))
    earlier = Window.partitionBy(*partition_by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__carry", F.last(F.col("__last.v"), ignorenulls=True).over(earlier)).drop("__last")
    r, p = rows.alias("__r"), parts.alias("__p")
    cond = F.col("__r.__pid") == F.col("__p.__pid")
    for k in partition_by:
        cond = cond & F.col(f"__r.{k}").eqNullSafe(F.col(f"__p.{k}"))
    out = r.join(p, cond, "inner").select("__r.*", F.coalesce(F.col("__r.__local"), F.col("__p.__carry")).alias(name))
    return out.drop("__val", "__pid", "__local")


def running_sum(
    df: DataFrame,
    value: Column,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "running",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including each row.

    Spread like ``last_before``: a key with very many rows spans many tasks, each adds up its own
    piece, and a table of (partition, key) sums carries the total of earlier pieces. The order
    must be total within the key. NULL values count as 0.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(k) for k in partition_by]
    tagged = (
        _range_layout(df.withColumn("__val", F.coalesce(value, F.lit(0))), [*keys, *order], num_partitions)
        .withColumn("__pid", F.spark_partition_id())
    ).checkpoint(eager=True)
    local = Window.partitionBy("__pid", *partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = tagged.withColumn("__local", F.sum("__val").over(local))
    earlier = Window.partitionBy(*partition_by).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = tagged.groupBy("__pid", *partition_by).agg(F.sum("__val").alias("__sum"))
    parts = parts.withColumn("__carry", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)))
    r, p = rows.alias("__r"), parts.alias("__p")
    cond = F.col("__r.__pid") == F.col("__p.__pid")
    for k in partition_by:
        cond = cond & F.col(f"__r.{k}").eqNullSafe(F.col(f"__p.{k}"))
    total = F.col("__r.__local") + F.col("__p.__carry")
    return r.join(p, cond, "inner").select("__r.*", total.alias(name)).drop("__val", "__pid", "__local")
