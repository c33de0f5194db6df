"""What a limit on requests would have refused, had it been on."""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import epoch_micros, from_micros
from shoplens.sources.requests import distinct_requests
from shoplens.sources.tables import materialize

# Requests are counted in blocks of time this many windows long.
BLOCK_WINDOWS = 24


def _refusals(limit: int, window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Refused requests per caller and batch, from rows sorted by caller and time.

    Only accepted requests are stepped through; those refused between two of them are skipped with
    one search, so a caller far above the limit costs little more than reading its times. The state
    is the caller's last ``limit`` accepted times.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, accepted = None, deque(maxlen=limit)
        for batch in batches:
            found = []
            for caller, times in batch.groupby("caller", sort=False)["at"]:
                if caller != current:
                    current, accepted = caller, deque(maxlen=limit)
                at = times.to_numpy()
                i, refused, first = 0, 0, None
                while i < len(at):
                    if len(accepted) == limit and at[i] - accepted[0] < window:
                        free = int(np.searchsorted(at, accepted[0] + window))
                        first = at[i] if first is None else first
                        refused += free - i
                        i = free
                    else:
                        accepted.append(at[i])
                        i += 1
                if refused:
                    found.append((caller, refused, first))
            yield pd.DataFrame(found, columns=["caller", "refused", "first"])

    return fold


def trial_rate_limit(api_requests: DataFrame, limit: int = 5, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per caller, the requests that a limit of ``limit`` accepted ones per ``window`` would have refused.

    A caller is the signed-in user, else the address. ``peak`` is the most requests that any window
    held. It is counted in blocks of time, each with the window before it, so a busy caller spreads
    over tasks. Only callers whose peak exceeds the limit can be refused anything, and only their
    times are then gone through in order, one caller in one task.
    """
    span = int(window / dt.timedelta(microseconds=1))
    if limit < 1 or span < 1:
        raise ValueError("limit and window must be above 0")
    user, address = F.concat(F.lit("user:"), F.col("user_id")), F.concat(F.lit("ip:"), F.col("ip_address"))
    rows = distinct_requests(api_requests.select("request_id", "requested_at", "user_id", "ip_address"))
    rows = materialize(rows.select(F.coalesce(user, address).alias("caller"), epoch_micros(F.col("requested_at")).alias("at")), "requests")

    block = span * BLOCK_WINDOWS
    own = F.floor(F.col("at") / F.lit(block))
    seen = rows.withColumn("own", own).withColumn(
        "block", F.explode(F.sequence("own", F.floor((F.col("at") + F.lit(span - 1)) / F.lit(block))))
    )
    recent = Window.partitionBy("caller", "block").orderBy("at").rangeBetween(-(span - 1), 0)
    counted = seen.withColumn("held", F.count(F.lit(1)).over(recent)).filter(F.col("own") == F.col("block"))
    callers = counted.groupBy("caller").agg(F.count(F.lit(1)).alias("requests"), F.max("held").alias("peak"))
    callers = materialize(callers, "callers")

    busy = rows.join(callers.filter(F.col("peak") > limit).select("caller"), "caller", "left_semi")
    refused = busy.repartition("caller").sortWithinPartitions("caller", "at").mapInPandas(
        _refusals(limit, span), "caller string, refused bigint, first bigint"
    )
    refused = refused.groupBy("caller").agg(F.sum("refused").alias("refused"), from_micros(F.min("first")).alias("first_refused_at"))
    return callers.join(refused, "caller", "left").select(
        "caller", "requests", F.coalesce("refused", F.lit(0)).alias("refused"), "first_refused_at", "peak"
    )
