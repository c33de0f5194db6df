"""Wall-clock timestamps.

The shop's timestamps are TIMESTAMP_NTZ (wall time, no zone). Literals are built from text so
that neither the Python process's zone nor the session zone shifts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly the given wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, built from its date and
    clock fields so that no time zone (and no daylight-saving gap) is involved."""
    days = F.unix_date(ts.cast("date")).cast("bigint")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    micros = F.date_format(ts, "SSSSSS").cast("bigint")
    return days * F.lit(86_400_000_000) + seconds.cast("bigint") * F.lit(1_000_000) + micros


def from_micros(micros: Column) -> Column:
    """The wall-clock timestamp that ``epoch_micros`` counts from 1970-01-01 00:00."""
    seconds = (micros.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return wall_time(dt.datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds)
