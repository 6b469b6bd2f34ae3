"""Late arrivals: which earlier days received rows during a load interval."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import epoch_seconds_to_utc


def _epoch(value: dt.datetime) -> int:
    return int((value - dt.datetime(1970, 1, 1)).total_seconds())


def late_arrival_days(app_logs: DataFrame, arrived_from: dt.datetime, arrived_to: dt.datetime) -> DataFrame:
    """UTC event days that got rows arriving in `[arrived_from, arrived_to)` although their
    event time is before the interval, with the number of such rows; these days need a
    reload. Both bounds are on raw epoch columns, so the scan can skip row groups."""
    lo, hi = _epoch(arrived_from), _epoch(arrived_to)
    late = app_logs.where(
        (F.col("inserted_at") >= F.lit(lo)) & (F.col("inserted_at") < F.lit(hi))
        & F.col("created_at").isNotNull() & (F.col("created_at") < F.lit(lo))
    )
    return late.groupBy(epoch_seconds_to_utc(F.col("created_at")).cast(T.DateType()).alias("dt_utc")) \
        .agg(F.count(F.lit(1)).alias("late_rows"))
