"""Stamping rows with UTC and business-zone times and days, and cutting tables by day.

All functions are `DataFrame -> DataFrame` transformations made of built-in expressions,
usable with `DataFrame.transform`. Windows are half-open `[start, end)`; a missing start
means a cutoff; rows with a NULL time never fall in a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import (
    column_type,
    ntz_literal,
    shifted_bound,
    to_utc_clock,
    window_condition,
)
from daylake.model import DEFAULT_ZONES, DayWindow, as_date, utc_days_for_local_window, zone_offset

STAMP_COLUMNS = ("ts_utc", "dt_utc", "ts_kst", "dt_kst")


def stamp_columns(ts_utc, zones: dict[str, dt.timedelta] | None = None) -> dict:
    """`ts_<zone>` and `dt_<zone>` for each zone, in the map's order, from a UTC wall clock."""
    zones = DEFAULT_ZONES if zones is None else zones
    cols = {}
    for zone, offset in zones.items():
        ts = ts_utc if offset == dt.timedelta(0) else ts_utc + F.lit(offset)
        cols[f"ts_{zone}"] = ts
        cols[f"dt_{zone}"] = ts.cast(T.DateType())
    return cols


def stamp(df: DataFrame, time_field: str, zones: dict[str, dt.timedelta] | None = None) -> DataFrame:
    """Append `ts_utc, dt_utc, ts_kst, dt_kst` computed from `time_field`.

    The encoding follows the column's type: `TIMESTAMP_NTZ` is a UTC wall clock,
    `TIMESTAMP` an instant, integers and decimals Unix seconds, a date its midnight.
    Microseconds are kept; a NULL time gives four NULLs. The result never depends on the
    session time zone.
    """
    ts_utc = to_utc_clock(F.col(time_field), column_type(df, time_field))
    return df.withColumns(stamp_columns(ts_utc, zones))


def stamp_from_timestamp(df: DataFrame, time_field: str) -> DataFrame:
    """`stamp` for a timestamp or date column; any other type is refused."""
    dtype = column_type(df, time_field)
    if not isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        raise TypeError(f"{time_field} is {dtype.simpleString()}, not a timestamp")
    return stamp(df, time_field)


def stamp_from_epoch(df: DataFrame, time_field: str) -> DataFrame:
    """`stamp` for a column of Unix seconds (integer or decimal); any other type is refused."""
    dtype = column_type(df, time_field)
    if not isinstance(dtype, (T.IntegralType, T.DecimalType)):
        raise TypeError(f"{time_field} is {dtype.simpleString()}, not epoch seconds")
    return stamp(df, time_field)


def at_source(df: DataFrame, time_field: str | None, window: DayWindow, offset: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Cut rows to a window of a zone's days by the stored time that their stamps were made from.

    Scans can't use bounds on a stamp; they can use these. A stored date or text, or none, cuts nothing.
    """
    if time_field is None or isinstance(column_type(df, time_field), (T.DateType, T.StringType)):
        return df
    start, end = (None if day is None else dt.datetime.combine(day, dt.time()) - offset for day in (window.start, window.end))
    return df.where(window_condition(F.col(time_field), column_type(df, time_field), start, end))


def filter_by_time(df: DataFrame, start, end, timefield: str = "dt_utc", stamped_from: str | None = None) -> DataFrame:
    """Keep `start <= timefield < end`, then turn that column into a date in place.

    The comparison is made on the column as it is (text compares as text, a timestamp
    against midnight), and the cast comes after, so a timestamp loses its time of day. If it is a UTC
    stamp, `stamped_from` names the column it was made from, so that the scan is cut too.
    """
    df = at_source(df, stamped_from, DayWindow.of(start, end))
    dtype = column_type(df, timefield)
    cond = window_condition(F.col(timefield), dtype, None if start is None else as_date(start), as_date(end))
    if isinstance(dtype, T.TimestampType):
        as_day = to_utc_clock(F.col(timefield), dtype).cast(T.DateType())
    else:
        as_day = F.col(timefield).cast(T.DateType())
    return df.where(cond).withColumn(timefield, as_day)


def filter_by_time_end(df: DataFrame, end, timefield: str = "dt_utc", stamped_from: str | None = None) -> DataFrame:
    """All history before `end` on `timefield`, which becomes a date."""
    return filter_by_time(df, None, end, timefield, stamped_from)


def _check_business_input(df: DataFrame, zone: str, zones) -> dt.timedelta:
    offset = zone_offset(zone, zones)
    if "bdate" in df.columns:
        raise ValueError("input already has a bdate column; drop or rename it first")
    if f"dt_{zone}" not in df.columns:
        raise ValueError(f"input has no dt_{zone} column; stamp it first")
    return offset


def _utc_pruning(df: DataFrame, window: DayWindow, offset: dt.timedelta):
    """Bounds on `dt_utc` implied by a local-day window, so a lake table partitioned by
    `dt_utc` is pruned even when the window is on another zone's day."""
    if offset == dt.timedelta(0) or "dt_utc" not in df.columns:
        return None
    utc = utc_days_for_local_window(window, offset)
    dtype = column_type(df, "dt_utc")
    return F.col("dt_utc").isNull() | window_condition(F.col("dt_utc"), dtype, utc.start, utc.end)


def filter_by_timezone(
    df: DataFrame,
    timezone: str,
    start,
    end,
    zones: dict[str, dt.timedelta] | None = None,
    prune: bool = True,
    stamped_from: str | None = None,
) -> DataFrame:
    """Keep rows whose `timezone` business day is in `[start, end)` and tag them.

    `dt_<zone>` becomes the date `bdate` in place, `timezone_type` is appended, and the
    other zones' day columns are dropped; the `ts_*` columns stay. With `prune`, bounds
    on `dt_utc` implied by the window are added, which keeps partition pruning on a lake
    table partitioned by `dt_utc` (rows with a NULL `dt_utc` are not cut by them).
    `stamped_from` names the column that the day columns were made from, so that its scan is cut too.
    """
    zones = DEFAULT_ZONES if zones is None else zones
    offset = _check_business_input(df, timezone, zones)
    window = DayWindow.of(start, end)
    df = at_source(df, stamped_from, window, offset)
    day_col = f"dt_{timezone}"
    cond = window_condition(F.col(day_col), column_type(df, day_col), window.start, window.end)
    if prune:
        extra = _utc_pruning(df, window, offset)
        if extra is not None:
            cond = cond & extra
    day = F.col(day_col).cast(T.DateType()).alias("bdate")
    kept = [day if name == day_col else F.col(f"`{name}`") for name in df.columns
            if name == day_col or name not in {f"dt_{zone}" for zone in zones} | {"timezone_type"}]
    return df.where(cond).select(*kept, F.lit(timezone).alias("timezone_type"))


def filter_by_timezone_end(
    df: DataFrame,
    timezone: str,
    end,
    zones: dict[str, dt.timedelta] | None = None,
    prune: bool = True,
    stamped_from: str | None = None,
) -> DataFrame:
    """`filter_by_timezone` with no lower bound; `bdate` is each row's own day."""
    return filter_by_timezone(df, timezone, None, end, zones, prune, stamped_from)


def local_business_days(
    df: DataFrame,
    zone: str,
    window: DayWindow,
    zones: dict[str, dt.timedelta],
    ts_field: str = "ts_utc",
) -> DataFrame:
    """Business days of any fixed-offset zone, east or west of UTC.

    Appends `ts_local = ts_utc + offset`, `bdate = date(ts_local)` and `timezone_type`,
    keeping rows with `bdate` in the window. The window is applied as exact bounds on the
    raw UTC clock (`start - offset <= ts_utc < end - offset`), which Parquet and JDBC
    scans can use, and, when a `dt_utc` column exists, as the matching UTC days.
    """
    offset = zone_offset(zone, zones)
    if "bdate" in df.columns:
        raise ValueError("input already has a bdate column; drop or rename it first")
    ts = F.col(ts_field)
    cond = ts < shifted_bound(window.end, offset)
    if window.start is not None:
        cond = (ts >= shifted_bound(window.start, offset)) & cond
    if "dt_utc" in df.columns:
        utc = utc_days_for_local_window(window, offset)
        cond = cond & window_condition(F.col("dt_utc"), column_type(df, "dt_utc"), utc.start, utc.end)
    local = ts if offset == dt.timedelta(0) else ts + F.lit(offset)
    return df.where(cond).withColumns(
        {"ts_local": local, "bdate": local.cast(T.DateType()), "timezone_type": F.lit(zone)}
    )


def both_zone_days(df: DataFrame, ts_field: str = "ts_utc", zones=None) -> DataFrame:
    """One row per input row and zone: `bdate` = that zone's day, `timezone_type` = the zone.

    Expands each row once per zone in a single pass (no second scan, no union), so a
    per-zone aggregate reads its input once.
    """
    zones = DEFAULT_ZONES if zones is None else zones
    ts = F.col(ts_field)
    pairs = [
        F.struct(
            (ts if off == dt.timedelta(0) else ts + F.lit(off)).cast(T.DateType()).alias("bdate"),
            F.lit(zone).alias("timezone_type"),
        )
        for zone, off in zones.items()
    ]
    return df.withColumn("_zone_day", F.explode(F.array(*pairs))).select(
        *[c for c in df.columns], F.col("_zone_day.bdate").alias("bdate"),
        F.col("_zone_day.timezone_type").alias("timezone_type"),
    )
