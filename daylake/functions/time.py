"""Column expressions for event times, days and window bounds.

Every expression here is a built-in Spark expression, so it stays inside whole-stage
codegen, and none of them reads the session time zone: event times are kept as
`TIMESTAMP_NTZ` wall clocks in UTC and shifted by fixed offsets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.model import as_date

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_EPOCH = dt.datetime(1970, 1, 1)


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A `TIMESTAMP_NTZ` literal; a day means its midnight."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value) if len(value) > 10 else as_date(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def _moment(value) -> dt.datetime:
    """A UTC wall clock as it is; a day means its midnight."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value
    return dt.datetime.combine(as_date(value), dt.time())


def epoch_seconds_of(moment) -> int:
    """Unix seconds of a UTC wall clock or midnight."""
    return int((_moment(moment) - _EPOCH).total_seconds())


def epoch_seconds_to_utc(col: Column, dtype: T.DataType | None = None) -> Column:
    """Unix seconds (integral or decimal) to a UTC wall clock, whatever the session zone.

    `from_unixtime` and `timestamp_seconds(...).cast('timestamp_ntz')` both go through the
    session zone; adding the seconds to the NTZ epoch does not.
    """
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        secs = col.cast(T.DecimalType(18, 6))
        return F.expr(EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
    return F.timestamp_add("SECOND", col.cast("long"), F.expr(EPOCH_NTZ))


def instant_to_utc(col: Column) -> Column:
    """A `TIMESTAMP` (an instant) to its UTC wall clock, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(EPOCH_NTZ))


def to_utc_clock(col: Column, dtype: T.DataType) -> Column:
    """Any supported event-time type to a UTC `TIMESTAMP_NTZ`.

    `TIMESTAMP_NTZ` is taken to be a UTC wall clock already; `TIMESTAMP` is an instant;
    integral and decimal values are Unix seconds; a date is its midnight; text is parsed.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, T.TimestampType):
        return instant_to_utc(col)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                          T.DoubleType, T.FloatType)):
        return epoch_seconds_to_utc(col, dtype)
    if isinstance(dtype, T.DateType):
        return col.cast(T.TimestampNTZType())
    if isinstance(dtype, T.StringType):
        return F.to_timestamp_ntz(col)
    raise TypeError(f"unsupported event-time type {dtype.simpleString()}")


def day_of(col: Column, dtype: T.DataType) -> Column:
    """The UTC day of a value of any supported type, as a date."""
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, T.StringType):
        return col.cast(T.DateType())
    return to_utc_clock(col, dtype).cast(T.DateType())


def day_bound(day, dtype: T.DataType) -> Column:
    """A literal for `day 00:00 UTC`, or a UTC wall clock, comparable with a column of `dtype` without casting the column.

    Comparing the raw column with a literal of its own type lets Catalyst push the bound
    to Parquet statistics, to JDBC and to partition pruning.
    """
    d = _moment(day)
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_literal(d)
    if isinstance(dtype, T.TimestampType):
        return F.lit(d.replace(tzinfo=dt.timezone.utc))
    if isinstance(dtype, T.DateType):
        return F.lit(as_date(day))
    if isinstance(dtype, T.StringType):
        return F.lit(as_date(day).isoformat())
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(epoch_seconds_of(d))
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return F.lit(epoch_seconds_of(d))
    raise TypeError(f"unsupported day column type {dtype.simpleString()}")


def window_condition(col: Column, dtype: T.DataType, start, end) -> Column:
    """`start <= col < end` on the raw column; NULL is never in a window."""
    cond = col < day_bound(end, dtype)
    if start is not None:
        cond = (col >= day_bound(start, dtype)) & cond
    return cond


def shifted_bound(day, offset: dt.timedelta) -> Column:
    """`day 00:00 - offset` as a UTC `TIMESTAMP_NTZ` literal: where a local day starts in UTC."""
    return ntz_literal(dt.datetime.combine(as_date(day), dt.time()) - offset)


def column_type(df, name: str) -> T.DataType:
    return df.schema[name].dataType
