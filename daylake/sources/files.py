"""File and catalog sources, and the windowed extract that works on any DataFrame.

The extract is written once, in Spark: bounds go on the raw time column (so Parquet
statistics, partition pruning and JDBC all receive them) and the stamps are computed
after. The same call serves a JDBC relation, a file table or a catalog table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import column_type, window_condition
from daylake.model import DayWindow
from daylake.operators.days import stamp
from daylake.sources.schemas import SOURCE_SCHEMAS


def table_path(base_dir: str, name: str, ext: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{ext}"


def read_source(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a source table `<base_dir>/<name>.<fmt>` with its declared schema when one is known."""
    schema = schema if schema is not None else SOURCE_SCHEMAS.get(name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(base_dir, name, fmt))


def extract_window(
    df: DataFrame,
    time_field: str,
    window: DayWindow,
    select: list | None = None,
    predicate=None,
    zones: dict[str, dt.timedelta] | None = None,
) -> DataFrame:
    """Rows whose UTC day of `time_field` is in the window, stamped in UTC and KST.

    A window with no start is a snapshot: all history before the end. The extra
    `predicate` (a Column or SQL text) is ANDed with the window, never ORed around it.
    `select` picks the payload columns (default: all); the stamps follow them.
    """
    dtype = column_type(df, time_field)
    cond = window_condition(F.col(time_field), dtype, window.start, window.end)
    if predicate is not None:
        cond = cond & (F.expr(predicate) if isinstance(predicate, str) else predicate)
    kept = df.where(cond)
    stamped = stamp(kept, time_field, zones)
    payload = list(select) if select else list(df.columns)
    stamp_cols = [c for c in stamped.columns if c not in df.columns]
    return stamped.select(*payload, *stamp_cols)
