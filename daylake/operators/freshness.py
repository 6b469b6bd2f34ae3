"""Freshness: are two tables loaded up to the same point?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.model import as_date


def _frame(spark: SparkSession, table) -> DataFrame:
    if isinstance(table, DataFrame):
        return table
    if isinstance(table, str):
        return spark.table(table)
    raise TypeError(f"a table name or a DataFrame is required, got {type(table).__name__}")


def _comparable(left_type: T.DataType, right_type: T.DataType):
    """Type both maxima are compared in: text against a date or timestamp compares as that."""
    if isinstance(left_type, T.StringType) and not isinstance(right_type, T.StringType):
        return right_type
    if isinstance(right_type, T.StringType) and not isinstance(left_type, T.StringType):
        return left_type
    return None


def maxima(spark: SparkSession, left, right, left_col: str, right_col: str) -> tuple[Column, Column]:
    """Scalar subqueries for `max(left_col)` and `max(right_col)`, cast to a common type.

    Both come from the rows, so a table's name and its frame give the same answer. Spark reads
    only the one column, and of a partition column nothing but each file's row count.
    """
    lf, rf = _frame(spark, left), _frame(spark, right)
    lt, rt = lf.schema[left_col].dataType, rf.schema[right_col].dataType
    common = _comparable(lt, rt)
    lmax = lf.agg(F.max(left_col).alias("m")).scalar()
    rmax = rf.agg(F.max(right_col).alias("m")).scalar()
    if common is not None:
        lmax, rmax = lmax.cast(common), rmax.cast(common)
    return lmax, rmax


def freshness_frame(spark: SparkSession, left, right, left_col: str, right_col: str) -> DataFrame:
    """One row `(left_max, right_max, fresh)`; `fresh` is null-safe equality of the maxima.

    Both maxima are scalar subqueries of one query, so a check is a single Spark action.
    Timestamps are not truncated.
    """
    lmax, rmax = maxima(spark, left, right, left_col, right_col)
    return spark.range(1).select(
        lmax.alias("left_max"), rmax.alias("right_max"), lmax.eqNullSafe(rmax).alias("fresh")
    )


def compare_maxima(spark: SparkSession, left, right, left_col: str, right_col: str) -> bool:
    """True when both maxima are equal; two empty (all-NULL) columns are equal."""
    return bool(freshness_frame(spark, left, right, left_col, right_col).first()["fresh"])


def require_loaded_through(spark: SparkSession, table, day_col: str, day) -> None:
    """Raise unless the table has rows on or after `day` in `day_col` (one Spark action).

    Asking whether any row is at least `day`, rather than computing the maximum, lets a
    partitioned table be pruned to its newest days and stops at the first row found.
    """
    frame = _frame(spark, table)
    bound = F.lit(as_date(day))
    if frame.where(F.col(day_col).cast(T.DateType()) >= bound).limit(1).count() == 0:
        raise RuntimeError(f"upstream {day_col} is not loaded through {as_date(day)}")
