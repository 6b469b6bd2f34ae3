"""Splitting a table into ranges of similar size for a parallel read, however its values are spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relative rank error of the quantiles is one in this many.
ACCURACY = 100_000


def balanced_borders(df: DataFrame, column: str, ranges: int) -> list[int]:
    """Where a whole-number column is cut into at most `ranges` ranges; each border begins one.

    The cuts are quantiles from one mergeable sketch. A value that fills several of them gets a range
    of its own, so any other range holds at most about two shares of the rows.
    """
    points = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(column, points, ACCURACY)).first()[0] if points else None
    borders = set()
    for value in found or []:
        borders |= {value, value + 1} if found.count(value) > 1 else {value}
    return sorted(borders)


def range_predicates(column: str, borders: list[int]) -> list[str]:
    """One SQL condition for each range between the borders, in order; rows without a value meet none.

    They suit files and databases alike (as the predicates of a JDBC read).
    """
    starts, ends = [f"{column} >= {border}" for border in borders], [f"{column} < {border}" for border in borders]
    return [" AND ".join(filter(None, bounds)) or f"{column} IS NOT NULL" for bounds in zip([None, *starts], [*ends, None])]


def range_number(predicates: list[str]) -> Column:
    """The number from 1 of the range that a row lies in, or 0 if it has no value."""
    number = F.lit(0)
    for i in range(len(predicates), 0, -1):
        number = F.when(F.expr(predicates[i - 1]), i).otherwise(number)
    return number


def range_sizes(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """The ranges that hold rows, numbered from 1 in order: first and last value, and rows; 0 has the rows without a value."""
    predicates = range_predicates(column, balanced_borders(df, column, ranges))
    found = df.groupBy(range_number(predicates).alias("part")).agg(
        F.min(column).alias("first_at"), F.max(column).alias("last_at"), F.count(F.lit(1)).alias("rows"))
    # One row a range is left.
    parts = sorted((tuple(row) for row in found.collect()), key=lambda row: row[0])
    start = 0 if parts and parts[0][0] == 0 else 1
    return df.sparkSession.createDataFrame([(i, *row[1:]) for i, row in enumerate(parts, start)],
                                           "range_no int, first_at long, last_at long, rows long")
