"""Which rows differ between two copies of a table, found by checksums before rows are compared."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that each day is split into by key; only those with unequal checksums are read again.
BUCKETS = 256


def _checksums(rows: DataFrame, part: Column, columns: list[str], side: str) -> DataFrame:
    """Rows and two sums of row hashes for each part: equal whatever the order of the rows.

    A hash skips NULLs, so each column's being NULL is hashed too. Halves of hashes keep sums from overflowing.
    """
    mark = F.xxhash64(*[value for name in columns for value in (F.col(name), F.col(name).isNull())])
    return rows.groupBy(part).agg(F.struct(
        F.count(F.lit(1)), F.sum(F.shiftrightunsigned(mark, 32)), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF)))).alias(side))


def differing_rows(source: DataFrame, lake: DataFrame, key: str, day: Callable[[DataFrame], Column], columns: list[str],
                   buckets: int = BUCKETS) -> DataFrame:
    """The keys whose rows aren't in both tables with equal values and equally often.

    `day` gives the day of a table's rows. Returns the key, `dt_utc` (the source's day, else the lake's), the
    rows on each side and the `difference`: `missing` in the lake, `extra` there, `changed` in any of the
    columns, else `copies`. NULLs are equal and text is compared exactly.

    One pass over each table gives a checksum per day and bucket of keys, so what is compared and
    broadcast is bounded by the calendar. Only rows of unequal buckets are shuffled.
    """
    def part(df: DataFrame) -> Column:
        # As one value, a missing day equals another.
        return F.struct(day(df).alias("dt_utc"), F.pmod(F.xxhash64(key), F.lit(buckets))).alias("part")

    sums = [_checksums(df, part(df), columns, side) for df, side in ((source, "s"), (lake, "l"))]
    unequal = F.broadcast(sums[0].join(sums[1], "part", "full").where(~F.col("s").eqNullSafe(F.col("l"))).select("part"))
    sides = [df.select(*columns, part(df), F.lit(int(df is source)).alias("in_source")).join(unequal, "part", "left_semi")
             for df in (source, lake)]
    values = sides[0].unionByName(sides[1]).groupBy(F.col("part.dt_utc"), *columns).agg(
        F.sum("in_source").alias("source_rows"), F.sum(1 - F.col("in_source")).alias("lake_rows"))
    keys = values.groupBy(key).agg(
        F.coalesce(F.max(F.when(F.col("source_rows") > 0, F.col("dt_utc"))), F.max("dt_utc")).alias("dt_utc"),
        F.bool_or(F.col("source_rows") != F.col("lake_rows")).alias("differs"),
        F.bool_or((F.col("source_rows") == 0) | (F.col("lake_rows") == 0)).alias("changed"),
        F.sum("source_rows").alias("source_rows"), F.sum("lake_rows").alias("lake_rows"))
    difference = (F.when(F.col("lake_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra")
                  .when(F.col("changed"), "changed").otherwise("copies"))
    return keys.where("differs").select(key, "dt_utc", "source_rows", "lake_rows", difference.alias("difference"))
