"""Signups and activity per local business day in regions whose clocks change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import column_type, to_utc_clock, window_condition
from daylake.model import DayWindow, LakeTable
from daylake.plans.raw import Lake, run_lake
from daylake.publish import publish
from daylake.sinks.writers import read_table
from daylake.sources.files import read_source

REGIONS = ("America/New_York", "Europe/London", "Australia/Sydney")
REPORTED = DayWindow.of("2019-01-01", "2024-04-01")
REGIONAL = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("timezone_type", T.StringType()),
    T.StructField("hours", T.IntegerType()),
    T.StructField("signups", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("active_members", T.LongType()),
])


def local_days(df: DataFrame, time_field: str, window: DayWindow, regions: tuple[str, ...] = REGIONS) -> DataFrame:
    """Each row once per region, with the day that the region's clocks showed (`bdate`) and the region as `timezone_type`.

    Regions are names of the time zone database, so changes of the clocks count. Rows outside the window in a region go, as do
    those without a time; bounds a day wider on the stored time reach the scan.
    """
    dtype, day = column_type(df, time_field), dt.timedelta(days=1)
    near = df.where(window_condition(F.col(time_field), dtype, window.start - day, window.end + day))
    clock = to_utc_clock(F.col(time_field), dtype)
    days = [F.struct(F.convert_timezone(F.lit("UTC"), F.lit(name), clock).cast("date").alias("bdate"), F.lit(name).alias("timezone_type"))
            for name in regions]
    return near.select("*", F.inline(F.array(*days))).where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))


def day_hours(day: Column, region: Column) -> Column:
    """How many hours a local day lasts: 24, or 23 or 25 when the clocks change."""
    start, end = (F.convert_timezone(region, F.lit("UTC"), at.cast("timestamp_ntz")) for at in (day, F.date_add(day, 1)))
    return F.timestamp_diff("HOUR", start, end).cast("int")


def regional_rows(members: DataFrame, app_logs: DataFrame, window: DayWindow) -> DataFrame:
    """Signups, log rows and distinct active members per local day and region with any of them."""
    signups = local_days(members.select("signup_at"), "signup_at", window).groupBy("bdate", "timezone_type").agg(F.count("*").alias("signups"))
    events = local_days(app_logs.select("created_at", "member_id"), "created_at", window).groupBy("bdate", "timezone_type").agg(
        F.count("*").alias("events"), F.count_distinct("member_id").alias("active_members"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("signups", "events", "active_members")]
    return signups.join(events, ["bdate", "timezone_type"], "full").select(
        "bdate", "timezone_type", day_hours(F.col("bdate"), F.col("timezone_type")).alias("hours"), *counts)


def publish_regional_days(spark: SparkSession, lake: Lake, members: DataFrame, app_logs: DataFrame, window: DayWindow,
                          clock: dt.datetime | None = None) -> LakeTable:
    """Publish the regional days of the window by `bdate`."""
    table = lake.table("shop", "mart", "regional_days", partition_by=("bdate",))
    publish(spark, regional_rows(members, app_logs, window), table, window, lake.ledger, clock=clock, schema=REGIONAL)
    return table


def mart_regional_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signups and activity per local day of three regions over five years, published and read back."""
    table = publish_regional_days(spark, run_lake(spark, "mart_regional_days"), read_source(spark, sf_dir, "members"),
                                  read_source(spark, sf_dir, "app_logs"), REPORTED)
    return read_table(spark, table, REGIONAL)
