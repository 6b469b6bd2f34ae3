"""Business-day summary of the shared event table: the library's end-to-end example.

Events are landed by UTC day in a raw lake table, read back, cut into UTC and KST
business days and summarised: events, distinct users and value per day and zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.model import DayWindow, LakeTable, utc_days_for_local_window, DEFAULT_ZONES
from daylake.operators.days import both_zone_days
from daylake.sinks.writers import read_table, replace_days
from daylake.sources.files import extract_window, read_source
from daylake.workspace import run_root

WINDOW = DayWindow.of("2024-01-10", "2024-01-13")


def land_events(spark: SparkSession, events: DataFrame, lake_root: str, window: DayWindow) -> LakeTable:
    """Land the UTC days that hold the window's business days in every zone."""
    east = utc_days_for_local_window(window, max(DEFAULT_ZONES.values()))
    west = utc_days_for_local_window(window, min(DEFAULT_ZONES.values()))
    landed = DayWindow(min(east.start, west.start), max(east.end, west.end))
    table = LakeTable(lake_root, "shop", "dl", "events")
    replace_days(spark, extract_window(events, "ts", landed), table)
    return table


def summarize_business_days(stamped: DataFrame, window: DayWindow) -> DataFrame:
    """Per business day and zone: events, distinct non-NULL users, value in cents.

    One pass: each row is expanded once per zone and aggregated with partial
    aggregation, so a hot user or day adds no extra shuffle. `value_cents` sums
    `round(value * 100)` (half away from zero) as integers.
    """
    utc = utc_days_for_local_window(window, max(DEFAULT_ZONES.values()))
    pruned = stamped.where((F.col("dt_utc") >= F.lit(utc.start)) & (F.col("dt_utc") < F.lit(window.end)))
    zoned = both_zone_days(pruned.select("ts_utc", "user_id", "value"))
    return (
        zoned.where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))
        .groupBy("bdate", "timezone_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum(F.round(F.col("value") * 100).cast("bigint")).alias("value_cents"),
        )
    )


def flagship_business_day_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events, distinct users and value per UTC and KST business day over three days of events."""
    events = read_source(spark, sf_dir, "events")
    table = land_events(spark, events, run_root(spark, "flagship"), WINDOW)
    return summarize_business_days(read_table(spark, table), WINDOW)
