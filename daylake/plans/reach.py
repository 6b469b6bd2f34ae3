"""How many distinct members were active in any span of days, from one small stored summary per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.model import DEFAULT_ZONES, DayWindow, LakeTable
from daylake.operators.days import both_zone_days
from daylake.plans.cuts import ACTIVITY_RANGE
from daylake.plans.raw import Lake, run_lake
from daylake.publish import publish
from daylake.sinks.writers import read_table
from daylake.sources.files import extract_window, read_source

#: Sketches of 2**14 registers: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
SKETCHES = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("timezone_type", T.StringType()),
    T.StructField("members", T.BinaryType()),
])


def member_sketches(app_logs: DataFrame, window: DayWindow) -> DataFrame:
    """A distinct-count sketch of the active members of each business day and zone in the window."""
    around = DayWindow(window.start - dt.timedelta(days=1), window.end + dt.timedelta(days=1))
    rows = extract_window(app_logs.select("member_id", "created_at"), "created_at", around).where("member_id IS NOT NULL")
    days = both_zone_days(rows.select("ts_utc", "member_id"))
    return (days.where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))
            .groupBy("bdate", "timezone_type").agg(F.hll_sketch_agg("member_id", F.lit(SKETCH_BITS)).alias("members")))


def publish_member_sketches(spark: SparkSession, lake: Lake, app_logs: DataFrame, window: DayWindow,
                            clock: dt.datetime | None = None) -> LakeTable:
    """Store the sketches of the window's days; those of other days stay."""
    table = lake.table("shop", "mart", "member_sketches_d")
    publish(spark, member_sketches(app_logs, window), table, window, lake.ledger, clock=clock, schema=SKETCHES)
    return table


def member_reach(sketches: DataFrame, window: DayWindow) -> DataFrame:
    """Estimated distinct members of every span of days in the window and zone, 0 where nobody was active.

    The spans that begin on one day are read off one running union, so each takes one merge.
    """
    spark = sketches.sparkSession
    firsts = spark.createDataFrame([(day, zone) for day in window.days() for zone in DEFAULT_ZONES], "first_day date, timezone_type string")
    spans = firsts.withColumn("last_day", F.explode(F.sequence("first_day", F.lit(window.end - dt.timedelta(days=1)))))
    stored = sketches.where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end))).withColumnRenamed("bdate", "last_day")
    so_far = Window.partitionBy("timezone_type", "first_day").orderBy("last_day")
    reached = spans.join(stored, ["timezone_type", "last_day"], "left").withColumn("reached", F.hll_union_agg("members").over(so_far))
    return reached.select("timezone_type", "first_day", "last_day",
                          F.coalesce(F.hll_sketch_estimate("reached"), F.lit(0)).cast("double").alias("approx_members"))


def member_reach_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct members of every span of a month of business days, from the stored sketches alone."""
    table = publish_member_sketches(spark, run_lake(spark, "member_reach"), read_source(spark, sf_dir, "app_logs"), ACTIVITY_RANGE)
    return member_reach(read_table(spark, table, SKETCHES), ACTIVITY_RANGE)
