"""Visits of members: their log rows grouped by the time between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import epoch_seconds_of, epoch_seconds_to_utc
from daylake.model import DEFAULT_ZONES, DayWindow, LakeTable
from daylake.operators.quality import normalized_action
from daylake.plans.marts import ACTIVITY_SPAN
from daylake.plans.raw import Lake, run_lake
from daylake.publish import publish
from daylake.sinks.writers import read_table
from daylake.sources.files import read_source

#: Seconds between two rows of a member after which a new visit begins.
LONGEST_PAUSE = 1800
VISITS = T.StructType([T.StructField("bdate", T.DateType())] + [
    T.StructField(name, T.LongType()) for name in ("visits", "members", "events", "cart_visits", "purchase_visits", "seconds")])


def member_visits(app_logs: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Each visit's member, first and last time, rows, and whether it reached the cart and a purchase.

    Rows with one `log_id` are copies and count once; rows without a member or time are left out.
    Rows in one time slot as long as the pause are always of one visit, so they are aggregated first,
    and the busiest member brings at most one row per slot to the ordering by time.
    """
    action = normalized_action(F.col("action"))
    slots = (app_logs.where("member_id IS NOT NULL AND created_at IS NOT NULL")
             .groupBy("member_id", F.floor(F.col("created_at") / pause).alias("slot"))
             .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count_distinct("log_id").alias("events"),
                  F.bool_or(action == "add_to_cart").alias("cart"), F.bool_or(action == "purchase").alias("purchase")))
    in_order = Window.partitionBy("member_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(False)).cast("int")
    numbered = slots.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy("member_id", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        F.bool_or("cart").alias("cart"), F.bool_or("purchase").alias("purchase"))


def visit_day_rows(app_logs: DataFrame, window: DayWindow, changed_since: dt.date | None = None) -> DataFrame:
    """Visits per KST business day of their first row, for the days of the window.

    A visit may last for weeks, so `app_logs` has to reach back before the window. With
    `changed_since`, only days are returned that have a visit with rows on or after that KST day.
    """
    kst = DEFAULT_ZONES["kst"]
    day = (epoch_seconds_to_utc(F.col("first")) + F.lit(kst)).cast("date")
    days = (member_visits(app_logs).withColumn("bdate", day)
            .where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))
            .groupBy("bdate").agg(
                F.count("*").alias("visits"), F.count_distinct("member_id").alias("members"), F.sum("events").alias("events"),
                F.count_if("cart").alias("cart_visits"), F.count_if("purchase").alias("purchase_visits"),
                F.sum(F.col("last") - F.col("first")).alias("seconds"), F.max("last").alias("latest")))
    if changed_since is not None:
        days = days.where(F.col("latest") >= epoch_seconds_of(changed_since) - int(kst.total_seconds()))
    return days.select(*VISITS.fieldNames())


def publish_visits(spark: SparkSession, lake: Lake, app_logs: DataFrame, window: DayWindow,
                   changed_since: dt.date | None = None, clock: dt.datetime | None = None) -> LakeTable:
    """Publish the visits of the window's days.

    A nightly run passes its own day as `changed_since`: it also replaces the earlier days whose visits went on into it.
    """
    table = lake.table("shop", "mart", "visits_d")
    publish(spark, visit_day_rows(app_logs, window, changed_since), table, window, lake.ledger, clock=clock, schema=VISITS)
    return table


def mart_visits_d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visits of half a month by business day, published and read back."""
    table = publish_visits(spark, run_lake(spark, "mart_visits_d"), read_source(spark, sf_dir, "app_logs"), ACTIVITY_SPAN)
    return read_table(spark, table, VISITS)
