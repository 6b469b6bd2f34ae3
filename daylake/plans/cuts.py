"""Day cuts, stamps, unions and checks run directly over the source tables.

These are the everyday building blocks of the jobs, applied to whole source tables:
stamping event times, cutting by UTC or business day, stacking zones, listing the
partitions a write would touch, comparing table freshness and counting active members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.model import DEFAULT_ZONES, DayWindow
from daylake.operators.combine import union_by_name
from daylake.operators.days import (
    both_zone_days,
    filter_by_time,
    filter_by_time_end,
    filter_by_timezone,
    filter_by_timezone_end,
    local_business_days,
    stamp,
    stamp_from_epoch,
    stamp_from_timestamp,
)
from daylake.operators.freshness import freshness_frame
from daylake.operators.partitions import partition_values as distinct_partitions
from daylake.sources.files import extract_window, read_source
from daylake.sources.ranges import range_sizes

WINDOW = DayWindow.of("2024-03-01", "2024-03-04")
CUTOFF = dt.date(2024, 2, 20)
ACTIVITY_RANGE = DayWindow.of("2024-02-15", "2024-03-16")
# Fixed UTC offsets of the zones a caller can cut business days by, including one west of UTC.
ZONES_WITH_PST = {"utc": dt.timedelta(0), "kst": dt.timedelta(hours=9), "pst": dt.timedelta(hours=-8)}


def stamp_from_timestamp_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every payment stamped from its UTC `created_at` timestamp with UTC and KST times and days."""
    return stamp_from_timestamp(read_source(spark, sf_dir, "payments"), "created_at")


def stamp_from_epoch_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every log row stamped from its `created_at` epoch seconds with UTC and KST times and days."""
    return stamp_from_epoch(read_source(spark, sf_dir, "app_logs"), "created_at")


def date_window_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stamped logs whose UTC time falls in the window, with `ts_utc` cut to its day."""
    stamped = stamp(read_source(spark, sf_dir, "app_logs"), "created_at")
    return filter_by_time(stamped, WINDOW.start, WINDOW.end, "ts_utc", "created_at")


def date_cutoff_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stamped logs before the cutoff's UTC day, with no lower bound."""
    stamped = stamp(read_source(spark, sf_dir, "app_logs"), "created_at")
    return filter_by_time_end(stamped, CUTOFF, "dt_utc", "created_at")


def text_day_window_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ledger rows whose text run day is in the window (compared as text), turned into a date."""
    return filter_by_time(read_source(spark, sf_dir, "load_ledger"), "2024-03-01", "2024-03-04",
                          "batch_bdate")


def business_day_window_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stamped logs of the window's KST business days, tagged with `bdate` and zone."""
    stamped = stamp(read_source(spark, sf_dir, "app_logs"), "created_at")
    return filter_by_timezone(stamped, "kst", WINDOW.start, WINDOW.end, stamped_from="created_at")


def business_day_cutoff_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stamped logs of every UTC business day before the cutoff, each tagged with its own day."""
    stamped = stamp(read_source(spark, sf_dir, "app_logs"), "created_at")
    return filter_by_timezone_end(stamped, "utc", CUTOFF, stamped_from="created_at")


def business_day_any_offset_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payments of the window's business days in a zone west of UTC, named in a caller's offset map."""
    payments = read_source(spark, sf_dir, "payments")
    with_clock = payments.withColumn("ts_utc", F.col("created_at"))
    return local_business_days(with_clock, "pst", WINDOW, ZONES_WITH_PST)


def union_by_name_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """UTC and KST business-day cuts of the same stamped payments, stacked by name."""
    stamped = stamp(read_source(spark, sf_dir, "payments"), "created_at")
    utc = filter_by_timezone(stamped, "utc", WINDOW.start, WINDOW.end, stamped_from="created_at")
    kst = filter_by_timezone(stamped, "kst", WINDOW.start, WINDOW.end, stamped_from="created_at")
    return union_by_name(utc, None, kst)


def partition_values_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct (UTC day, action) partitions a write of the window's logs would touch."""
    rows = extract_window(read_source(spark, sf_dir, "app_logs"), "created_at", WINDOW)
    return distinct_partitions(rows, ["dt_utc", "action"])


FRESHNESS_CASES = T.StructType([
    T.StructField("case_name", T.StringType()),
    T.StructField("fresh", T.BooleanType()),
])


def freshness_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Freshness of table pairs: equal, stale, one side empty, both empty, text against date."""
    logs = stamp(read_source(spark, sf_dir, "app_logs"), "created_at")
    payments = stamp(read_source(spark, sf_dir, "payments"), "created_at")
    ledger = read_source(spark, sf_dir, "load_ledger").withColumn(
        "batch_day", F.to_timestamp_ntz("batch_ts", F.lit("yyyy-MM-dd HH:mm:ss")).cast(T.DateType()))
    nothing = logs.where(F.lit(False))
    stale = logs.where(F.col("dt_utc") < F.lit(dt.date(2024, 3, 4)))
    cases = [
        ("equal", logs, payments, "dt_utc", "dt_utc"),
        ("stale", stale, payments, "dt_utc", "dt_utc"),
        ("empty_left", nothing, payments, "dt_utc", "dt_utc"),
        ("both_empty", nothing, nothing, "dt_utc", "dt_utc"),
        ("text_vs_date", ledger, ledger, "batch_bdate", "batch_day"),
    ]
    frames = [
        freshness_frame(spark, left, right, lc, rc).select(F.lit(name).alias("case_name"), "fresh")
        for name, left, right, lc, rc in cases
    ]
    return union_by_name(*frames)


def approx_active_members(app_logs: DataFrame, window: DayWindow, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per business day and zone (HyperLogLog++).

    Each row is expanded once per zone and folded into a fixed-size sketch per group on
    every task, so the shuffle carries one sketch per (day, zone, task) whatever the
    number of members or the weight of a hot one. `rsd=0.01` keeps estimates within a few
    percent of the exact count.
    """
    utc = DayWindow(window.start - dt.timedelta(days=1), window.end + dt.timedelta(days=1))
    rows = extract_window(app_logs.select("member_id", "created_at"), "created_at", utc) \
        .where(F.col("member_id").isNotNull())
    zoned = both_zone_days(rows.select("ts_utc", "member_id"), zones=DEFAULT_ZONES)
    return (
        zoned.where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))
        .groupBy("bdate", "timezone_type")
        .agg(F.approx_count_distinct("member_id", rsd).cast(T.DoubleType()).alias("approx_members"))
    )


def approx_daily_active_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct active members per UTC and KST business day over a month of logs."""
    return approx_active_members(read_source(spark, sf_dir, "app_logs"), ACTIVITY_RANGE)


ORDERS_WINDOW = DayWindow.of("1996-01-01", "1996-02-01")


def orders_with_customers(orders: DataFrame, customers: DataFrame, window: DayWindow) -> DataFrame:
    """A month of orders joined to their customer, stamped in UTC and KST.

    The window is pushed to the orders scan before the join; the customer side is
    projected to four columns and left to adaptive execution to broadcast or shuffle.
    """
    o = extract_window(
        orders.select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"), "o_orderdate", window)
    c = customers.select("c_custkey", "c_name", "c_mktsegment", "c_nationkey")
    return o.join(c, o["o_custkey"] == c["c_custkey"], "inner").select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "c_name", "c_mktsegment",
        "c_nationkey", "ts_utc", "dt_utc", "ts_kst", "dt_kst",
    )


def orders_customer_joined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One month of orders joined to their customer, stamped in UTC and KST."""
    return orders_with_customers(read_source(spark, sf_dir, "orders"),
                                 read_source(spark, sf_dir, "customer"), ORDERS_WINDOW)


def balanced_time_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log source in at most 16 ranges of event time of similar size, as for a parallel read."""
    return range_sizes(read_source(spark, sf_dir, "app_logs"), "created_at", 16)
