"""Marts and exports built on the raw layer.

A mart job checks that its upstream raw tables are loaded through the last day it
needs, computes its rows for both business zones in one pass, and publishes both zones
in one write (they share `bdate` partitions, so two writes would replace each other).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import epoch_seconds_to_utc
from daylake.model import DEFAULT_ZONES, DayWindow, LakeTable, utc_days_for_local_window
from daylake.operators.days import both_zone_days, stamp
from daylake.operators.freshness import freshness_frame, require_loaded_through
from daylake.plans.raw import (
    DAILY_WINDOW,
    SNAPSHOT_END,
    Lake,
    load_app_logs,
    load_members_full,
    load_payments,
    run_lake,
)
from daylake.publish import publish
from daylake.sinks.writers import read_table
from daylake.sources.files import extract_window, read_source

ACTIVITY = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("timezone_type", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("members", T.LongType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("purchase_amount", T.DecimalType(22, 2)),
])
PAYMENTS_MART = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("timezone_type", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payments", T.LongType()),
    T.StructField("amount", T.DecimalType(22, 2)),
])
MEMBER_ACTIVITY = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("grade", T.StringType()),
    T.StructField("active_members", T.LongType()),
    T.StructField("events", T.LongType()),
])
SIGNUPS = T.StructType([
    T.StructField("signup_month", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signups", T.LongType()),
    T.StructField("withdrawn", T.LongType()),
])
ACTION_TOTALS = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("members", T.LongType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])

ACTIVE_MEMBERS = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("timezone_type", T.StringType()),
    T.StructField("dau", T.LongType()),
    T.StructField("wau", T.LongType()),
    T.StructField("mau", T.LongType()),
])
#: Trailing days that each count of active members looks back over, its own day included.
ACTIVE_SPANS = {"dau": 1, "wau": 7, "mau": 30}
MEMBER_SUMMARY = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("grade", T.StringType()),
    T.StructField("signup_day", T.DateType()),
    T.StructField("events", T.LongType()),
    T.StructField("active_days", T.LongType()),
    T.StructField("last_active_day", T.DateType()),
    T.StructField("paid_payments", T.LongType()),
    T.StructField("last_paid_day", T.DateType()),
    T.StructField("paid_krw", T.DecimalType(22, 2)),
])
BUSINESS_REPORT = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("timezone_type", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("members", T.LongType()),
    T.StructField("payments", T.LongType()),
    T.StructField("paid_krw", T.DecimalType(22, 2)),
])
ACTIVITY_SPAN = DayWindow.of("2024-03-01", "2024-03-16")


def raw_days_needed(window: DayWindow) -> DayWindow:
    """UTC days of raw data that hold the window's business days in every zone."""
    east = utc_days_for_local_window(window, max(DEFAULT_ZONES.values()))
    west = utc_days_for_local_window(window, min(DEFAULT_ZONES.values()))
    return DayWindow(min(east.start, west.start), max(east.end, west.end))


def _zone_days_in_window(raw: DataFrame, window: DayWindow, columns: list[str]) -> DataFrame:
    """Raw rows (pruned to the UTC days needed) expanded to (bdate, timezone_type) in the window."""
    utc = raw_days_needed(window)
    pruned = raw.where((F.col("dt_utc") >= F.lit(utc.start)) & (F.col("dt_utc") < F.lit(utc.end)))
    zoned = both_zone_days(pruned.select("ts_utc", *columns))
    return zoned.where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))


def activity_rows(raw_logs: DataFrame, window: DayWindow) -> DataFrame:
    """Per business day and zone: events, distinct members, purchases and their amount."""
    zoned = _zone_days_in_window(raw_logs, window, ["member_id", "amount"])
    return zoned.groupBy("bdate", "timezone_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("member_id").alias("members"),
        F.count("amount").alias("purchases"),
        F.sum("amount").cast(T.DecimalType(22, 2)).alias("purchase_amount"),
    )


def payment_rows(raw_payments: DataFrame, window: DayWindow) -> DataFrame:
    """Per business day, zone, currency and status as stored: count and amount."""
    zoned = _zone_days_in_window(raw_payments, window, ["currency", "status", "amount"])
    return zoned.groupBy("bdate", "timezone_type", "currency", "status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(T.DecimalType(22, 2)).alias("amount"),
    )


def member_activity_rows(raw_logs: DataFrame, members: DataFrame, window: DayWindow) -> DataFrame:
    """Per KST business day and member grade: distinct active members and their events.

    Logs are aggregated to one row per (day, member) before the lookup, so the join
    carries at most members x days rows however many events a hot member made; the
    grade of a member missing from the snapshot is NULL. Guests are excluded.
    """
    kst = DEFAULT_ZONES["kst"]
    utc = utc_days_for_local_window(window, kst)
    logs = raw_logs.where(
        (F.col("dt_utc") >= F.lit(utc.start)) & (F.col("dt_utc") < F.lit(utc.end))
        & F.col("member_id").isNotNull()
    )
    per_member = (
        logs.select("member_id", (F.col("ts_utc") + F.lit(kst)).cast(T.DateType()).alias("bdate"))
        .where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))
        .groupBy("bdate", "member_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    grades = members.select("member_id", "grade")
    joined = per_member.join(grades, "member_id", "left")
    return joined.groupBy("bdate", "grade").agg(
        F.count(F.lit(1)).alias("active_members"),
        F.sum("events").cast(T.LongType()).alias("events"),
    )


def active_member_rows(logs: DataFrame, window: DayWindow) -> DataFrame:
    """Exact daily, weekly and monthly active members per business day and zone of the window.

    A member active on day a, and next on day b, counts in a trailing span of n days from a until
    the earlier of b and a + n. So each active day adds one at a and takes one away at that end, and
    running sums over the calendar give the distinct counts, with no day repeated for its span.
    """
    longest = max(ACTIVE_SPANS.values())
    seen = DayWindow(window.start - dt.timedelta(days=longest - 1), window.end)
    active = _zone_days_in_window(logs.where("member_id IS NOT NULL"), seen, ["member_id"]).distinct()
    following = F.lead("bdate").over(Window.partitionBy("timezone_type", "member_id").orderBy("bdate"))
    changes = [F.struct(F.col("bdate").alias("day"), *[F.lit(1).alias(name) for name in ACTIVE_SPANS])]
    for span, days in ACTIVE_SPANS.items():
        end = F.least(F.col("following"), F.date_add("bdate", days))
        changes.append(F.struct(end.alias("day"), *[F.lit(-1 if name == span else 0).alias(name) for name in ACTIVE_SPANS]))
    moves = active.withColumn("following", following).select("timezone_type", F.inline(F.array(*changes)))
    calendar = logs.sparkSession.createDataFrame(
        [(zone, day, *[0 for _ in ACTIVE_SPANS]) for zone in DEFAULT_ZONES for day in window.days()],
        "timezone_type string, day date, " + ", ".join(f"{name} int" for name in ACTIVE_SPANS))
    daily = moves.unionByName(calendar).groupBy("timezone_type", "day").agg(*[F.sum(name).alias(name) for name in ACTIVE_SPANS])
    so_far = Window.partitionBy("timezone_type").orderBy("day")
    counts = daily.select(F.col("day").alias("bdate"), "timezone_type",
                          *[F.sum(name).over(so_far).alias(name) for name in ACTIVE_SPANS])
    return counts.where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))


def member_summary_rows(members: DataFrame, logs: DataFrame, payments: DataFrame, end) -> DataFrame:
    """Each member signed up before `end` with their activity and payments so far, by KST day.

    `logs` and `payments` are stamped. Both are brought down to one row per member before the join.
    """
    def before_end(df: DataFrame) -> DataFrame:
        return df.where((F.col("dt_kst") < F.lit(end)) & F.col("member_id").isNotNull())

    days = before_end(logs).groupBy("member_id", "dt_kst").agg(F.count(F.lit(1)).alias("events"))
    activity = days.groupBy("member_id").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("active_days"), F.max("dt_kst").alias("last_active_day"))
    in_krw = F.when(F.upper("currency") == "KRW", F.col("amount"))
    paid = before_end(payments).where("status = 'paid'").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("paid_payments"), F.max("dt_kst").alias("last_paid_day"), F.sum(in_krw).alias("paid_krw"))
    signed_up = stamp(members.select("member_id", "grade", "signup_at"), "signup_at").where(F.col("dt_kst") < F.lit(end)) \
        .select("member_id", "grade", F.col("dt_kst").alias("signup_day"))
    joined = signed_up.join(activity, "member_id", "left").join(paid, "member_id", "left") \
        .fillna(0, ["events", "active_days", "paid_payments", "paid_krw"])
    return joined.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MEMBER_SUMMARY])


def business_report_rows(activity: DataFrame, payments: DataFrame, window: DayWindow) -> DataFrame:
    """Both daily marts side by side: events, members, payments and paid KRW per business day and zone."""
    key = ["bdate", "timezone_type"]
    in_krw = F.when((F.col("status") == "paid") & (F.upper("currency") == "KRW"), F.col("amount"))
    money = payments.groupBy(*key).agg(F.sum("payments").alias("payments"), F.sum(in_krw).alias("paid_krw"))
    rows = activity.select(*key, "events", "members").join(money, key, "full") \
        .where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end))) \
        .fillna(0, ["events", "members", "payments", "paid_krw"])
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BUSINESS_REPORT])


def signup_rows(members: DataFrame, end) -> DataFrame:
    """Per KST signup month and country: signups and withdrawals, for signup days before `end`."""
    kst_day = (epoch_seconds_to_utc(F.col("signup_at")) + F.lit(DEFAULT_ZONES["kst"])).cast(T.DateType())
    return (
        members.select("country", "deleted_at", kst_day.alias("kst_day"))
        .where(F.col("kst_day") < F.lit(end))
        .groupBy(F.date_format("kst_day", "yyyy-MM").alias("signup_month"), "country")
        .agg(F.count(F.lit(1)).alias("signups"), F.count("deleted_at").alias("withdrawn"))
    )


def action_total_rows(app_logs: DataFrame) -> DataFrame:
    """All-time totals per action as stored, over the whole log table."""
    day = epoch_seconds_to_utc(F.col("created_at")).cast(T.DateType())
    return app_logs.groupBy("action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("member_id").alias("members"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


# -- publishing ------------------------------------------------------------------------


def activity_table(lake: Lake) -> LakeTable:
    """The daily activity mart `shop.mart.activity_d`, partitioned by `bdate`."""
    return lake.table("shop", "mart", "activity_d")


def payments_mart_table(lake: Lake) -> LakeTable:
    """The daily payment mart `pay.mart.payments_d`, partitioned by `bdate`."""
    return lake.table("pay", "mart", "payments_d")


def publish_activity(spark: SparkSession, lake: Lake, raw_logs: DataFrame, window: DayWindow,
                     clock: dt.datetime | None = None, check: bool = True) -> LakeTable:
    """Publish the activity mart for a window, after checking the raw logs reach its last day."""
    table, last = activity_table(lake), window.end - dt.timedelta(days=1)
    publish(spark, activity_rows(raw_logs, window), table, window, lake.ledger, clock=clock, schema=ACTIVITY,
            before=(lambda: require_loaded_through(spark, raw_logs, "dt_utc", last)) if check else None)
    return table


def publish_payments_mart(spark: SparkSession, lake: Lake, raw_payments: DataFrame, window: DayWindow,
                          clock: dt.datetime | None = None, by_zone: bool = False) -> LakeTable:
    """Publish the payment mart for a window; `by_zone` partitions it by day and zone as well."""
    last = window.end - dt.timedelta(days=1)
    if by_zone:
        table = lake.table("pay", "mart", "payments_by_zone_d", partition_by=("bdate", "timezone_type"))
    else:
        table = payments_mart_table(lake)
    publish(spark, payment_rows(raw_payments, window), table, window, lake.ledger, clock=clock,
            before=None if by_zone else lambda: require_loaded_through(spark, raw_payments, "dt_utc", last))
    return table


def publish_member_activity(spark: SparkSession, lake: Lake, raw_logs: DataFrame, members: DataFrame,
                            window: DayWindow, clock: dt.datetime | None = None) -> LakeTable:
    """Publish active members per KST day and grade, once the logs and the member copy are loaded."""
    last = window.end - dt.timedelta(days=1)

    def loaded() -> None:
        require_loaded_through(spark, raw_logs, "dt_utc", last)
        lake.ledger.require_loaded_through(spark, "shop", "members", last)

    table = lake.table("crm", "mart", "member_activity_d")
    publish(spark, member_activity_rows(raw_logs, members, window), table, window, lake.ledger,
            clock=clock, schema=MEMBER_ACTIVITY, before=loaded)
    return table


def publish_active_members(spark: SparkSession, lake: Lake, logs: DataFrame, window: DayWindow,
                           clock: dt.datetime | None = None) -> LakeTable:
    """Publish daily, weekly and monthly active members, both zones in one write."""
    table = lake.table("shop", "mart", "active_members_d")
    publish(spark, active_member_rows(logs, window), table, window, lake.ledger, clock=clock, schema=ACTIVE_MEMBERS)
    return table


def publish_member_summary(spark: SparkSession, lake: Lake, members: DataFrame, logs: DataFrame, payments: DataFrame,
                           end, clock: dt.datetime | None = None) -> LakeTable:
    """Publish the cumulative member table as of `end`, replaced whole."""
    table = lake.table("crm", "dw", "member_summary", partition_by=())
    publish(spark, member_summary_rows(members, logs, payments, end), table, DayWindow.cutoff(end), lake.ledger,
            mode="replace_table", clock=clock, schema=MEMBER_SUMMARY)
    return table


def publish_business_report(spark: SparkSession, lake: Lake, window: DayWindow,
                            clock: dt.datetime | None = None) -> LakeTable:
    """Publish the business report of a window from both daily marts, replacing the previous report."""
    table = lake.table("shop", "report", "business", partition_by=())
    activity = read_table(spark, activity_table(lake), ACTIVITY)
    payments = read_table(spark, payments_mart_table(lake), PAYMENTS_MART)
    publish(spark, business_report_rows(activity, payments, window), table, window, lake.ledger,
            mode="replace_table", clock=clock, schema=BUSINESS_REPORT)
    return table


def publish_signups(spark: SparkSession, lake: Lake, members: DataFrame, end,
                    clock: dt.datetime | None = None) -> LakeTable:
    """Publish signups and withdrawals per KST month and country as CSV, partitioned by month."""
    table = lake.table("growth", "mart", "signups", partition_by=("signup_month",), format="csv")
    publish(spark, signup_rows(members, end), table, DayWindow.cutoff(end), lake.ledger, clock=clock,
            schema=SIGNUPS)
    return table


def publish_action_totals(spark: SparkSession, lake: Lake, app_logs: DataFrame, end,
                          clock: dt.datetime | None = None) -> LakeTable:
    """Publish all-time totals per action as one unpartitioned ORC table, replaced whole."""
    table = lake.table("shop", "dw", "action_totals", partition_by=(), format="orc")
    publish(spark, action_total_rows(app_logs), table, DayWindow.cutoff(end), lake.ledger,
            mode="replace_table", clock=clock, schema=ACTION_TOTALS)
    return table


def publish_payment_export(spark: SparkSession, lake: Lake, mart: DataFrame, window: DayWindow,
                           clock: dt.datetime | None = None) -> LakeTable:
    """The payment mart rows of a window as an unpartitioned JSON export, replaced whole."""
    table = lake.table("pay", "report", "payment_export", partition_by=(), format="json")
    rows = mart.where((F.col("bdate") >= F.lit(window.start)) & (F.col("bdate") < F.lit(window.end)))
    publish(spark, rows.select(*PAYMENTS_MART.fieldNames()), table, window, lake.ledger,
            mode="replace_table", clock=clock, schema=PAYMENTS_MART)
    return table


# -- jobs over a folder of source tables ----------------------------------------------


def _raw_logs(spark: SparkSession, sf_dir: str, lake: Lake, window: DayWindow) -> DataFrame:
    table = load_app_logs(spark, read_source(spark, sf_dir, "app_logs"), lake, raw_days_needed(window))
    return read_table(spark, table)


def _raw_payments(spark: SparkSession, sf_dir: str, lake: Lake, window: DayWindow) -> DataFrame:
    table = load_payments(spark, read_source(spark, sf_dir, "payments"), lake, raw_days_needed(window))
    return read_table(spark, table)


def mart_activity_d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land three days of raw logs, then publish and read back the daily activity mart."""
    lake = run_lake(spark, "mart_activity_d")
    raw = _raw_logs(spark, sf_dir, lake, DAILY_WINDOW)
    return read_table(spark, publish_activity(spark, lake, raw, DAILY_WINDOW), ACTIVITY)


def mart_payments_d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the raw payments for three business days, then publish and read back the payment mart."""
    lake = run_lake(spark, "mart_payments_d")
    raw = _raw_payments(spark, sf_dir, lake, DAILY_WINDOW)
    return read_table(spark, publish_payments_mart(spark, lake, raw, DAILY_WINDOW), PAYMENTS_MART)


def mart_payments_by_zone_d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The payment mart written partitioned by business day and zone, read back."""
    lake = run_lake(spark, "mart_payments_by_zone_d")
    raw = _raw_payments(spark, sf_dir, lake, DAILY_WINDOW)
    table = publish_payments_mart(spark, lake, raw, DAILY_WINDOW, by_zone=True)
    return read_table(spark, table, PAYMENTS_MART)


def mart_member_activity_d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grades come from the member copy as of the run day (members signed up before today).

    The unpartitioned copy is the natural lookup side: one scan keyed by member_id, where
    the day-partitioned snapshot would open one folder per signup day.
    """
    lake = run_lake(spark, "mart_member_activity_d")
    raw = _raw_logs(spark, sf_dir, lake, DAILY_WINDOW)
    members = read_table(spark, load_members_full(spark, read_source(spark, sf_dir, "members"), lake,
                                                  DayWindow.yesterday().end))
    return read_table(spark, publish_member_activity(spark, lake, raw, members, DAILY_WINDOW),
                      MEMBER_ACTIVITY)


def mart_active_members_d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily, weekly and monthly active members of half a month, published and read back."""
    first = ACTIVITY_SPAN.start - dt.timedelta(days=max(ACTIVE_SPANS.values()))
    logs = extract_window(read_source(spark, sf_dir, "app_logs"), "created_at", DayWindow(first, ACTIVITY_SPAN.end))
    table = publish_active_members(spark, run_lake(spark, "mart_active_members_d"), logs, ACTIVITY_SPAN)
    return read_table(spark, table, ACTIVE_MEMBERS)


def dw_member_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every member's activity and payments up to the snapshot end, published and read back."""
    logs, payments = (stamp(read_source(spark, sf_dir, name), "created_at") for name in ("app_logs", "payments"))
    table = publish_member_summary(spark, run_lake(spark, "dw_member_summary"), read_source(spark, sf_dir, "members"),
                                   logs, payments, SNAPSHOT_END)
    return read_table(spark, table, MEMBER_SUMMARY)


def mart_signups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly signup counts by country from the member copy, published as CSV and read back."""
    lake = run_lake(spark, "mart_signups")
    members = read_table(spark, load_members_full(spark, read_source(spark, sf_dir, "members"), lake,
                                                  SNAPSHOT_END))
    return read_table(spark, publish_signups(spark, lake, members, SNAPSHOT_END), SIGNUPS)


def dw_action_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All-time event, member and first/last-day totals per action over the whole log table."""
    lake = run_lake(spark, "dw_action_totals")
    table = publish_action_totals(spark, lake, read_source(spark, sf_dir, "app_logs"), SNAPSHOT_END)
    return read_table(spark, table, ACTION_TOTALS)


def payment_report_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three days of the payment mart exported as one JSON table and read back."""
    lake = run_lake(spark, "payment_report_export")
    raw = _raw_payments(spark, sf_dir, lake, DAILY_WINDOW)
    mart = read_table(spark, publish_payments_mart(spark, lake, raw, DAILY_WINDOW))
    return read_table(spark, publish_payment_export(spark, lake, mart, DAILY_WINDOW), PAYMENTS_MART)


FRESHNESS = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("left_max", T.DateType()),
    T.StructField("right_max", T.DateType()),
    T.StructField("fresh", T.BooleanType()),
])


def freshness_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw logs loaded through 03-03, the mart first through 03-02 and then through 03-03.

    Each check is evaluated when it is made (one Spark action each), since the tables
    change between the two scenarios.
    """
    lake = run_lake(spark, "freshness_gate")
    raw_table = load_app_logs(spark, read_source(spark, sf_dir, "app_logs"), lake,
                              raw_days_needed(DAILY_WINDOW))
    raw = read_table(spark, raw_table)
    rows = []
    for scenario, window in (("before", DayWindow.of("2024-03-01", "2024-03-03")),
                             ("after", DayWindow.of("2024-03-03", "2024-03-04"))):
        mart = publish_activity(spark, lake, raw, window, check=False)
        check = freshness_frame(spark, raw_table.catalog_name.replace("`", ""),
                                mart.catalog_name.replace("`", ""), "dt_utc", "bdate").first()
        rows.append((scenario, check["left_max"], check["right_max"], check["fresh"]))
    return spark.createDataFrame(rows, FRESHNESS)
