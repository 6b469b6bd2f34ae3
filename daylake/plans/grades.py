"""The grades that members have held, kept from nightly snapshots that only know today's."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import column_type, day_of
from daylake.model import DayWindow, LakeTable
from daylake.plans.raw import Lake
from daylake.publish import recorded
from daylake.sinks.writers import is_published, read_table
from daylake.versions import write_version

#: The end of grades that are still held: these share a partition, the only old one that a night rewrites.
STILL_HELD = dt.date(9999, 12, 31)
GRADE_SPANS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("grade", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("until", T.DateType()),
])


def grades_table(lake: Lake) -> LakeTable:
    """The history `crm.dw.member_grades`, partitioned by the night that ended a grade."""
    return lake.table("crm", "dw", "member_grades", partition_by=("until",))


def extended_spans(held: DataFrame, snapshots: DataFrame, nights: DayWindow) -> DataFrame:
    """The spans that end or go on in some nights, from those held before and the nights' snapshots.

    What `held` learnt in these nights is worked out anew. Spans that ended earlier are left out, as they stay as they are.
    """
    first, last = F.lit(nights.start), (nights.end - nights.start).days - 1
    before = held.where((F.col("valid_from") < first) & (F.col("until") >= first)) \
        .select("member_id", "grade", "valid_from", F.lit(-1).alias("night"))
    seen = snapshots.where("member_id IS NOT NULL").select(
        "member_id", "grade", F.col("snapshot_day").alias("valid_from"), F.date_diff("snapshot_day", first).alias("night")) \
        .where(F.col("night").between(0, last))
    # All steps below group by member, so the rows move once.
    states = before.unionByName(seen).repartition("member_id").groupBy("member_id", "night").agg(
        F.max("grade").alias("grade"), F.min("valid_from").alias("valid_from"))
    nightly = Window.partitionBy("member_id").orderBy("night")
    goes_on = (F.lag("night").over(nightly) == F.col("night") - 1) & F.lag("grade").over(nightly).eqNullSafe(F.col("grade"))
    spans = (states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("starts").over(nightly))
             .groupBy("member_id", "span").agg(F.max("grade").alias("grade"), F.min("valid_from").alias("valid_from"),
                                               F.max("night").alias("night")))
    until = F.when(F.col("night") == last, F.lit(STILL_HELD)).otherwise(F.date_add(first, F.col("night") + 1))
    return spans.select("member_id", "grade", "valid_from", until.alias("until"))


def add_snapshots(spark: SparkSession, lake: Lake, snapshots: DataFrame, nights: DayWindow, clock: dt.datetime | None = None) -> LakeTable:
    """Extend the history by the snapshots of one or more nights, with one ledger row for each night.

    `snapshots` has `snapshot_day`, `member_id` and `grade`. Nights may be added one by one, together or again,
    with the same result. A night without a snapshot is refused, as it would end every grade; so are nights before the latest
    one known, unless all since are added with them. Nights left out between two loads count like the night before them.
    A member listed twice in a night counts with the last grade in the alphabet; rows without a member are left out.
    """
    table = grades_table(lake)
    with recorded(spark, table, [DayWindow.day(night) for night in nights.days()], lake.ledger, clock) as undo:
        # The number of nights is bounded by the calendar.
        missing = set(nights.days()) - {row[0] for row in snapshots.select("snapshot_day").distinct().collect()}
        if missing:
            raise ValueError(f"no snapshot of {min(missing)}")
        if is_published(spark, table):
            loads = lake.ledger.read(spark).where((F.col("schema_name") == table.schema) & (F.col("table_name") == table.name))
            known = loads.where("status = 1").agg(F.max("end_date")).first()[0]
            if known and known > nights.end:
                raise ValueError(f"the history knows nights up to {known}; add all from {nights.start} on")
        spans = extended_spans(read_table(spark, table, GRADE_SPANS), snapshots, nights)
        undo.callback(write_version(spark, spans, table, schema=GRADE_SPANS, emptied=[*nights.days(), STILL_HELD]))
    return table


def grade_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every grade held, from its first day to the day after its last; `valid_to` is null while it is held."""
    return read_table(spark, grades_table(lake), GRADE_SPANS).select(
        "member_id", "grade", "valid_from", F.nullif("until", F.lit(STILL_HELD)).alias("valid_to"))


def activity_by_grade_held(history: DataFrame, logs: DataFrame) -> DataFrame:
    """The history with `events`, the member's log rows on UTC days on which the grade was held.

    Logs are counted per member and day first, so a busy member brings no more rows to the join than there are days.
    """
    days = logs.select(F.col("member_id").alias("active"), day_of(F.col("created_at"), column_type(logs, "created_at")).alias("day")) \
        .where("active IS NOT NULL AND day IS NOT NULL").groupBy("active", "day").agg(F.count(F.lit(1)).alias("n"))
    while_held = (F.col("member_id") == F.col("active")) & (F.col("day") >= F.col("valid_from")) \
        & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return history.join(days, while_held, "left").groupBy(*history.columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("events"))
