"""Keeping loaded tables right and small: late rows, later changes, erasure, compaction and restarts.

Each job rewrites only the days that it has to. The days are found by one aggregation, so what
comes to Spark's driver grows with the calendar and not with the rows.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.catalog import partition_folders
from daylake.functions.time import column_type, epoch_seconds_of, ntz_literal, window_condition
from daylake.model import DayWindow, LakeTable, as_date
from daylake.operators.arrivals import late_arrival_days
from daylake.operators.days import stamp
from daylake.plans.marts import (
    ACTIVITY,
    activity_rows,
    activity_table,
    payments_mart_table,
    publish_activity,
    publish_payments_mart,
)
from daylake.plans.raw import (
    APP_LOGS_STAMPED,
    PAYMENTS_STAMPED,
    SNAPSHOT_END,
    Lake,
    app_logs_table,
    load_app_logs,
    load_payments,
    payments_table,
    run_lake,
)
from daylake.publish import publish, recorded
from daylake.sinks.fs import LakeFS
from daylake.sinks.writers import read_table
from daylake.sources.files import extract_window, read_source
from daylake.versions import clear_unused, write_version

#: The first day that Unix seconds can name; devices with a reset clock send it.
FIRST_DAY = dt.date(1970, 1, 1)
ONE_DAY = dt.timedelta(days=1)
FILE_BYTES = 128 * 1024 * 1024


def on_days(df: DataFrame, time_field: str, days) -> Column:
    """Whether a time is on one of the days: one pair of bounds on the stored column for each unbroken run."""
    runs = []
    for day in sorted(days):
        if runs and runs[-1][1] == day:
            runs[-1][1] = day + ONE_DAY
        else:
            runs.append([day, day + ONE_DAY])
    dtype = column_type(df, time_field)
    return reduce(or_, [window_condition(F.col(time_field), dtype, *run) for run in runs], F.lit(False))


def repair_late_rows(spark: SparkSession, app_logs: DataFrame, lake: Lake, arrived_from: dt.datetime,
                     arrived_to: dt.datetime, clock: dt.datetime | None = None) -> LakeTable:
    """Reload the raw log days that got rows late in `[arrived_from, arrived_to)`, then the activity mart days they feed.

    Afterwards all days before `arrived_from` are as if loaded from every row that arrived before
    `arrived_to`. A UTC day feeds its own business day and the next one in KST.
    """
    raw, mart = app_logs_table(lake), activity_table(lake)
    window = DayWindow(FIRST_DAY, arrived_from.date())
    arrived = app_logs.where(F.col("inserted_at") < F.lit(int(arrived_to.replace(tzinfo=dt.timezone.utc).timestamp())))
    with recorded(spark, raw, window, lake.ledger, clock) as undo:
        late = {row["dt_utc"] for row in late_arrival_days(app_logs, arrived_from, arrived_to).collect()}
        rows = extract_window(arrived, "created_at", window, predicate=on_days(arrived, "created_at", late))
        undo.callback(write_version(spark, rows, raw, schema=APP_LOGS_STAMPED))
    with recorded(spark, mart, window, lake.ledger, clock) as undo:
        fed = {day for day in late | {day + ONE_DAY for day in late} if day < window.end}
        logs = read_table(spark, raw, APP_LOGS_STAMPED)
        logs = logs.where(on_days(logs, "dt_utc", fed | {day - ONE_DAY for day in fed}))
        rows = activity_rows(logs, window)
        undo.callback(write_version(spark, rows.where(on_days(rows, "bdate", fed)), mart, schema=ACTIVITY))
    return mart


def load_payment_changes(spark: SparkSession, payments: DataFrame, lake: Lake, since,
                         clock: dt.datetime | None = None) -> LakeTable:
    """Replace the raw payment days before `since` that hold a payment changed on or after it."""
    table, window = payments_table(lake), DayWindow(FIRST_DAY, as_date(since))
    with recorded(spark, table, window, lake.ledger, clock) as undo:
        bound = ntz_literal(window.end)
        changed = payments.where((F.col("created_at") < bound) & (F.col("updated_at") >= bound))
        days = {row["day"] for row in changed.select(F.col("created_at").cast("date").alias("day")).distinct().collect()}
        rows = extract_window(payments, "created_at", window, predicate=on_days(payments, "created_at", days))
        undo.callback(write_version(spark, rows, table, schema=PAYMENTS_STAMPED))
    return table


def erase_withdrawn(spark: SparkSession, members: DataFrame, lake: Lake, end,
                    clock: dt.datetime | None = None) -> int:
    """Erase the raw log rows of members who withdrew before `end`; returns how many rows went.

    They also go from earlier versions of the table, which can't be brought back after that.
    """
    table = app_logs_table(lake)
    with recorded(spark, table, DayWindow.cutoff(end), lake.ledger, clock) as undo:
        withdrawn = members.where(F.col("deleted_at") < F.lit(epoch_seconds_of(end))).select("member_id")
        logs = read_table(spark, table, APP_LOGS_STAMPED)
        erased = {row["dt_utc"]: row["count"] for row in
                  logs.join(withdrawn, "member_id", "left_semi").groupBy("dt_utc").count().collect()}
        kept = logs.where(on_days(logs, "dt_utc", erased)).join(withdrawn, "member_id", "left_anti").select(*logs.columns)
        if erased:
            undo.callback(write_version(spark, kept, table, schema=APP_LOGS_STAMPED, emptied=erased))
    clear_unused(spark, table, APP_LOGS_STAMPED)
    return sum(erased.values())


def day_files(spark: SparkSession, table: LakeTable, window: DayWindow) -> dict[dt.date, list[int]]:
    """Sizes of the data files in each day of a table partitioned by day."""
    fs, (column,) = LakeFS(spark, table.path), table.partitions
    folders = partition_folders(spark, table, [f"{column}={day}" for day in window.days()])
    return {day: list(fs.data_files(folders[str(day),][1]).values()) for day in window.days()}


def compact_days(spark: SparkSession, table: LakeTable, schema: T.StructType, window: DayWindow,
                 file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of each day of the window into as few as files of about `file_bytes` allow.

    Days that fit in one file are rewritten together, one task each; a larger day is spread over as
    many tasks as it needs files. A rewritten day is looked at again, as merged rows may take less
    room, until rewriting saves no file. Nothing else may write to these days meanwhile; a day whose
    rewrite fails stays as it was.
    """
    (column,), before = table.partitions, {}
    while True:
        files = {day: (len(sizes), max(1, math.ceil(sum(sizes) / file_bytes)))
                 for day, sizes in day_files(spark, table, window).items()}
        crowded = {day: needed for day, (found, needed) in files.items() if needed < found < before.get(day, math.inf)}
        if not crowded:
            return
        before |= {day: files[day][0] for day in crowded}
        rows = read_table(spark, table, schema)
        small = [day for day, needed in crowded.items() if needed == 1]
        merged = [rows.where(on_days(rows, column, small)).repartition(column)] if small else []
        merged += [rows.where(F.col(column) == F.lit(day)).repartition(needed) for day, needed in crowded.items() if needed > 1]
        for part in merged:
            write_version(spark, part, table, schema=schema, options={"maxRecordsPerFile": 0}, rebalance=False)


def run_night(spark: SparkSession, app_logs: DataFrame, payments: DataFrame, lake: Lake, day,
              restart: bool = False) -> None:
    """Load one UTC day of logs and payments, then publish both daily marts for that business day.

    A restart leaves out the steps that the ledger holds as done for this day.
    """
    window, logs, paid = DayWindow.day(day), app_logs_table(lake), payments_table(lake)
    steps = {
        logs: lambda: load_app_logs(spark, app_logs, lake, window),
        paid: lambda: load_payments(spark, payments, lake, window),
        activity_table(lake): lambda: publish_activity(spark, lake, read_table(spark, logs, APP_LOGS_STAMPED), window),
        payments_mart_table(lake): lambda: publish_payments_mart(spark, lake, read_table(spark, paid, PAYMENTS_STAMPED), window),
    }
    done = lake.ledger.loaded(spark, window) if restart else set()
    for table, step in steps.items():
        if (table.schema, table.layer, table.name) not in done:
            step()


# -- jobs over a folder of source tables ----------------------------------------------


def erase_withdrawn_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All log rows landed by UTC day, then those of withdrawn members erased; the table read back."""
    lake = run_lake(spark, "erase_withdrawn_members")
    logs = stamp(read_source(spark, sf_dir, "app_logs").where("created_at IS NOT NULL"), "created_at")
    table = app_logs_table(lake)
    publish(spark, logs, table, DayWindow.cutoff(SNAPSHOT_END), lake.ledger, schema=APP_LOGS_STAMPED)
    erase_withdrawn(spark, read_source(spark, sf_dir, "members"), lake, SNAPSHOT_END)
    return read_table(spark, table, APP_LOGS_STAMPED)
