"""Raw-layer (`dl`) loads: extract a window or snapshot from a source, stamp it, publish it.

Each load function takes the source as a DataFrame (a JDBC relation, files or a catalog
table), writes through `publish` (write, register, one ledger row; on failure one
failure row and the original error) and returns the target `LakeTable`. The functions
named like the jobs (`dl_app_logs_daily`, ...) read the sources from a folder of Parquet
tables and load into a fresh run folder.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.time import epoch_seconds_of, epoch_seconds_to_utc
from daylake.model import DayWindow, LakeTable
from daylake.operators.days import filter_by_timezone_end
from daylake.publish import Ledger, publish
from daylake.sinks.writers import empty_days, read_table, replace_days
from daylake.sources.files import extract_window, read_source
from daylake.sources.schemas import APP_LOGS, MEMBERS, PAYMENTS, stamped
from daylake.workspace import run_root

log = logging.getLogger(__name__)

DAILY_WINDOW = DayWindow.of("2024-03-01", "2024-03-04")
SNAPSHOT_END = dt.date(2024, 3, 16)
PAID_STATUSES = "status = 'paid' OR status = 'refunded'"

APP_LOGS_STAMPED = stamped(APP_LOGS)
PAYMENTS_STAMPED = stamped(PAYMENTS)
MEMBERS_D = T.StructType(list(MEMBERS.fields) + [
    T.StructField("ts_utc", T.TimestampNTZType()),
    T.StructField("ts_kst", T.TimestampNTZType()),
    T.StructField("bdate", T.DateType()),
    T.StructField("timezone_type", T.StringType()),
])
QUARANTINE = T.StructType(list(APP_LOGS.fields) + [T.StructField("reason", T.StringType())])
QUARANTINE_TABLE = T.StructType(list(QUARANTINE.fields) + [T.StructField("dt_arrival", T.DateType())])


@dataclass(frozen=True)
class Lake:
    """A lake root with its status ledger; `run` sets its catalog databases apart from those of other runs."""

    root: str
    run: str = ""

    @property
    def ledger(self) -> Ledger:
        return Ledger.under(self.root)

    def table(self, schema: str, layer: str, name: str, **kw) -> LakeTable:
        return LakeTable(self.root, schema, layer, name, database=f"{schema}_{self.run}" if self.run else None, **kw)


def run_lake(spark: SparkSession, name: str) -> Lake:
    """A lake of its own for one run of a job, with its own folder and catalog databases."""
    root = run_root(spark, name)
    return Lake(root, root.rstrip("/").rpartition("-")[2])


def app_logs_table(lake: Lake) -> LakeTable:
    """The raw log table `shop.dl.app_logs`, partitioned by `dt_utc`."""
    return lake.table("shop", "dl", "app_logs")


def payments_table(lake: Lake) -> LakeTable:
    """The raw payment table `pay.dl.payments`, partitioned by `dt_utc`."""
    return lake.table("pay", "dl", "payments")


def members_d_table(lake: Lake) -> LakeTable:
    """The member table by KST signup day, `shop.dl.members_d`, partitioned by `bdate`."""
    return lake.table("shop", "dl", "members_d")


def members_table(lake: Lake) -> LakeTable:
    """The unpartitioned member copy `shop.dl.members`."""
    return lake.table("shop", "dl", "members", partition_by=())


# -- loads -----------------------------------------------------------------------------


def load_app_logs(spark: SparkSession, app_logs: DataFrame, lake: Lake, window: DayWindow,
                  clock: dt.datetime | None = None, verify: Callable[[DataFrame], None] | None = None) -> LakeTable:
    """Epoch-time log source -> `shop.dl.app_logs`, replacing the window's UTC days.

    `verify` looks at the written rows before anybody else can; if it raises, the load has failed.
    """
    table = app_logs_table(lake)
    rows = extract_window(app_logs, "created_at", window)
    publish(spark, rows, table, window, lake.ledger, clock=clock, schema=APP_LOGS_STAMPED,
            check=verify)
    return table


def load_payments(spark: SparkSession, payments: DataFrame, lake: Lake, window: DayWindow,
                  clock: dt.datetime | None = None) -> LakeTable:
    """Timestamp payment source -> `pay.dl.payments`, replacing the window's UTC days."""
    table = payments_table(lake)
    rows = extract_window(payments, "created_at", window)
    publish(spark, rows, table, window, lake.ledger, clock=clock, schema=PAYMENTS_STAMPED)
    return table


def load_members_full(spark: SparkSession, members: DataFrame, lake: Lake, end,
                      clock: dt.datetime | None = None) -> LakeTable:
    """Whole member table -> unpartitioned `shop.dl.members`, replaced whole each run."""
    table = members_table(lake)
    publish(spark, members, table, DayWindow.cutoff(end), lake.ledger, mode="replace_table",
            clock=clock, schema=MEMBERS)
    return table


def load_members_d(spark: SparkSession, members: DataFrame, lake: Lake, end,
                   clock: dt.datetime | None = None) -> LakeTable:
    """Members signed up before `end`, stamped from signup time, cut to KST business days
    and written by `bdate`."""
    window = DayWindow.cutoff(end)
    snapshot = extract_window(members, "signup_at", window)
    rows = filter_by_timezone_end(snapshot, "kst", window.end)
    table = members_d_table(lake)
    publish(spark, rows, table, window, lake.ledger, clock=clock, schema=MEMBERS_D)
    return table


def load_paid_payments(spark: SparkSession, payments: DataFrame, lake: Lake, window: DayWindow,
                       clock: dt.datetime | None = None) -> LakeTable:
    """Chosen columns of paid or refunded payments in the window -> `pay.dl.paid_payments`."""
    rows = extract_window(payments, "created_at", window,
                          select=["payment_id", "member_id", "amount", "currency"],
                          predicate=PAID_STATUSES)
    table = lake.table("pay", "dl", "paid_payments")
    publish(spark, rows, table, window, lake.ledger, clock=clock)
    return table


def payments_with_members(payments: DataFrame, members: DataFrame, window: DayWindow) -> DataFrame:
    """Window of payments joined to their member (inner; member_id is unique in members).

    The window is applied to payments before the join, so only the window's payments are
    shuffled; Spark (with adaptive execution) broadcasts the member side only when its
    measured size is under the broadcast threshold, and splits a hot member otherwise.
    """
    p = extract_window(payments.select("payment_id", "amount", "currency", "created_at", "member_id"),
                       "created_at", window)
    m = members.select("member_id", "country", "grade")
    joined = p.alias("p").join(m.alias("m"), F.col("p.member_id") == F.col("m.member_id"), "inner")
    return joined.select(
        "p.payment_id", "p.amount", "p.currency", "p.created_at", F.col("m.member_id"),
        "m.country", "m.grade", "p.ts_utc", "p.dt_utc", "p.ts_kst", "p.dt_kst",
    )


def load_payment_members(spark: SparkSession, payments: DataFrame, members: DataFrame, lake: Lake,
                         window: DayWindow, clock: dt.datetime | None = None) -> LakeTable:
    """Window of payments with their member's country and grade -> `pay.dl.payment_members`."""
    table = lake.table("pay", "dl", "payment_members")
    publish(spark, payments_with_members(payments, members, window), table, window, lake.ledger,
            clock=clock)
    return table


def load_app_logs_by_action(spark: SparkSession, app_logs: DataFrame, lake: Lake, window: DayWindow,
                            clock: dt.datetime | None = None) -> LakeTable:
    """Window of logs -> table partitioned by UTC day then action; a load replaces whole days."""
    table = lake.table("shop", "dl", "app_logs_by_action", partition_by=("dt_utc", "action"))
    rows = extract_window(app_logs, "created_at", window)
    publish(spark, rows, table, window, lake.ledger, clock=clock)
    return table


def load_vip_members(spark: SparkSession, members: DataFrame, lake: Lake, end,
                     clock: dt.datetime | None = None) -> LakeTable:
    """VIP members' id, nickname and grade -> CSV export with a header, replaced whole."""
    table = lake.table("crm", "dl", "vip_members", partition_by=(), format="csv")
    rows = members.where(F.col("grade") == F.lit("vip")).select("member_id", "nickname", "grade")
    publish(spark, rows, table, DayWindow.cutoff(end), lake.ledger, mode="replace_table",
            clock=clock, schema=VIP_MEMBERS)
    return table


VIP_MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("grade", T.StringType()),
])


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal), with `copies` = how many identical rows arrived.

    Partial aggregation collapses repeated deliveries on each task before the shuffle,
    so a burst of retries of one row costs one shuffled row per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def load_app_logs_dedup(spark: SparkSession, app_logs: DataFrame, lake: Lake, window: DayWindow,
                        clock: dt.datetime | None = None) -> LakeTable:
    """Window of logs with repeated deliveries collapsed -> `shop.dl.app_logs_dedup`."""
    rows = collapse_copies(extract_window(app_logs, "created_at", window))
    table = lake.table("shop", "dl", "app_logs_dedup")
    publish(spark, rows, table, window, lake.ledger, clock=clock)
    return table


def null_time_rows(app_logs: DataFrame, window: DayWindow) -> DataFrame:
    """Rows that arrived in the window (by `inserted_at`) but carry no event time."""
    arrived = (F.col("inserted_at") >= F.lit(epoch_seconds_of(window.start))) & (
        F.col("inserted_at") < F.lit(epoch_seconds_of(window.end)))
    return app_logs.where(F.col("created_at").isNull() & arrived) \
        .withColumn("reason", F.lit("null_created_at"))


def quarantine_null_times(spark: SparkSession, app_logs: DataFrame, lake: Lake,
                          window: DayWindow) -> tuple[LakeTable, int]:
    """Write the window's NULL-time rows beside the raw table (by UTC arrival day) and
    return the table with their count. Days of the window that have no such row any more are emptied."""
    table = lake.table("shop", "dl", "app_logs_quarantine", partition_by=("dt_arrival",))
    rows = null_time_rows(app_logs, window).withColumn(
        "dt_arrival", epoch_seconds_to_utc(F.col("inserted_at")).cast(T.DateType()))
    written = replace_days(spark, rows, table).written
    empty_days(spark, table, QUARANTINE_TABLE, [day for day in window.days() if (str(day),) not in written])
    kept = read_table(spark, table, QUARANTINE_TABLE).where(
        (F.col("dt_arrival") >= F.lit(window.start)) & (F.col("dt_arrival") < F.lit(window.end)))
    return table, kept.count()


def load_app_logs_with_quarantine(spark: SparkSession, app_logs: DataFrame, lake: Lake, window: DayWindow,
                                  clock: dt.datetime | None = None) -> tuple[LakeTable, LakeTable, int]:
    """The raw log load with its window's NULL-time rows set aside: both tables and the number of such rows.

    The load fails if the rows can't be set aside.
    """
    aside = []
    raw = load_app_logs(spark, app_logs, lake, window, clock,
                        verify=lambda _: aside.extend(quarantine_null_times(spark, app_logs, lake, window)))
    quarantine, count = aside
    log.info("%s: %d rows that arrived in %s have no event time", raw.folder, count, window)
    return raw, quarantine, count


# -- jobs over a folder of source tables ----------------------------------------------


def _lake(spark: SparkSession, name: str) -> Lake:
    return run_lake(spark, name)


def dl_app_logs_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load three UTC days of the log source into the raw lake table and read it back."""
    table = load_app_logs(spark, read_source(spark, sf_dir, "app_logs"), _lake(spark, "dl_app_logs"),
                          DAILY_WINDOW)
    return read_table(spark, table, APP_LOGS_STAMPED)


def dl_payments_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load three UTC days of the payment source into the raw lake table and read it back."""
    table = load_payments(spark, read_source(spark, sf_dir, "payments"), _lake(spark, "dl_payments"),
                          DAILY_WINDOW)
    return read_table(spark, table, PAYMENTS_STAMPED)


def dl_members_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the whole member table into the lake, replaced whole, and read it back."""
    table = load_members_full(spark, read_source(spark, sf_dir, "members"), _lake(spark, "dl_members"),
                              SNAPSHOT_END)
    return read_table(spark, table, MEMBERS)


def dl_members_d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Members signed up before the snapshot end, by KST signup day, read back."""
    table = load_members_d(spark, read_source(spark, sf_dir, "members"), _lake(spark, "dl_members_d"),
                           SNAPSHOT_END)
    return read_table(spark, table, MEMBERS_D)


def dl_paid_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paid or refunded payments of three UTC days, four chosen columns with their stamps."""
    table = load_paid_payments(spark, read_source(spark, sf_dir, "payments"),
                               _lake(spark, "dl_paid_payments"), DAILY_WINDOW)
    return read_table(spark, table).select("payment_id", "member_id", "amount", "currency",
                                           "ts_utc", "dt_utc", "ts_kst", "dt_kst")


def dl_payment_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three UTC days of payments joined to their member, landed and read back."""
    table = load_payment_members(spark, read_source(spark, sf_dir, "payments"),
                                 read_source(spark, sf_dir, "members"),
                                 _lake(spark, "dl_payment_members"), DAILY_WINDOW)
    return read_table(spark, table).select("payment_id", "amount", "currency", "created_at",
                                           "member_id", "country", "grade", "ts_utc", "dt_utc",
                                           "ts_kst", "dt_kst")


def dl_app_logs_by_action(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three UTC days of logs in a table partitioned by day and action, read back."""
    table = load_app_logs_by_action(spark, read_source(spark, sf_dir, "app_logs"),
                                    _lake(spark, "dl_app_logs_by_action"), DAILY_WINDOW)
    return read_table(spark, table, APP_LOGS_STAMPED)


def dl_vip_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The VIP members' id, nickname and grade exported as CSV and read back."""
    table = load_vip_members(spark, read_source(spark, sf_dir, "members"),
                             _lake(spark, "dl_vip_members"), SNAPSHOT_END)
    return read_table(spark, table, VIP_MEMBERS)


DEDUP_COLUMNS = list(APP_LOGS_STAMPED.fieldNames()) + ["copies"]


def dl_app_logs_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three UTC days of logs with repeated deliveries collapsed into one row and a copy count."""
    table = load_app_logs_dedup(spark, read_source(spark, sf_dir, "app_logs"),
                                _lake(spark, "dl_app_logs_dedup"), DAILY_WINDOW)
    return read_table(spark, table).select(*DEDUP_COLUMNS)


def null_time_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log rows that arrived in the load's window without an event time, set aside by arrival day."""
    _, table, _ = load_app_logs_with_quarantine(spark, read_source(spark, sf_dir, "app_logs"),
                                                _lake(spark, "null_time_quarantine"), DAILY_WINDOW)
    return read_table(spark, table, QUARANTINE_TABLE).select(*QUARANTINE.fieldNames())
