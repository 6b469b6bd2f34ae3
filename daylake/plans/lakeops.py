"""Operating the lake: ledger reports, restart points, inventories, reconciliation,
catalog registration, format round trips and backfills.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.catalog import discover_table, read_window, register_table
from daylake.model import DayWindow, LakeTable
from daylake.operators.arrivals import late_arrival_days
from daylake.operators.audit import ledger_file_differences
from daylake.operators.inventory import partition_inventory, stale_sub_partitions
from daylake.operators.ledger import conflicting_outcomes, coverage_gaps, latest_status, open_failures, outdated_days
from daylake.operators.steplogs import resume_points
from daylake.operators.combine import union_by_name
from daylake.plans.jobs import job_info
from daylake.plans.raw import (
    APP_LOGS_STAMPED,
    DAILY_WINDOW,
    PAYMENTS_STAMPED,
    Lake,
    load_app_logs,
    load_payments,
    payments_table,
    run_lake,
)
from daylake.publish import Ledger, typed_outcomes
from daylake.sinks.writers import append, read_table, replace_days, write_table
from daylake.sources.files import extract_window, read_source
from daylake.versions import write_version
from daylake.workspace import run_root

COVERAGE_RANGE = DayWindow.of("2024-02-15", "2024-03-16")


def _ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return typed_outcomes(read_source(spark, sf_dir, "load_ledger"))


def ledger_latest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest recorded outcome of every load window in the status ledger."""
    return latest_status(_ledger(spark, sf_dir))


def ledger_open_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load windows whose latest attempt failed, with their number of failed attempts."""
    return open_failures(_ledger(spark, sf_dir))


def ledger_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days of the coverage range that no successful windowed load of a table covers."""
    return coverage_gaps(_ledger(spark, sf_dir), COVERAGE_RANGE)


def lake_ledger_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days that the ledger has as loaded but the lake doesn't hold, and the other way round."""
    return ledger_file_differences(_ledger(spark, sf_dir), read_source(spark, sf_dir, "lake_objects"))


def ledger_conflicting_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs (schema, table, run time) recorded both as succeeded and as failed."""
    return conflicting_outcomes(_ledger(spark, sf_dir))


def marts_to_republish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Business days of downstream tables whose upstream was loaded again after their last publish."""
    specs = read_source(spark, sf_dir, "job_specs")
    upstream = specs.select("job_file", "schema_name", F.explode("depends_on").alias("upstream"))
    tables = job_info(specs).select("job_file", "table_name")
    return outdated_days(upstream.join(tables, "job_file").drop("job_file"), _ledger(spark, sf_dir))


def status_ledger_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append every recorded outcome to a new typed ledger in one write, and read it back."""
    ledger = Ledger.under(run_root(spark, "status_ledger"))
    ledger.append(_ledger(spark, sf_dir))
    return ledger.read(spark)


def resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per uploaded run log: its deciding line, that step's status and the step to resume from."""
    return resume_points(read_source(spark, sf_dir, "step_logs"), read_source(spark, sf_dir, "job_specs"))


def job_info_from_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Layer, table, alias, lake path and effective partition columns of each job file."""
    return job_info(read_source(spark, sf_dir, "job_specs"))


def lake_partition_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files, bytes and last write per table partition, from the lake's object listing."""
    return partition_inventory(read_source(spark, sf_dir, "lake_objects"))


def stale_leaf_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second-level partitions that their day's latest write did not produce, left by an earlier load."""
    return stale_sub_partitions(read_source(spark, sf_dir, "lake_objects"))


LATE_INTERVAL = (dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6))


def late_arrival_rerun_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """UTC event days that got rows arriving in a later interval, with their counts; they need a reload."""
    return late_arrival_days(read_source(spark, sf_dir, "app_logs"), *LATE_INTERVAL)


RECONCILE = T.StructType([
    T.StructField("dt_utc", T.DateType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("lake_rows", T.LongType()),
])


class ReconcileError(RuntimeError):
    pass


def reconcile_counts(spark: SparkSession, source: DataFrame, time_field: str, lake_table: DataFrame,
                     window: DayWindow) -> DataFrame:
    """Per UTC day of the window: source rows and landed rows (0 where a side has none).

    Both sides are counted per day with partial aggregation and joined on the day; the
    window's days are generated (their number is the window length) and left-joined so
    empty days show 0 on both sides.
    """
    src = extract_window(source.select(time_field), time_field, window) \
        .groupBy("dt_utc").agg(F.count(F.lit(1)).alias("source_rows"))
    landed = lake_table.where((F.col("dt_utc") >= F.lit(window.start)) & (F.col("dt_utc") < F.lit(window.end))) \
        .groupBy("dt_utc").agg(F.count(F.lit(1)).alias("lake_rows"))
    days = spark.createDataFrame([(d,) for d in window.days()], "dt_utc date")
    return days.join(src, "dt_utc", "left").join(landed, "dt_utc", "left").select(
        "dt_utc",
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce("lake_rows", F.lit(0)).cast("long").alias("lake_rows"),
    )


def checked_reconcile(spark: SparkSession, source: DataFrame, time_field: str, lake_table: DataFrame,
                      window: DayWindow) -> DataFrame:
    """`reconcile_counts`, raising `ReconcileError` when any day differs (one Spark action)."""
    counts = reconcile_counts(spark, source, time_field, lake_table, window)
    rows = counts.collect()
    bad = [r for r in rows if r["source_rows"] != r["lake_rows"]]
    if bad:
        raise ReconcileError(f"landed rows differ from source rows on {[str(r['dt_utc']) for r in bad]}")
    return spark.createDataFrame(rows, RECONCILE)


def extract_reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source rows against landed rows per UTC day of a three-day log load."""
    source = read_source(spark, sf_dir, "app_logs")
    lake = run_lake(spark, "extract_reconcile")
    counts = []
    load_app_logs(spark, source, lake, DAILY_WINDOW, verify=lambda rows: counts.append(
        checked_reconcile(spark, source, "created_at", rows, DAILY_WINDOW)))
    return counts[0]


def catalog_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a month of logs, register the table, read three days back by its name."""
    lake = run_lake(spark, "catalog_table_scan")
    table = load_app_logs(spark, read_source(spark, sf_dir, "app_logs"), lake, COVERAGE_RANGE)
    name = register_table(spark, table, APP_LOGS_STAMPED)
    return read_window(spark, name, DAILY_WINDOW, "dt_utc").select(*APP_LOGS_STAMPED.fieldNames())


def catalog_discover_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write stamped payments as files, then register a table from the files alone."""
    table = run_lake(spark, "catalog_discover").table("pay", "dl", "payments_found")
    rows = extract_window(read_source(spark, sf_dir, "payments"), "created_at", DAILY_WINDOW)
    replace_days(spark, rows, table)
    name = discover_table(spark, table.catalog_name, table.path)
    return spark.table(name).select(*PAYMENTS_STAMPED.fieldNames())


FORMATS = ("parquet", "csv", "json", "orc")


def sink_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One day of stamped payments written in each format and read back with the schema."""
    root = run_root(spark, "sink_formats")
    rows = extract_window(read_source(spark, sf_dir, "payments"), "created_at", DayWindow.day("2024-03-01"))
    frames = []
    for fmt in FORMATS:
        table = LakeTable(root, "pay", "dl", f"payments_{fmt}", format=fmt)
        replace_days(spark, rows, table)
        frames.append(read_table(spark, table, PAYMENTS_STAMPED).withColumn("format", F.lit(fmt)))
    return union_by_name(*frames)


def _payments_table(root: str) -> LakeTable:
    return LakeTable(root, "pay", "dl", "payments")


def sink_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two overlapping loads appended: the overlap day appears twice."""
    payments = read_source(spark, sf_dir, "payments")
    table = _payments_table(run_root(spark, "sink_append"))
    for window in (DayWindow.of("2024-03-01", "2024-03-04"), DayWindow.of("2024-03-03", "2024-03-05")):
        append(spark, extract_window(payments, "created_at", window), table)
    return read_table(spark, table, PAYMENTS_STAMPED)


def sink_guarded_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Modes `ignore` and `error`, each on a new and on an existing table, which stays as it was."""
    payments, root = read_source(spark, sf_dir, "payments"), run_root(spark, "sink_guarded")
    first, second = (extract_window(payments, "created_at", DayWindow.of(*days))
                     for days in (("2024-03-01", "2024-03-03"), ("2024-03-02", "2024-03-05")))
    frames = []
    for mode in ("ignore", "error"):
        for existed in (False, True):
            table = LakeTable(root, "pay", "dl", f"payments_{mode}_{existed}".lower())
            write_table(spark, first, table, "replace_days" if existed else mode)
            if existed:
                _write_again(spark, second, table, mode)
            frames.append(read_table(spark, table, PAYMENTS_STAMPED).select(
                F.lit(mode).alias("write_mode"), F.lit(existed).alias("existed"), "payment_id", "status", "dt_utc"))
    return union_by_name(*frames)


def _write_again(spark: SparkSession, df: DataFrame, table: LakeTable, mode: str) -> None:
    """Write to an existing table; mode `error` has to refuse."""
    try:
        write_table(spark, df, table, mode)
    except AnalysisException as error:
        if mode != "error" or error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    else:
        if mode == "error":
            raise AssertionError("mode 'error' wrote to an existing table")


def sink_rebuild_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A load, then a rebuild with another window: only the rebuild's rows remain."""
    payments = read_source(spark, sf_dir, "payments")
    table = payments_table(run_lake(spark, "sink_rebuild"))
    write_version(spark, extract_window(payments, "created_at", DayWindow.of("2024-03-01", "2024-03-04")), table)
    write_version(spark, extract_window(payments, "created_at", DayWindow.of("2024-03-03", "2024-03-05")), table, "rebuild_table")
    return read_table(spark, table, PAYMENTS_STAMPED)


REPLACING_SEGMENT = "BUILDING"


def sink_replace_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An unpartitioned table written whole, then replaced by one market segment.

    Only the segment's rows remain; rows with no segment go with the first load.
    """
    customer = read_source(spark, sf_dir, "customer")
    table = run_lake(spark, "sink_replace_table").table("shop", "dl", "customer", partition_by=())
    write_version(spark, customer, table)
    write_version(spark, customer.where(F.col("c_mktsegment") == REPLACING_SEGMENT), table)
    return read_table(spark, table, customer.schema)


BACKFILL = DayWindow.of("2024-02-20", "2024-03-06")
RERUN = DayWindow.of("2024-02-25", "2024-02-28")


def backfill(spark: SparkSession, payments: DataFrame, lake: Lake, days: list[dt.date],
             clock: dt.datetime | None = None) -> LakeTable:
    """Run the daily payment load once per day, in the order given."""
    table = None
    for day in days:
        table = load_payments(spark, payments, lake, DayWindow.day(day), clock)
    return table


def backfill_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The payment load run one UTC day at a time with some days rerun, read back as one table."""
    payments = read_source(spark, sf_dir, "payments")
    lake = run_lake(spark, "backfill_days")
    table = backfill(spark, payments, lake, BACKFILL.days() + RERUN.days())
    return read_table(spark, table, PAYMENTS_STAMPED)
