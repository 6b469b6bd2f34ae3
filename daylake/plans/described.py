"""Source loads that run from their job descriptions alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.model import DayWindow, JobInfo, LakeTable
from daylake.operators.combine import union_by_name
from daylake.operators.days import filter_by_timezone_end
from daylake.plans.raw import DAILY_WINDOW, Lake, run_lake
from daylake.publish import publish
from daylake.sinks.writers import read_table
from daylake.sources.files import extract_window, read_source

SOURCES = ("app_logs", "payments", "members")


def described_rows(spark: SparkSession, job: Row, window: DayWindow) -> DataFrame:
    """What a job description selects, inside the window and with day stamps.

    The description's relation (joins included), select list and predicate are SQL over tables or views of the
    session. The window is set on top of them, so an OR in the predicate never widens it; Spark still pushes it
    down to the scan.
    """
    moment = f", {job.time_field} AS event_time" if job.time_field else ""
    rows = spark.sql(f"SELECT {job.select_list or '*'}{moment} FROM {job.source_relation} WHERE true AND ({job.predicate or 'true'})")
    return extract_window(rows, "event_time", window).drop("event_time") if job.time_field else rows


def load_described(spark: SparkSession, job: Row, lake: Lake, window: DayWindow,
                   clock: dt.datetime | None = None) -> tuple[LakeTable, T.StructType]:
    """Run the load that a row of job descriptions states, and return its table with the schema.

    Mode `append` loads the window and `overwrite` everything before its end. Tables by business day
    leave out the days that aren't over by then.
    """
    info = JobInfo.from_file(job.job_file, job.schema_name, window)
    by = None if job.partition_cols is None else tuple(job.partition_cols)
    table = lake.table(job.schema_name, info.data_layer, info.table_name, partition_by=by, format=job.out_format)
    if job.extract_mode == "overwrite" or not job.time_field:
        window = DayWindow.cutoff(window.end)
    rows = described_rows(spark, job, window)
    if "bdate" in table.partitions:
        rows = filter_by_timezone_end(rows, "kst", window.end)
    publish(spark, rows, table, window, lake.ledger, "replace_days" if table.partitions else "replace_table", clock, rows.schema)
    return table, rows.schema


def load_all_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every described source load run for three days; the rows of each table per day of its first partition column."""
    for name in SOURCES:
        read_source(spark, sf_dir, name).createOrReplaceTempView(name)
    lake, counts = run_lake(spark, "load_all_extracts"), []
    for job in read_source(spark, sf_dir, "job_specs").where("source_vendor IS NOT NULL").collect():  # a row for each table to load
        table, schema = load_described(spark, job, lake, DAILY_WINDOW)
        day = F.col(table.partitions[0]) if table.partitions else F.lit(None)
        counts.append(read_table(spark, table, schema).groupBy(day.cast("date").alias("day")).agg(F.count("*").alias("rows"))
                      .select(F.lit(job.job_file).alias("job_file"), "day", "rows"))
    for name in SOURCES:
        spark.catalog.dropTempView(name)
    return union_by_name(*counts)
