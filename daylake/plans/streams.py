"""Streaming jobs over the source tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylake.plans.raw import run_lake
from daylake.publish import typed_outcomes
from daylake.sources.files import table_path
from daylake.sources.schemas import APP_LOGS, LEDGER_TEXT, stamped
from daylake.streaming.jobs import (
    land_stream,
    latest_window_state,
    read_latest_state,
    read_totals,
    running_business_day_totals,
    source_stream,
)
from daylake.workspace import run_root

#: Source files in one micro-batch, so a backlog is taken in steps and a failure repeats only the last.
FILES_PER_BATCH = 1000


def stream_land_app_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the log source as a stream into the raw table by UTC day, exactly once, and read it by name."""
    lake = run_lake(spark, "stream_land_app_logs")
    root, table = lake.root, lake.table("shop", "dl", "app_logs")
    rows = source_stream(spark, table_path(sf_dir, "app_logs"), APP_LOGS, max_files_per_trigger=FILES_PER_BATCH)
    land_stream(spark, rows, "created_at", table, root + "_checkpoints/land")
    return spark.table(table.catalog_name.replace("`", "")).select(*stamped(APP_LOGS).fieldNames())


def stream_business_day_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running events and purchases per UTC and KST business day over the log stream, read back."""
    root = run_root(spark, "stream_business_day_counts")
    rows = source_stream(spark, table_path(sf_dir, "app_logs"), APP_LOGS, max_files_per_trigger=FILES_PER_BATCH)
    path = root + "results/shop/mart/mart_activity_stream_d/"
    running_business_day_totals(rows, "created_at", path, root + "_checkpoints/totals")
    return read_totals(spark, path)


def stream_ledger_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest outcome and attempt count of every load window as ledger records stream in."""
    root = run_root(spark, "stream_ledger_latest")
    ledger = typed_outcomes(source_stream(spark, table_path(sf_dir, "load_ledger"), LEDGER_TEXT))
    path = root + "ledger_latest/"
    latest_window_state(ledger, path, root + "_checkpoints/ledger")
    return read_latest_state(spark, path)


__all__ = ["stream_business_day_counts", "stream_land_app_logs", "stream_ledger_latest"]
