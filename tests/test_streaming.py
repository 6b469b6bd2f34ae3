"""Streaming jobs survive restarts: landing, running totals and ledger state."""

import datetime as dt

from pyspark.sql import functions as F

from daylake.model import LakeTable
from daylake.sources.schemas import APP_LOGS, LEDGER
from daylake.sinks.fs import LakeFS
from daylake.streaming.jobs import (
    land_once,
    land_stream,
    latest_window_state,
    read_latest_state,
    read_totals,
    running_business_day_totals,
    source_stream,
)

EPOCH_0301 = 1709251200


def log_rows(ids, created):
    # Made-up log deliveries: (log_id, member, action, created_at, inserted_at, amount, os, version, payload).
    return [(i, 7, "purchase" if i % 2 else "view", c, (c or EPOCH_0301) + 5, None, "ios", None, "{}")
            for i, c in zip(ids, created)]


def drop(spark, folder, rows, name):
    spark.createDataFrame(rows, APP_LOGS).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def test_landing_restarts_without_loss_or_duplicates(spark, lake_root):
    inbox = lake_root + "inbox"
    table = LakeTable(lake_root, "streamcheck", "dl", "app_logs")
    checkpoint = lake_root + "_checkpoints/land"
    first = log_rows([1, 2, 3], [EPOCH_0301, EPOCH_0301 + 3600, None])
    drop(spark, inbox, first, "batch=1")
    land_stream(spark, source_stream(spark, inbox + "/*", APP_LOGS), "created_at", table, checkpoint)
    late = log_rows([4, 5, 5], [EPOCH_0301 - 20 * 86400, 0, 0])
    drop(spark, inbox, late, "batch=2")
    land_stream(spark, source_stream(spark, inbox + "/*", APP_LOGS), "created_at", table, checkpoint)
    land_stream(spark, source_stream(spark, inbox + "/*", APP_LOGS), "created_at", table, checkpoint)
    got = sorted(r["log_id"] for r in spark.table("streamcheck.dl_app_logs").collect())
    assert got == [1, 2, 4, 5, 5]
    days = {r["dt_utc"] for r in spark.table("streamcheck.dl_app_logs").collect()}
    assert dt.date(1970, 1, 1) in days and dt.date(2024, 2, 10) in days


def test_landing_once_writes_few_files_a_day_and_remembers_keys_between_batches(spark, lake_root):
    inbox, days, ids = lake_root + "inbox", 3, range(240)
    table, late = (LakeTable(lake_root, "oncecheck", "dl", name) for name in ("app_logs", "late_copies"))
    rows = spark.createDataFrame(log_rows(ids, [EPOCH_0301 + i % days * 86400 for i in ids]), APP_LOGS)
    # Made-up deliveries: each row twice on time, in files that are read one by one, and once more two days late.
    for hours in (0, 2, 48):
        delivered = rows.withColumn("delivered_at", F.col("inserted_at") + 3600 * hours)
        delivered.coalesce(1).write.mode("append").parquet(inbox)
    land_once(spark, source_stream(spark, inbox, delivered.schema, max_files_per_trigger=1), "created_at", "log_id", table, late,
              lake_root + "_checkpoints/once")
    assert sorted(r["log_id"] for r in spark.table(table.catalog_name).collect()) == list(ids)
    assert sorted(r["log_id"] for r in spark.table(late.catalog_name).collect()) == list(ids)
    assert len(LakeFS(spark, table.path).data_files(table.path)) == days


def test_running_totals_update_late_days_across_restarts(spark, lake_root):
    inbox = lake_root + "inbox"
    out = lake_root + "totals/"
    checkpoint = lake_root + "_checkpoints/totals"
    drop(spark, inbox, log_rows([1, 2], [EPOCH_0301 + 16 * 3600, EPOCH_0301 + 3600]), "batch=1")
    running_business_day_totals(source_stream(spark, inbox + "/*", APP_LOGS), "created_at", out, checkpoint)
    drop(spark, inbox, log_rows([3, 4], [EPOCH_0301 + 17 * 3600, EPOCH_0301 - 20 * 86400]), "batch=2")
    running_business_day_totals(source_stream(spark, inbox + "/*", APP_LOGS), "created_at", out, checkpoint)
    got = {(r["bdate"], r["timezone_type"]): r["events"] for r in read_totals(spark, out).collect()}
    d = dt.date(2024, 3, 1)
    assert got[(d, "utc")] == 3 and got[(d + dt.timedelta(days=1), "kst")] == 2 and got[(d, "kst")] == 1
    assert got[(dt.date(2024, 2, 10), "utc")] == 1


def test_ledger_state_is_independent_of_arrival_order(spark, lake_root):
    ts = dt.datetime(2024, 3, 2, 1, 0, 0)
    rows = [
        ("shop", "a", None, ts.date(), ts, dt.date(2024, 3, 1), dt.date(2024, 3, 2), 1),
        ("shop", "a", None, ts.date(), ts, dt.date(2024, 3, 1), dt.date(2024, 3, 2), 0),
        ("shop", "a", None, ts.date(), ts - dt.timedelta(hours=1), dt.date(2024, 3, 1), dt.date(2024, 3, 2), 1),
        ("shop", "a", None, ts.date(), ts, None, dt.date(2024, 3, 2), 1),
    ]
    results = []
    for order in ([0, 1, 2, 3], [3, 1, 0, 2]):
        inbox = lake_root + f"ledger_in_{order[0]}"
        out, checkpoint = lake_root + f"latest_{order[0]}/", lake_root + f"_checkpoints/latest_{order[0]}"
        for n, i in enumerate(order):
            spark.createDataFrame([rows[i]], LEDGER).write.parquet(f"{inbox}/part={n}")
            latest_window_state(source_stream(spark, inbox + "/*", LEDGER), out, checkpoint)
        results.append({tuple(r) for r in read_latest_state(spark, out).collect()})
    assert results[0] == results[1]
    by_window = {r[:4]: r for r in results[0]}
    assert by_window[("shop", "a", dt.date(2024, 3, 1), dt.date(2024, 3, 2))][4:] == (ts, 0, 3)
    assert by_window[("shop", "a", None, dt.date(2024, 3, 2))][4:] == (ts, 1, 1)
