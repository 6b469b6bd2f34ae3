"""Catalog registration and sync; ledger and audited publish."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daylake.catalog import discover_table, register_table, sync_partitions
from daylake.model import DayWindow, JobInfo, LakeTable
from daylake.publish import Ledger, publish, typed_outcomes
from daylake.sinks.fs import LakeFS
from daylake.sinks.writers import replace_days

SCHEMA = "id int, amount decimal(12,2), ts timestamp_ntz, dt_utc date"


def rows(spark, days):
    return spark.createDataFrame(
        [(i, None, dt.datetime.combine(d, dt.time(1)), d) for i, d in enumerate(days)], SCHEMA)


def test_register_sync_added_and_removed_partitions(spark, lake_root):
    t = LakeTable(lake_root, "shopcat", "dl", "items")
    replace_days(spark, rows(spark, [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]), t)
    name = register_table(spark, t, rows(spark, []).schema)
    replace_days(spark, rows(spark, [dt.date(2024, 3, 3)]), t)
    LakeFS(spark, t.path).delete(t.path + "dt_utc=2024-03-01")
    assert sync_partitions(spark, name) is True
    days = sorted(r["dt_utc"] for r in spark.table(name).select("dt_utc").distinct().collect())
    assert days == [dt.date(2024, 3, 2), dt.date(2024, 3, 3)]


def test_unpartitioned_table_is_skipped(spark, lake_root):
    t = LakeTable(lake_root, "shopcat", "dl", "flat", partition_by=())
    replace_days(spark, rows(spark, [dt.date(2024, 3, 1)]), t)
    name = register_table(spark, t)
    assert sync_partitions(spark, name) is False
    assert spark.table(name).count() == 1


def test_discovered_table_keeps_types(spark, lake_root):
    t = LakeTable(lake_root, "shopcat", "dl", "found")
    replace_days(spark, rows(spark, [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]), t)
    name = discover_table(spark, "shopcat.dl_found", t.path)
    types = dict(spark.table(name).dtypes)
    assert types == {"id": "int", "amount": "decimal(12,2)", "ts": "timestamp_ntz", "dt_utc": "date"}
    assert spark.table(name).count() == 2


def test_typed_outcomes_from_text(spark):
    text = spark.createDataFrame(
        [("shop", "app_logs", "2024-03-02", "2024-03-02 01:02:03", None, "2024-03-02", 1, None)],
        "schema_name string, table_name string, batch_bdate string, batch_ts string, start_date string, "
        "end_date string, status bigint, data_layer string")
    row = typed_outcomes(text).first()
    assert row["batch_ts"] == dt.datetime(2024, 3, 2, 1, 2, 3) and row["batch_bdate"] == dt.date(2024, 3, 2)
    assert row["start_date"] is None and row["status"] == 1


def test_publish_records_one_outcome_and_reraises(spark, lake_root):
    ledger = Ledger.under(lake_root)
    t = LakeTable(lake_root, "shop", "mart", "activity_d a", partition_by=("dt_utc",))
    clock = dt.datetime(2024, 3, 4, 1, 0, 0)
    good = rows(spark, [dt.date(2024, 3, 1), dt.date(2024, 3, 2)])
    publish(spark, good, t, DayWindow.of("2024-03-01", "2024-03-03"), ledger, clock=clock)
    bad = rows(spark, [dt.date(2024, 3, 2)]).withColumn(
        "id", F.when(F.col("id") >= 0, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).cast("int"))
    with pytest.raises(Exception) as err:
        publish(spark, bad, t, DayWindow.of("2024-03-02", "2024-03-03"), ledger, clock=clock)
    assert "boom" in str(err.value)
    out = sorted(tuple(r) for r in ledger.read(spark).collect())
    assert out == [
        ("shop", "activity_d", "mart", dt.date(2024, 3, 4), clock, dt.date(2024, 3, 1), dt.date(2024, 3, 3), 1),
        ("shop", "activity_d", "mart", dt.date(2024, 3, 4), clock, dt.date(2024, 3, 2), dt.date(2024, 3, 3), 0),
    ]
    assert spark.table("shop.mart_activity_d").count() == 2


def test_ledger_append_never_changes_earlier_rows(spark, lake_root):
    ledger = Ledger.under(lake_root)
    job = JobInfo("shop", "dl", "members", DayWindow.cutoff("2024-03-16"))
    ledger.record(spark, job, 1, dt.datetime(2024, 3, 16, 1))
    ledger.record(spark, job, 1, dt.datetime(2024, 3, 17, 1))
    got = ledger.read(spark).orderBy("batch_ts").collect()
    assert [r["batch_bdate"] for r in got] == [dt.date(2024, 3, 16), dt.date(2024, 3, 17)]
    assert all(r["start_date"] is None for r in got)


def test_job_info_from_file_name():
    info = JobInfo.from_file("mart_activity_d a.py", "shop", DayWindow.of("2024-03-01", "2024-03-02"))
    assert (info.data_layer, info.table_name) == ("mart", "activity_d")
    with pytest.raises(ValueError):
        JobInfo.from_file("nolayer.py", "shop", DayWindow.of("2024-03-01", "2024-03-02"))


def test_publish_keeps_catalog_partitions_in_step_with_storage(spark, lake_root):
    ledger = Ledger.under(lake_root)
    t = LakeTable(lake_root, "shopcat", "mart", "by_zone_d", partition_by=("dt_utc", "zone"))

    def frame(pairs):
        return spark.createDataFrame([(i, None, dt.datetime(2024, 3, 1), d, z) for i, (d, z) in enumerate(pairs)],
                                     SCHEMA + ", zone string")

    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    publish(spark, frame([(d1, "utc"), (d1, "kst"), (d2, "utc")]), t, DayWindow.of(d1, d2), ledger)
    publish(spark, frame([(d1, "utc"), (d2, "kst")]), t, DayWindow.of(d1, d2), ledger)
    parts = sorted(r[0] for r in spark.sql("SHOW PARTITIONS shopcat.mart_by_zone_d").collect())
    assert parts == ["dt_utc=2024-03-01/zone=utc", "dt_utc=2024-03-02/zone=kst"]
    assert spark.table("shopcat.mart_by_zone_d").count() == 2
