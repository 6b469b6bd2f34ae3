"""Upkeep of loaded tables on small made-up rows: erasure, compaction, restarts, replays and late rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daylake.model import DayWindow, LakeTable
from daylake.operators.days import stamp
from daylake.plans import upkeep
from daylake.plans.marts import active_member_rows
from daylake.plans.raw import APP_LOGS_STAMPED, app_logs_table, load_app_logs, load_app_logs_with_quarantine, run_lake
from daylake.sinks.writers import append, read_table
from daylake.sources import JdbcSource
from daylake.sources.files import read_source
from daylake.sources.schemas import APP_LOGS, MEMBERS
from daylake.streaming.jobs import _landing

MARCH_1 = 1709251200
DAY = 86400
WINDOW = DayWindow.of("2024-03-01", "2024-03-04")


def logs(spark, *rows):
    """Log rows made up for the test, from (log id, member id, event time, arrival time)."""
    return spark.createDataFrame([(i, member, "view", created, arrived, None, "ios", None, "{}")
                                  for i, member, created, arrived in rows], APP_LOGS)


def ids(df):
    return sorted(row.log_id for row in df.collect())


def test_erasure_empties_a_day_and_leaves_guests(spark):
    lake = run_lake(spark, "erase")
    rows = logs(spark, (1, 7, MARCH_1, MARCH_1), (2, None, MARCH_1, MARCH_1), (3, 7, MARCH_1 + DAY, MARCH_1 + DAY),
                (4, 8, MARCH_1 + 2 * DAY, MARCH_1 + 2 * DAY))
    table = load_app_logs(spark, rows, lake, WINDOW)
    gone = spark.createDataFrame([(7, "a", "KR", "vip", 0, 0, MARCH_1, None), (8, "b", "KR", "vip", 0, 0, None, None)], MEMBERS)
    assert upkeep.erase_withdrawn(spark, gone, lake, "2024-03-16") == 2
    assert ids(read_table(spark, table, APP_LOGS_STAMPED)) == ids(spark.table(table.catalog_name)) == [2, 4]
    assert spark.sql(f"SHOW PARTITIONS {table.catalog_name}").count() == 2
    assert upkeep.erase_withdrawn(spark, gone, lake, "2024-03-16") == 0


def test_compaction_keeps_rows_and_settles(spark):
    table = app_logs_table(run_lake(spark, "compact"))
    for i in range(6):
        append(spark, stamp(logs(spark, (i, 7, MARCH_1 + i % 2 * DAY, MARCH_1), (i, 7, MARCH_1, MARCH_1)), "created_at"), table)
    rows = ids(read_table(spark, table, APP_LOGS_STAMPED))
    one = max(size for sizes in upkeep.day_files(spark, table, WINDOW).values() for size in sizes)
    for size, most in ((3 * one, 3), (upkeep.FILE_BYTES, 1)):
        upkeep.compact_days(spark, table, APP_LOGS_STAMPED, WINDOW, size)
        files = upkeep.day_files(spark, table, WINDOW)
        assert ids(read_table(spark, table, APP_LOGS_STAMPED)) == rows
        assert all(len(sizes) <= most for sizes in files.values())
        upkeep.compact_days(spark, table, APP_LOGS_STAMPED, WINDOW, size)
        assert upkeep.day_files(spark, table, WINDOW) == files


def test_a_replayed_batch_lands_once(spark, lake_root):
    table, checkpoint = LakeTable(lake_root, "shop", "dl", "app_logs"), lake_root + "_checkpoints/land"
    batch = stamp(logs(spark, (1, 7, MARCH_1, MARCH_1), (2, 7, MARCH_1 + DAY, MARCH_1)), "created_at")
    for _ in range(2):
        _landing(spark, table, checkpoint)(batch, 0)
    _landing(spark, table, checkpoint)(batch, 1)
    assert ids(read_table(spark, table, APP_LOGS_STAMPED)) == [1, 1, 2, 2]


def test_late_rows_reload_only_their_days(spark):
    lake = run_lake(spark, "late")
    rows = logs(spark, (1, 7, MARCH_1, MARCH_1), (2, 7, MARCH_1 + DAY, MARCH_1 + DAY), (3, 7, MARCH_1, MARCH_1 + 2 * DAY),
                (4, 7, 0, MARCH_1 + 2 * DAY), (5, 7, MARCH_1, MARCH_1 + 3 * DAY))
    table = load_app_logs(spark, rows.where(F.col("inserted_at") < MARCH_1 + 2 * DAY), lake, DayWindow.of("2024-03-01", "2024-03-03"))
    before = upkeep.day_files(spark, table, DayWindow.day("2024-03-02"))
    mart = upkeep.repair_late_rows(spark, rows, lake, dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 4))
    assert ids(read_table(spark, table, APP_LOGS_STAMPED)) == [1, 2, 3, 4]
    assert upkeep.day_files(spark, table, DayWindow.day("2024-03-02")) == before
    events = {(str(r.bdate), r.timezone_type): r.events for r in read_table(spark, mart).collect()}
    assert events == {("1970-01-01", "utc"): 1, ("1970-01-01", "kst"): 1, ("2024-03-01", "utc"): 2, ("2024-03-01", "kst"): 2,
                      ("2024-03-02", "utc"): 1, ("2024-03-02", "kst"): 1}


def test_a_rerun_clears_the_quarantine_of_corrected_rows(spark):
    lake = run_lake(spark, "quarantine")
    assert load_app_logs_with_quarantine(spark, logs(spark, (1, 7, None, MARCH_1)), lake, WINDOW)[2] == 1
    assert load_app_logs_with_quarantine(spark, logs(spark, (1, 7, MARCH_1, MARCH_1)), lake, WINDOW)[2] == 0


def test_trailing_members_day_by_day_equal_one_window(spark, sf001):
    rows = stamp(read_source(spark, sf001, "app_logs"), "created_at")
    whole = {tuple(row) for row in active_member_rows(rows, WINDOW).collect()}
    assert len(whole) == 6
    assert whole == {tuple(row) for day in WINDOW.days() for row in active_member_rows(rows, DayWindow.day(day)).collect()}


@pytest.mark.parametrize("first,parts", [(None, 1), (dt.date(2024, 3, 1), 4), (dt.date(2024, 3, 9), 1)])
def test_a_snapshot_is_split_from_its_first_day(spark, first, parts):
    source = JdbcSource(spark, "mysql", url="jdbc:mysql://db/shop")
    predicates = source.window_predicates(DayWindow.cutoff("2024-03-04"), "epoch", first_day=first)
    assert len(predicates) == parts and predicates[-1].endswith(f"< {MARCH_1 + 3 * DAY}")
