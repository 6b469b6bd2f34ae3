"""Stamps and day windows on hand-made boundary rows, in several session zones."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from daylake.model import DayWindow, utc_days_for_local_window
from daylake.operators.days import (
    filter_by_time,
    filter_by_time_end,
    filter_by_timezone,
    filter_by_timezone_end,
    local_business_days,
    stamp,
    stamp_from_epoch,
    stamp_from_timestamp,
)

# Boundary rows: id, UTC time, epoch seconds (None for a missing time).
BOUNDARY = [
    (1, dt.datetime(2024, 1, 9, 14, 59, 59), 1704812399),
    (2, dt.datetime(2024, 1, 9, 15, 0, 0), 1704812400),
    (3, dt.datetime(2024, 1, 10, 0, 0, 0), 1704844800),
    (4, dt.datetime(2024, 1, 10, 14, 59, 59, 999999), 1704898799),
    (5, dt.datetime(2024, 1, 10, 15, 0, 0), 1704898800),
    (6, dt.datetime(2024, 1, 11, 0, 0, 0), 1704931200),
    (7, None, None),
    (8, dt.datetime(2024, 2, 28, 15, 0, 0), 1709132400),
    (9, dt.datetime(2023, 12, 31, 15, 0, 0), 1704034800),
    (10, dt.datetime(1988, 7, 1, 14, 30, 0), 583770600),
    (11, dt.datetime(2024, 3, 10, 2, 30, 0), 1710037800),
]
ZONES = ["UTC", "Asia/Seoul", "America/Los_Angeles"]


@pytest.fixture()
def boundary(spark):
    return spark.createDataFrame(BOUNDARY, "id int, created_ts timestamp_ntz, created_epoch bigint")


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


@pytest.mark.parametrize("zone", ZONES)
def test_stamps_from_timestamp_and_epoch_agree(spark, boundary, session_zone, zone):
    session_zone(zone)
    a = stamp_from_timestamp(boundary.select("id", "created_ts"), "created_ts")
    b = stamp_from_epoch(boundary.select("id", "created_epoch"), "created_epoch")
    cols = ["id", "ts_utc", "dt_utc", "ts_kst", "dt_kst"]
    got_a = {r["id"]: r for r in a.select(cols).collect()}
    got_b = {r["id"]: r for r in b.select(cols).collect()}
    for rid, t, _ in BOUNDARY:
        ra, rb = got_a[rid], got_b[rid]
        if t is None:
            assert ra["ts_utc"] is None and ra["dt_kst"] is None and rb["ts_utc"] is None
            continue
        assert ra["ts_utc"] == t
        assert ra["dt_utc"] == t.date()
        assert ra["ts_kst"] == t + dt.timedelta(hours=9)
        assert ra["dt_kst"] == (t + dt.timedelta(hours=9)).date()
        assert rb["ts_utc"] == t.replace(microsecond=0)
        assert rb["dt_utc"] == ra["dt_utc"] and rb["dt_kst"] == ra["dt_kst"]


def test_kst_is_a_fixed_offset_even_in_1988(spark, boundary):
    row = stamp(boundary, "created_ts").where("id = 10").first()
    assert row["dt_kst"] == dt.date(1988, 7, 1)


@pytest.mark.parametrize("zone", ZONES)
def test_windows_and_cutoffs(spark, boundary, session_zone, zone):
    session_zone(zone)
    s = stamp(boundary.select("id", "created_ts"), "created_ts")
    assert ids(filter_by_time(s, "2024-01-10", "2024-01-11")) == [3, 4, 5]
    assert ids(filter_by_timezone(s, "utc", "2024-01-10", "2024-01-11")) == [3, 4, 5]
    assert ids(filter_by_timezone(s, "kst", "2024-01-10", "2024-01-11")) == [2, 3, 4]
    assert ids(filter_by_time_end(s, "2024-01-11")) == [1, 2, 3, 4, 5, 9, 10]
    assert ids(filter_by_timezone_end(s, "utc", "2024-01-11")) == [1, 2, 3, 4, 5, 9, 10]
    assert ids(filter_by_timezone_end(s, "kst", "2024-01-11")) == [1, 2, 3, 4, 9, 10]


def test_business_day_columns_by_zone(spark, boundary):
    s = stamp(boundary.select("id", "created_ts"), "created_ts")
    utc = filter_by_timezone(s, "utc", "2024-01-10", "2024-01-11")
    kst = filter_by_timezone(s, "kst", "2024-01-10", "2024-01-11")
    assert utc.columns == ["id", "created_ts", "ts_utc", "bdate", "ts_kst", "timezone_type"]
    assert kst.columns == ["id", "created_ts", "ts_utc", "ts_kst", "bdate", "timezone_type"]
    assert dict(kst.dtypes)["bdate"] == "date"
    assert {r["timezone_type"] for r in kst.collect()} == {"kst"}
    cut = filter_by_timezone_end(s, "kst", "2024-01-11").where("id = 9").first()
    assert cut["bdate"] == dt.date(2024, 1, 1)


def test_business_day_rejects_unknown_zone_and_existing_bdate(spark, boundary):
    s = stamp(boundary, "created_ts")
    with pytest.raises(ValueError):
        filter_by_timezone(s, "pst", "2024-01-10", "2024-01-11")
    with pytest.raises(ValueError):
        filter_by_timezone(s.withColumn("bdate", F.lit(None)), "kst", "2024-01-10", "2024-01-11")


def test_empty_window_gives_no_rows(spark, boundary):
    s = stamp(boundary, "created_ts")
    assert filter_by_time(s, "2024-01-11", "2024-01-10").count() == 0
    assert filter_by_time(s, "2024-01-10", "2024-01-10").count() == 0


def test_text_days_compare_as_text_then_become_dates(spark):
    df = spark.createDataFrame([(1, "2024-03-01"), (2, "2024-03-03"), (3, "2024-03-04"), (4, None)],
                               "id int, d string")
    out = filter_by_time(df, "2024-03-01", "2024-03-04", "d")
    assert ids(out) == [1, 2] and dict(out.dtypes)["d"] == "date"


def test_timestamp_window_drops_time_of_day(spark, boundary):
    out = filter_by_time(boundary, "2024-01-10", "2024-01-11", "created_ts")
    assert dict(out.dtypes)["created_ts"] == "date"
    assert ids(out) == [3, 4, 5]


def test_instants_are_read_in_utc(spark, session_zone):
    session_zone("Asia/Seoul")
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 10, 0, 0, tzinfo=dt.timezone.utc))],
                               "id int, t timestamp")
    row = stamp(df, "t").first()
    assert row["ts_utc"] == dt.datetime(2024, 1, 10) and row["dt_kst"] == dt.date(2024, 1, 10)


def test_zone_west_of_utc(spark):
    zones = {"utc": dt.timedelta(0), "pst": dt.timedelta(hours=-8)}
    rows = [(1, dt.datetime(2024, 3, 1, 7, 59, 59)), (2, dt.datetime(2024, 3, 1, 8, 0)),
            (3, dt.datetime(2024, 3, 2, 7, 59, 59)), (4, dt.datetime(2024, 3, 2, 8, 0)), (5, None)]
    df = spark.createDataFrame(rows, "id int, ts_utc timestamp_ntz")
    out = local_business_days(df, "pst", DayWindow.of("2024-03-01", "2024-03-02"), zones)
    assert ids(out) == [2, 3]
    assert out.columns == ["id", "ts_utc", "ts_local", "bdate", "timezone_type"]
    assert utc_days_for_local_window(DayWindow.of("2024-03-01", "2024-03-04"), dt.timedelta(hours=-8)) == \
        DayWindow.of("2024-03-01", "2024-03-05")
    assert utc_days_for_local_window(DayWindow.of("2024-03-01", "2024-03-04"), dt.timedelta(hours=9)) == \
        DayWindow.of("2024-02-29", "2024-03-04")


EPOCH_2024 = 1704067200
epochs = st.lists(st.one_of(st.none(), st.integers(EPOCH_2024 - 5 * 86400, EPOCH_2024 + 40 * 86400)),
                  min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(epochs, st.integers(0, 20), st.integers(0, 15), st.integers(0, 15))
def test_adjacent_windows_add_up_and_cutoffs_split(spark, values, a, b, c):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, e bigint")
    s = stamp(df, "e")
    d0 = dt.date(2024, 1, 1) + dt.timedelta(days=a - 5)
    d1, d2 = d0 + dt.timedelta(days=b), d0 + dt.timedelta(days=b + c)
    for zone in ("utc", "kst"):
        whole = ids(filter_by_timezone(s, zone, d0, d2))
        parts = ids(filter_by_timezone(s, zone, d0, d1)) + ids(filter_by_timezone(s, zone, d1, d2))
        assert whole == sorted(parts)
        assert ids(filter_by_timezone_end(s, zone, d2)) == sorted(
            ids(filter_by_timezone_end(s, zone, d0)) + ids(filter_by_timezone(s, zone, d0, d2)))


def test_kst_window_keeps_partition_pruning(spark, lake_root):
    from daylake.model import LakeTable
    from daylake.sinks.writers import read_table, replace_days

    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i)) for i in range(60)],
                               "id int, t timestamp_ntz")
    table = LakeTable(lake_root, "shop", "dl", "events")
    replace_days(spark, stamp(df, "t"), table)
    cut = filter_by_timezone(read_table(spark, table), "kst", "2024-01-05", "2024-01-07")
    plan = cut._jdf.queryExecution().executedPlan().toString()
    pruning = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert re.search(r"dt_utc#\d+ >= 2024-01-04", pruning) and re.search(r"dt_utc#\d+ < 2024-01-07", pruning)
    expected = stamp(df, "t").where((F.col("dt_kst") >= "2024-01-05") & (F.col("dt_kst") < "2024-01-07"))
    assert ids(cut) == ids(expected)


def test_extract_bounds_reach_the_parquet_scan(spark, sf001):
    from daylake.sources.files import extract_window, read_source

    out = extract_window(read_source(spark, sf001, "app_logs"), "created_at", DayWindow.of("2024-03-01", "2024-03-04"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at,1709251200)" in plan and "LessThan(created_at,1709510400)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_missing_column_in_union_is_an_error(spark):
    from daylake.operators.combine import union_by_name

    a = spark.createDataFrame([(1, "x")], "i int, v string")
    with pytest.raises(AnalysisException):
        union_by_name(a, spark.createDataFrame([(1,)], "i int")).collect()
