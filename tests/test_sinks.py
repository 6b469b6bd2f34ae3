"""Write modes on small tables: replace days, whole-day replace, rebuild, append, formats."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daylake.model import LakeTable
from daylake.sinks.writers import append, read_table, rebuild_table, replace_days, replace_table

SCHEMA = "id int, bdate date, timezone_type string"
D10, D11, D12 = dt.date(2024, 1, 10), dt.date(2024, 1, 11), dt.date(2024, 1, 12)
EXISTING = [(1, D10, "utc"), (2, D11, "utc"), (3, D11, "kst"), (4, None, "utc")]
INCOMING = [(5, D11, "utc"), (6, D12, "utc"), (7, None, "utc")]


def ids(spark, table):
    return sorted(r["id"] for r in read_table(spark, table).select("id").collect())


def failing(df):
    return df.withColumn("id", F.when(F.col("id") > 0, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).cast("int"))


@pytest.fixture()
def tables(spark, lake_root):
    def make(partition_by=None, name="activity_d", fmt="parquet"):
        return LakeTable(lake_root, "shop", "mart", name, partition_by=partition_by, format=fmt)
    return make


def test_default_partitions_and_paths(lake_root):
    assert LakeTable(lake_root, "shop", "dl", "events").partitions == ("dt_utc",)
    assert LakeTable(lake_root, "shop", "mart", "activity_d").partitions == ("bdate",)
    assert LakeTable(lake_root, "shop", "dl", "activity_d").partitions == ("bdate",)
    aliased = LakeTable(lake_root, "shop", "mart", "activity_d a")
    assert aliased.name == "activity_d" and aliased.path.endswith("results/shop/mart/mart_activity_d/")
    assert LakeTable(lake_root, "shop", "mart", "activity_d", partition_by=()).partitions == ()


@pytest.mark.parametrize("runs", [1, 2])
def test_replace_days_keeps_other_days_and_replaces_null_day(spark, tables, runs):
    t = tables()
    replace_days(spark, spark.createDataFrame(EXISTING, SCHEMA), t)
    for _ in range(runs):
        replace_days(spark, spark.createDataFrame(INCOMING, SCHEMA), t)
    assert ids(spark, t) == [1, 5, 6, 7]


def test_replace_whole_days_with_two_levels(spark, tables):
    t = tables(partition_by=("bdate", "timezone_type"))
    replace_days(spark, spark.createDataFrame(EXISTING, SCHEMA), t)
    result = replace_days(spark, spark.createDataFrame(INCOMING, SCHEMA), t)
    assert ids(spark, t) == [1, 5, 6, 7]
    assert result.removed == (("2024-01-11", "kst"),)
    assert result.written == {("2024-01-11", "utc"), ("2024-01-12", "utc"), (None, "utc")}


def test_empty_frame_changes_nothing(spark, tables):
    t = tables()
    replace_days(spark, spark.createDataFrame(EXISTING, SCHEMA), t)
    replace_days(spark, spark.createDataFrame([], SCHEMA), t)
    assert ids(spark, t) == [1, 2, 3, 4]


@pytest.mark.parametrize("writer", ["replace_days", "replace_whole_days", "replace_table", "rebuild_table"])
def test_failed_write_keeps_the_old_table(spark, tables, writer):
    parts = {"replace_days": None, "replace_whole_days": ("bdate", "timezone_type"),
             "replace_table": (), "rebuild_table": None}[writer]
    t = tables(partition_by=parts)
    replace_days(spark, spark.createDataFrame(EXISTING, SCHEMA), t)
    bad = failing(spark.createDataFrame(INCOMING, SCHEMA))
    write = {"replace_days": replace_days, "replace_whole_days": replace_days,
             "replace_table": replace_table, "rebuild_table": rebuild_table}[writer]
    with pytest.raises(Exception):
        write(spark, bad, t)
    assert ids(spark, t) == [1, 2, 3, 4]


def test_rebuild_and_replace_table(spark, tables):
    t = tables()
    replace_days(spark, spark.createDataFrame(EXISTING, SCHEMA), t)
    rebuild_table(spark, spark.createDataFrame(INCOMING, SCHEMA), t)
    assert ids(spark, t) == [5, 6, 7]
    u = tables(partition_by=(), name="flat")
    replace_table(spark, spark.createDataFrame(EXISTING, SCHEMA), u)
    replace_table(spark, spark.createDataFrame(INCOMING, SCHEMA), u)
    assert ids(spark, u) == [5, 6, 7]


def test_rebuild_may_read_its_own_target(spark, tables):
    t = tables(partition_by=(), name="self_read")
    replace_table(spark, spark.createDataFrame(EXISTING, SCHEMA), t)
    own = read_table(spark, t).withColumn("id", F.col("id") + 10)
    replace_table(spark, own, t)
    assert ids(spark, t) == [11, 12, 13, 14]


def test_append_duplicates_on_rerun_and_keeps_explicit_partitions(spark, tables):
    t = tables(partition_by=("timezone_type",))
    append(spark, spark.createDataFrame(EXISTING, SCHEMA), t)
    append(spark, spark.createDataFrame(INCOMING, SCHEMA), t)
    append(spark, spark.createDataFrame(INCOMING, SCHEMA), t)
    assert ids(spark, t) == [1, 2, 3, 4, 5, 5, 6, 6, 7, 7]
    assert os.path.isdir(t.path.replace("file:", "") + "timezone_type=kst")


# Made-up text for the round trip: blanks, quotes, commas, a newline, an ideographic
# space, decomposed Hangul, emoji, a backslash, and the empty string next to NULL.
ODD_TEXT = ["  padded  ", 'say "hi", ok', "line\nbreak", "　wide　", "가",
            "emoji \U0001F600", "back\\slash", "", None, "\t tab"]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "orc"])
def test_formats_round_trip_exactly(spark, lake_root, fmt):
    schema = "id int, memo string, amount decimal(12,2), ts timestamp_ntz, dt_utc date"
    rows = [(i, text, Decimal("1234567.89") if i % 2 else None,
             dt.datetime(2024, 3, 1, 12, 0, 0, 123456) if i % 3 else None, dt.date(2024, 3, 1 + i % 2))
            for i, text in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, schema)
    t = LakeTable(lake_root, "pay", "dl", f"odd_{fmt}", format=fmt)
    replace_days(spark, df, t)
    back = read_table(spark, t, df.schema)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])
    if fmt == "csv":
        first = next(p for p in os.popen(f"find {t.path.replace('file:', '')} -name '*.csv'").read().split())
        assert open(first).readline().startswith("id,memo,amount,ts")
