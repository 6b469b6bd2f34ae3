"""Versions of a published table: failures at every step, undoing, rebuilding the catalog entry and clearing."""

import datetime as dt
from unittest import mock

import pytest
from pyspark.sql import functions as F

from daylake import versions
from daylake.model import DayWindow
from daylake.plans.raw import run_lake
from daylake.publish import Ledger, publish
from daylake.sinks.writers import append, read_table, replace_days
from daylake.versions import clear_unused, restore_entry, undo_publish, unused_folders, write_version

WINDOW = DayWindow.of("2024-03-01", "2024-03-04")
SCHEMA = "id long, dt_utc date, kind string"


def frame(spark, tag, *keys):
    """Rows made up for the test, from (day of March or None, kind)."""
    return spark.createDataFrame([(tag, None if day is None else dt.date(2024, 3, day), kind) for day, kind in keys], SCHEMA)


def content(spark, table):
    return sorted(((r.id, r.dt_utc and r.dt_utc.day, r.kind) for r in spark.table(table.catalog_name).collect()), key=str)


def fail(*_, **__):
    raise RuntimeError("injected")


@pytest.mark.parametrize("parts, mode, after", [
    (("dt_utc",), "replace_days", [(1, 1, "a"), (2, 2, "a"), (2, 3, "a")]),
    (("dt_utc", "kind"), "replace_days", [(1, 1, "a"), (2, 2, "a"), (2, 3, "a")]),
    (("dt_utc",), "rebuild_table", [(2, 2, "a"), (2, 3, "a")]),
    ((), "replace_table", [(2, 2, "a"), (2, 3, "a")])])
def test_a_failure_at_any_step_leaves_the_old_rows(spark, parts, mode, after):
    lake = run_lake(spark, "steps")
    table = lake.table("shop", "dl", "t", partition_by=parts)
    old = [(1, 1, "a"), (1, 2, "b")]
    publish(spark, frame(spark, 1, (1, "a"), (2, "b")), table, WINDOW, lake.ledger, mode)
    new = frame(spark, 2, (2, "a"), (3, "a"))
    broken = new.withColumn("id", F.when(F.col("dt_utc") == "2024-03-03", F.raise_error(F.lit("injected"))).otherwise(F.col("id")).cast("long"))
    move, record, moves = versions.point_partitions.__globals__["_move"], Ledger.record, []

    def move_partly(spark, table, folders):
        moves.append(1)
        move(spark, table, dict(list(folders.items())[:1]) if len(moves) == 1 else folders)
        if len(moves) == 1:
            fail()

    def no_success(self, spark, job, status, clock=None):
        fail() if status else record(self, spark, job, status, clock)

    steps = {"write": (broken, {}, ()), "check": (new, {"check": fail}, ()),
             "register": (new, {}, ("daylake.catalog._move", move_partly)), "ledger": (new, {}, ("daylake.publish.Ledger.record", no_success))}
    for rows, more, patched in steps.values():
        with pytest.raises(Exception, match="injected") as caught, mock.patch(*patched) if patched else mock.MagicMock():
            publish(spark, rows, table, WINDOW, lake.ledger, mode, **more)
        assert not getattr(caught.value, "__notes__", None)
        assert content(spark, table) == old
    assert sorted(r.status for r in lake.ledger.read(spark).collect()) == [0, 0, 0, 0, 1]
    publish(spark, new, table, WINDOW, lake.ledger, mode)
    assert content(spark, table) == after


def test_one_write_is_taken_back_and_all_others_stay(spark):
    table = run_lake(spark, "undo").table("shop", "dl", "t", partition_by=("dt_utc", "kind"))
    replace_days(spark, frame(spark, 0, (9, "plain"), (5, "plain")), table)
    write_version(spark, frame(spark, 1, (1, "a"), (2, "x/y"), (3, None), (None, "b")), table)
    write_version(spark, frame(spark, 2, (2, "b"), (3, None), (4, "a"), (None, "b"), (5, "new")), table, emptied=[dt.date(2024, 3, 1)])
    write_version(spark, frame(spark, 3, (3, "c")), table)
    assert content(spark, table) == sorted([(0, 9, "plain"), (2, 2, "b"), (3, 3, "c"), (2, 4, "a"), (2, None, "b"), (2, 5, "new")], key=str)
    with mock.patch("daylake.versions.point_partitions", fail), pytest.raises(RuntimeError):
        undo_publish(spark, table, 2)
    rest = sorted([(0, 9, "plain"), (0, 5, "plain"), (1, 1, "a"), (1, 2, "x/y"), (3, 3, "c"), (1, None, "b")], key=str)
    for _ in range(2):
        undo_publish(spark, table, 2)
        assert content(spark, table) == rest
    spark.sql(f"DROP TABLE {table.catalog_name}")
    restore_entry(spark, table, frame(spark, 0).schema)
    assert content(spark, table) == rest


def test_a_rebuild_is_taken_back(spark):
    for parts in ((), ("dt_utc",)):
        table = run_lake(spark, "undo").table("shop", "dl", "t", partition_by=parts)
        write_version(spark, frame(spark, 1, (1, "a"), (2, "a")), table)
        write_version(spark, frame(spark, 2, (3, "a")), table, "rebuild_table")
        undo_publish(spark, table, 2)
        assert content(spark, table) == [(1, 1, "a"), (1, 2, "a")]


def test_cleared_rows_are_gone_and_cannot_come_back(spark):
    for parts in ((), ("dt_utc",)):
        table = run_lake(spark, "clear").table("shop", "dl", "t", partition_by=parts)
        for tag in (1, 2):
            write_version(spark, frame(spark, tag, (1, "a")), table)
        (old,) = unused_folders(spark, table)
        assert clear_unused(spark, table, frame(spark, 0).schema) == 1 and unused_folders(spark, table) == []
        assert spark.read.parquet(old).count() == 0 and content(spark, table) == [(2, 1, "a")]
        with pytest.raises(ValueError, match="cleared"):
            undo_publish(spark, table, 2)


def test_plain_writes_to_a_published_table_are_refused(spark):
    table = run_lake(spark, "mixed").table("shop", "dl", "t")
    write_version(spark, frame(spark, 1, (1, "a")), table)
    for write in (append, replace_days):
        with pytest.raises(ValueError, match="published in versions"):
            write(spark, frame(spark, 2, (1, "a")), table)
    assert read_table(spark, table).count() == 1
