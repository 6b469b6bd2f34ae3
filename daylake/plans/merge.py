"""Merging changes and deletions into a table by key, in whatever order they come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.model import DayWindow, LakeTable
from daylake.publish import Ledger, recorded
from daylake.sinks.writers import read_table
from daylake.versions import write_version


def merge_changes(spark: SparkSession, changes: DataFrame, table: LakeTable, key: str, window: DayWindow, ledger: Ledger,
                  clock: dt.datetime | None = None) -> None:
    """Keep each key's change with the highest `version`; repeated and older changes alter nothing.

    `changes` has the table's columns with `version`, and `deleted` for deletions. These stay in the table as
    marked rows, so that an older change can't bring a row back; `current_rows` leaves them out. Only
    days with changes are read and rewritten; a key's day must be the same in all its changes.
    """
    (column,) = table.partitions
    with recorded(spark, table, window, ledger, clock) as undo:
        # The number of days is bounded by the calendar.
        days = [row[0] for row in changes.select(column).distinct().collect()]
        held = read_table(spark, table, changes.schema)
        rows = held.where(F.col(column).isin(days)).unionByName(changes)
        newest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "version").alias("row")).select("row.*")
        undo.callback(write_version(spark, newest, table))


def current_rows(spark: SparkSession, table: LakeTable) -> DataFrame:
    """The rows of a merged table that aren't deleted, without the marks of the merge."""
    return read_table(spark, table).where("NOT deleted").drop("version", "deleted")
