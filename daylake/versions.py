"""Published versions of a table: a write makes new files, and the catalog then reads these instead.

Each write has a folder of its own below the table's. Once its files are whole and checked, the
catalog reads the partitions it holds from there. No file is copied, moved or deleted, so readers
that have begun go on with the old files, and a write can be taken back. A day changes at once in a table
partitioned by day; further partition levels change one after the other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daylake.catalog import ensure_table, partition_location, partition_values, point_partitions, sync_partitions
from daylake.functions.paths import partition_dir_value
from daylake.model import LakeTable
from daylake.sinks.fs import LakeFS
from daylake.sinks.writers import PUBLISHES, read_files, stage_files

#: Folders of empty folders, beside the versions: those that succeeded, those taken back, and the days that each took away.
_DONE, _UNDONE, _GONE = "_done", "_undone", "_gone"
#: Beside the versions too: days that a stream was the first to write, by batch.
LANDED = "_landed"
#: An empty folder in a partition folder whose rows were cleared.
_CLEARED = "_cleared"


def _folders(fs: LakeFS, root: str, partitions: tuple[str, ...]) -> dict[tuple, str]:
    """The partition folders below a folder, by their values; an unpartitioned table has the folder itself."""
    found = {(): root.rstrip("/")}
    for column in partitions:
        found = {(*values, value): f"{folder}/{name}" for values, folder in found.items() for name in fs.list_dirs(folder)
                 for key, value in [partition_dir_value(name)] if key == column}
    return found


@dataclass(frozen=True)
class Version:
    """One write of a table: its number from 1, and the folder with its files."""

    number: int
    name: str

    @property
    def whole(self) -> bool:
        return self.name.split("-")[1] == "whole"


def _root(spark: SparkSession, table: LakeTable) -> tuple[LakeFS, str]:
    fs = LakeFS(spark, table.path)
    return fs, fs.qualify(table.path + PUBLISHES)


def versions(spark: SparkSession, table: LakeTable) -> list[Version]:
    """The writes that count, in order: neither failed nor taken back."""
    fs, root = _root(spark, table)
    standing = set(fs.list_dirs(f"{root}/{_DONE}")) - set(fs.list_dirs(f"{root}/{_UNDONE}"))
    return [Version(int(name.split("-")[0]), name) for name in sorted(standing)]


def write_version(spark: SparkSession, df: DataFrame, table: LakeTable, mode: str = "replace_days", schema: T.StructType | None = None,
                  options: dict | None = None, check: Callable[[DataFrame], None] | None = None, emptied: Iterable = (),
                  rebalance: bool = True) -> Callable[[], None]:
    """Write rows and let the table's name read them; returns what takes the write back.

    `replace_days` replaces the days in the frame and takes away those in `emptied`; `rebuild_table` and
    `replace_table` replace the whole table, as does any write of an unpartitioned one. `check` gets the written rows before anybody
    reads them. If anything fails, the table reads as before.
    """
    if mode not in ("replace_days", "rebuild_table", "replace_table"):
        raise ValueError(f"no version can be written by {mode!r}")
    whole = mode != "replace_days" or not table.partitions
    schema = schema or df.schema
    fs, root = _root(spark, table)
    if ensure_table(spark, table, schema) and fs.exists(table.path):
        sync_partitions(spark, table.catalog_name)
    number = 1 + max((int(name.split("-")[0]) for name in fs.list_dirs(root)), default=0)
    name = f"{number:06d}-{'whole' if whole else 'days'}-{uuid.uuid4().hex[:12]}"
    path = f"{root}/{name}"
    try:
        stage_files(df, table, path, options, rebalance)
        if check is not None:
            check(read_files(spark, table, path, schema))
    except BaseException:
        fs.delete(path)
        raise
    new = _folders(fs, path, table.partitions)
    days = {values[0] for values in new if values} | {str(day) for day in emptied}
    for day in days - {values[0] for values in new if values}:
        fs.make_folder(f"{root}/{_GONE}/{name}/{day}")
    old = {values: None for values in partition_values(spark, table) if whole or values[0] in days}
    before = point_partitions(spark, table, old | new)

    def take_back() -> None:
        point_partitions(spark, table, before)
        fs.make_folder(f"{root}/{_UNDONE}/{name}")

    try:
        fs.make_folder(f"{root}/{_DONE}/{name}")
    except BaseException:
        take_back()
        raise
    return take_back


def _current(spark: SparkSession, table: LakeTable, standing: list[Version]) -> dict[tuple, str]:
    """Where each partition is read from after some writes, in order, on top of plain and streamed files."""
    fs, root = _root(spark, table)
    folders = _folders(fs, fs.qualify(table.path), table.partitions)
    for name in fs.list_dirs(f"{root}/{LANDED}"):
        folders |= _folders(fs, f"{root}/{LANDED}/{name}", table.partitions)
    for version in standing:
        new = _folders(fs, f"{root}/{version.name}", table.partitions)
        days = {values[0] for values in new if values} | set(fs.list_dirs(f"{root}/{_GONE}/{version.name}"))
        folders = {values: folder for values, folder in folders.items() if not version.whole and values[0] not in days} | new
    return folders


def undo_publish(spark: SparkSession, table: LakeTable, number: int) -> None:
    """Take back one write, keeping all others: each of its days shows the latest other write.

    Days that a later write replaced stay as they are. Nothing is read from the source again. A write that was taken back
    before, or never succeeded, changes nothing; if this fails, the table stays as it was.
    """
    (fs, root), standing = _root(spark, table), versions(spark, table)
    undone = next((version for version in standing if version.number == number), None)
    if undone is None:
        return
    now, then = (_current(spark, table, some) for some in (standing, [version for version in standing if version is not undone]))
    moved = {values: then.get(values) for values in now.keys() | then.keys() if now.get(values) != then.get(values)}
    lost = [values for values, folder in moved.items() if folder and fs.exists(f"{folder}/{_CLEARED}")]
    if lost:
        raise ValueError(f"the earlier rows of {sorted(lost)} were cleared")
    point_partitions(spark, table, moved)
    fs.make_folder(f"{root}/{_UNDONE}/{undone.name}")


def restore_entry(spark: SparkSession, table: LakeTable, schema: T.StructType) -> None:
    """Make the catalog entry of a table anew from its files, as after the loss of the catalog."""
    ensure_table(spark, table, schema)
    folders = _current(spark, table, versions(spark, table))
    point_partitions(spark, table, {values: None for values in partition_values(spark, table) if values} | folders)


def unused_folders(spark: SparkSession, table: LakeTable) -> list[str]:
    """Partition folders with files that the table's name doesn't read: replaced, failed or taken back."""
    fs, root = _root(spark, table)
    every = set(_folders(fs, fs.qualify(table.path), table.partitions).values()) if table.partitions else set()
    for name in fs.list_dirs(root):
        every |= set(_folders(fs, f"{root}/{name}", table.partitions).values())
    used = {fs.qualify(partition_location(spark, table, values)) for values in partition_values(spark, table)}
    return sorted(folder for folder in every - used if not fs.exists(f"{folder}/{_CLEARED}"))


def clear_unused(spark: SparkSession, table: LakeTable, schema: T.StructType) -> int:
    """Overwrite the rows that the table no longer reads by empty files; returns in how many folders.

    For data that has to go for good. Writes can't be taken back to cleared rows, and readers that began
    before those rows were replaced fail.
    """
    fs, folders = LakeFS(spark, table.path), unused_folders(spark, table)
    none = spark.createDataFrame([], schema).drop(*table.partitions)
    for folder in folders:
        none.write.format(table.format).mode("overwrite").save(folder)
        fs.make_folder(f"{folder}/{_CLEARED}")
    return len(folders)
