"""Writing frames into lake tables, safely rerunnable.

Four write modes, named for what they do:

* `replace_days` - each partition day present in the frame replaces that day of the
  table; other days keep their rows. A rerun or an overlapping backfill is idempotent.
  An empty frame changes nothing; a failed write changes nothing (Spark's dynamic
  partition overwrite stages files and moves them only on job commit). With two or more
  partition levels the whole day is replaced: leaves under a touched day that the write
  did not produce are removed after the commit.
* `replace_table` - an unpartitioned table is replaced whole.
* `rebuild_table` - a partitioned table is replaced whole; days absent from the frame go.
  Both whole-table modes write a hidden sibling first and swap it in only after the
  write succeeded, so a failure leaves the old table, and a frame that reads its own
  target still sees the old rows.
* `append` - rows are added, nothing is deleted (a rerun duplicates).

Every mode is one pass over the input. Partitioned writes are preceded by a
`rebalance` hint on the partition columns so that adaptive execution writes a few
well-sized files per day and splits a hot day across tasks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.functions.paths import DEFAULT_PARTITION_NAME, partition_dir_value
from daylake.model import LakeTable
from daylake.sinks.fs import LakeFS

# Writer and reader options per format, chosen so values round-trip exactly: CSV gets a
# header, no blank trimming and RFC 4180 quoting; CSV and JSON keep microseconds.
_TS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TS_LTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
WRITE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _TS_NTZ,
        "timestampFormat": _TS_LTZ,
        "dateFormat": "yyyy-MM-dd",
    },
    "json": {"timestampNTZFormat": _TS_NTZ, "timestampFormat": _TS_LTZ, "dateFormat": "yyyy-MM-dd"},
}
# On read, an unquoted empty CSV field is NULL and a quoted one ("") is the empty string;
# the parser tells them apart only if the NULL marker differs from the empty string.
CSV_NULL_MARKER = "\u0000"
READ_OPTIONS = {
    "csv": dict(WRITE_OPTIONS["csv"], multiLine="true", nullValue=CSV_NULL_MARKER, mode="FAILFAST"),
    "json": dict(WRITE_OPTIONS["json"], mode="FAILFAST"),
}

#: Folder in a table's own that holds its published versions; the catalog says which partition is read from where.
PUBLISHES = "_publishes"

MODES = ("replace_days", "replace_table", "rebuild_table", "append", "ignore", "error")


def write_options(fmt: str, extra: dict | None = None) -> dict:
    opts = dict(WRITE_OPTIONS.get(fmt, {}))
    opts.update(extra or {})
    return opts


def read_options(fmt: str, extra: dict | None = None) -> dict:
    opts = dict(READ_OPTIONS.get(fmt, {}))
    opts.update(extra or {})
    return opts


def _prepared(df: DataFrame, parts: tuple[str, ...], rebalance: bool) -> DataFrame:
    missing = [c for c in parts if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns {missing} are not in the frame")
    return df.hint("rebalance", *parts) if (parts and rebalance) else df


def is_published(spark: SparkSession, table: LakeTable) -> bool:
    """Whether the table has published versions, so that only its catalog entry tells which files count."""
    return LakeFS(spark, table.path).exists(table.path + PUBLISHES)


def _in_place(spark: SparkSession, table: LakeTable) -> None:
    if is_published(spark, table):
        raise ValueError(f"{table.catalog_name} is published in versions; write it with daylake.publish")


def _writer(df: DataFrame, table: LakeTable, parts: tuple[str, ...], options: dict | None):
    w = df.write.format(table.format).options(**write_options(table.format, dict(table.options)))
    w = w.options(**(options or {}))
    return w.partitionBy(*parts) if parts else w


def _leaf_key(values) -> tuple:
    return tuple(None if v is None or v == "" else v for v in values)


@dataclass(frozen=True)
class WriteResult:
    """What a write changed, for keeping the catalog in step without relisting the table.

    `written` holds the partition values (as text, NULL as None) the write produced, or is
    None when the whole table was replaced; `removed` holds leaves a whole-day replace
    deleted because the write did not produce them.
    """

    written: frozenset | None = None
    removed: tuple = ()

    @property
    def whole_table(self) -> bool:
        return self.written is None


def _observed(df: DataFrame, parts: tuple[str, ...]):
    """The frame with its partition tuples gathered during the write itself.

    Their number is the number of partitions written, which the write commit tracks anyway.
    The observation sits above the rebalance so it is kept even when the frame is empty.
    """
    observation = Observation(f"partitions_{uuid.uuid4().hex}")
    leaf = F.struct(*[F.col(c).cast(T.StringType()).alias(c) for c in parts])
    return df.observe(observation, F.collect_set(leaf).alias("leaves")), observation


def _written(observation) -> frozenset:
    return frozenset(_leaf_key(tuple(r)) for r in (observation.get.get("leaves") or []))


def _stale_leaves(fs: LakeFS, root: str, parts: tuple[str, ...], written: frozenset) -> list[tuple[str, tuple]]:
    """Leaf directories (path, values) under each touched first-level partition that the
    write did not produce."""
    touched = {w[0] for w in written}
    stale = []

    def walk(path: str, depth: int, prefix: tuple):
        for name in fs.list_dirs(path):
            col, value = partition_dir_value(name)
            if col != parts[depth]:
                continue
            key = prefix + (value,)
            child = f"{path.rstrip('/')}/{name}"
            if depth + 1 == len(parts):
                if _leaf_key(key) not in written:
                    stale.append((child, _leaf_key(key)))
            else:
                walk(child, depth + 1, key)

    for name in fs.list_dirs(root):
        col, value = partition_dir_value(name)
        if col == parts[0] and value in touched:
            walk(f"{root.rstrip('/')}/{name}", 1, (value,))
    return stale


def replace_days(spark: SparkSession, df: DataFrame, table: LakeTable,
                 options: dict | None = None, rebalance: bool = True) -> WriteResult:
    """Replace the days present in `df`; with two or more levels, whole days are replaced."""
    parts = table.partitions
    if not parts:
        return replace_table(spark, df, table, options)
    _in_place(spark, table)
    prepared, observation = _observed(_prepared(df, parts, rebalance), parts)
    (
        _writer(prepared, table, parts, options)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .save(table.path)
    )
    written = _written(observation)
    if len(parts) == 1 or not written:
        return WriteResult(written)
    fs = LakeFS(spark, table.path)
    stale = _stale_leaves(fs, table.path, parts, written)
    for path, _ in stale:
        fs.delete(path)
    return WriteResult(written, tuple(key for _, key in stale))


def _swap_in(spark: SparkSession, df: DataFrame, table: LakeTable, parts: tuple[str, ...],
             options: dict | None, rebalance: bool) -> WriteResult:
    """Write a hidden sibling of the table, then move it into place."""
    _in_place(spark, table)
    target = table.path.rstrip("/")
    parent, _, name = target.rpartition("/")
    token = uuid.uuid4().hex
    staged = f"{parent}/.{name}.staged-{token}"
    replaced = f"{parent}/.{name}.replaced-{token}"
    fs = LakeFS(spark, target)
    try:
        _writer(_prepared(df, parts, rebalance), table, parts, options).mode("errorifexists").save(staged)
    except BaseException:
        fs.delete(staged)
        raise
    had_old = fs.exists(target)
    if had_old:
        fs.rename(target, replaced)
    try:
        fs.rename(staged, target)
    except Exception:
        if had_old:
            fs.rename(replaced, target)
        raise
    if had_old:
        fs.delete(replaced)
    return WriteResult(None)


def replace_table(spark: SparkSession, df: DataFrame, table: LakeTable,
                  options: dict | None = None) -> WriteResult:
    """Replace an unpartitioned table whole (the frame is written first, then swapped in)."""
    return _swap_in(spark, df, table, (), options, rebalance=False)


def rebuild_table(spark: SparkSession, df: DataFrame, table: LakeTable,
                  options: dict | None = None, rebalance: bool = True) -> WriteResult:
    """Replace a partitioned table whole; days absent from the frame disappear."""
    return _swap_in(spark, df, table, table.partitions, options, rebalance)


def append(spark: SparkSession, df: DataFrame, table: LakeTable,
           options: dict | None = None, rebalance: bool = True) -> WriteResult:
    """Add rows; nothing is deleted. An explicit partition list is used as given."""
    _in_place(spark, table)
    parts = table.partitions
    if not parts:
        _writer(df, table, parts, options).mode("append").save(table.path)
        return WriteResult(None)
    prepared, observation = _observed(_prepared(df, parts, rebalance), parts)
    _writer(prepared, table, parts, options).mode("append").save(table.path)
    return WriteResult(_written(observation))


def empty_days(spark: SparkSession, table: LakeTable, schema: T.StructType, days) -> WriteResult:
    """Leave no row in the given days of a table partitioned by day: each that exists is overwritten by an empty file."""
    (column,), fs, emptied = table.partitions, LakeFS(spark, table.path), []
    for day in sorted(days):
        folder = f"{table.path}{column}={day}"
        if fs.exists(folder):
            none = spark.createDataFrame([], schema).drop(column)
            none.write.format(table.format).options(**write_options(table.format, dict(table.options))).mode("overwrite").save(folder)
            emptied.append((str(day),))
    return WriteResult(frozenset(), tuple(emptied))


def stage_files(df: DataFrame, table: LakeTable, path: str, options: dict | None = None, rebalance: bool = True) -> None:
    """Write a frame as files of the table at another path; a `_SUCCESS` file there says that all are written."""
    _writer(_prepared(df, table.partitions, rebalance), table, table.partitions, options).mode("overwrite") \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)


def write_new(spark: SparkSession, df: DataFrame, table: LakeTable, mode: str,
              options: dict | None = None) -> WriteResult:
    """Write a table only where none exists: `ignore` leaves an existing one as it is, `error` refuses."""
    if mode == "ignore" and LakeFS(spark, table.path).exists(table.path):
        return WriteResult(frozenset())
    _writer(_prepared(df, table.partitions, True), table, table.partitions, options).mode("errorifexists").save(table.path)
    return WriteResult(None)


def write_table(spark: SparkSession, df: DataFrame, table: LakeTable, mode: str = "replace_days",
                options: dict | None = None) -> WriteResult:
    """Dispatch on the write mode; `replace_days` on an unpartitioned table replaces it whole."""
    if mode == "replace_days":
        return replace_days(spark, df, table, options)
    if mode == "replace_table":
        return replace_table(spark, df, table, options)
    if mode == "rebuild_table":
        if table.partitions:
            return rebuild_table(spark, df, table, options)
        return replace_table(spark, df, table, options)
    if mode == "append":
        return append(spark, df, table, options)
    if mode in ("ignore", "error"):
        return write_new(spark, df, table, mode, options)
    raise ValueError(f"unknown write mode {mode!r}; use one of {MODES}")


def read_files(spark: SparkSession, table: LakeTable, path: str, schema: T.StructType | None = None,
               options: dict | None = None) -> DataFrame:
    """Read files in a table's format and layout from any folder."""
    reader = spark.read.format(table.format).options(**read_options(table.format, dict(table.options)))
    reader = reader.options(**(options or {}))
    if table.partitions:
        reader = reader.option("basePath", path)
    return reader.load(path) if schema is None else reader.schema(schema).load(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, table: LakeTable, schema: T.StructType | None = None,
               options: dict | None = None) -> DataFrame:
    """Read a lake table, by name if it is published in versions, else from storage.

    With a schema, columns come back in its order (and a table never written reads as empty).
    """
    if is_published(spark, table):
        rows = spark.table(table.catalog_name)
        return rows if schema is None else rows.select(*schema.fieldNames())
    if schema is not None and not LakeFS(spark, table.path).exists(table.path):
        return spark.createDataFrame([], schema)
    return read_files(spark, table, table.path, schema, options)


__all__ = [
    "DEFAULT_PARTITION_NAME", "MODES", "PUBLISHES", "WriteResult", "append", "is_published", "read_files", "read_options",
    "read_table", "rebuild_table", "replace_days", "replace_table", "write_options", "write_table",
]
