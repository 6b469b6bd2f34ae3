"""The session catalog: registering lake tables, keeping their partitions in step with
storage, discovering tables from files, and reading them back by name.

Tables are registered as external tables (dropping one never deletes data) named
`<schema>.<layer>_<table>`, using whatever catalog the session is configured with.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daylake.functions.paths import partition_dir_value
from daylake.functions.time import column_type, window_condition
from daylake.model import DayWindow, LakeTable
from daylake.sinks.fs import LakeFS
from daylake.sinks.writers import PUBLISHES, is_published, read_options


def _quote(name: str) -> str:
    if "`" in name:
        return name
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the catalog database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table, or None when there is no such table."""
    if not spark.catalog.tableExists(name.replace("`", "")):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    return next((row["data_type"] for row in rows if row["col_name"] == "Location"), None)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The partition columns of a catalog table, in order."""
    return [c.name for c in spark.catalog.listColumns(name.replace("`", "")) if c.isPartition]


def sync_partitions(spark: SparkSession, name: str) -> bool:
    """Make partitions added or removed on storage visible; an unpartitioned table is skipped.

    Returns whether a repair ran. `SYNC PARTITIONS` both adds new directories and drops
    partitions whose storage is gone.
    """
    if not partition_columns(spark, name):
        return False
    spark.sql(f"MSCK REPAIR TABLE {_quote(name)} SYNC PARTITIONS")
    return True


def _ddl(schema: T.StructType, partitions: tuple[str, ...]) -> str:
    data = [f for f in schema.fields if f.name not in partitions]
    parts = [schema[c] for c in partitions]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)


def _sql_literal(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(partitions: tuple[str, ...], values: tuple) -> str:
    return "PARTITION (" + ", ".join(f"`{c}` = {'NULL' if v is None else _sql_literal(v)}" for c, v in zip(partitions, values)) + ")"


def _ensure_table(spark: SparkSession, name: str, path: str, fmt: str, schema: T.StructType | None,
                  options: dict | None, partitions: tuple[str, ...]) -> tuple[str, bool]:
    plain = name.replace("`", "")
    if "." in plain:
        ensure_database(spark, plain.split(".")[0])
    qualified = LakeFS(spark, path).qualify(path).rstrip("/")
    current = table_location(spark, name)
    if current is not None and (current.rstrip("/") == qualified or current.startswith(f"{qualified}/{PUBLISHES}/")):
        _add_columns(spark, plain, schema)
        return plain, False
    if current is not None:
        raise ValueError(f"{plain} is already registered at {current}; drop it or use another database")
    opts = read_options(fmt, options)
    if schema is not None:
        opt_sql = ", ".join(f"{_sql_literal(k)} = {_sql_literal(v)}" for k, v in opts.items())
        spark.sql(
            f"CREATE TABLE {_quote(plain)} ({_ddl(schema, partitions)}) USING {fmt}"
            + (f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitions)})" if partitions else "")
            + (f" OPTIONS ({opt_sql})" if opt_sql else "")
            + f" LOCATION {_sql_literal(qualified)}"
        )
    else:
        spark.catalog.createTable(plain, path=path, source=fmt, **opts)
    return plain, True


def _add_columns(spark: SparkSession, name: str, schema: T.StructType | None) -> None:
    """Add the columns that a registered table lacks; its older files read as NULL there."""
    known = {c.lower() for c in spark.table(name).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in (schema or ()) if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({', '.join(new)})")


def register_path(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict | None = None,
    partitions: tuple[str, ...] = (),
    written=None,
) -> str:
    """Register files at `path` as an external table `name` and bring its partitions up to date.

    With a schema, the table gets exactly those columns and the given partition columns.
    Without one, the schema and the partition columns are inferred from the files (a
    `yyyy-MM-dd` partition value comes back as a date). Columns that the schema adds to a
    registered table are added to it. A name that is registered at another location is
    refused, so no table is dropped and no reader of the name is moved to other files.

    `written` (a `WriteResult`) says which partitions a write produced and removed: those
    are added and dropped by name, so a daily load costs the catalog O(days written), not
    a listing of the table's whole history. A new registration, a whole-table rewrite or
    a NULL partition value falls back to a full sync.
    """
    plain, created = _ensure_table(spark, name, path, fmt, schema, options, partitions)
    cols = partition_columns(spark, plain)
    if cols:
        known = written is not None and not written.whole_table and tuple(cols) == tuple(partitions)
        values = set(written.written) | set(written.removed) if known else set()
        if created or not known or any(v is None for key in values for v in key):
            sync_partitions(spark, plain)
        else:
            add = sorted(written.written)
            for i in range(0, len(add), 500):
                specs = " ".join(_partition_spec(partitions, v) for v in add[i:i + 500])
                spark.sql(f"ALTER TABLE {_quote(plain)} ADD IF NOT EXISTS {specs}")
            if written.removed:
                specs = ", ".join(_partition_spec(partitions, v) for v in sorted(written.removed))
                spark.sql(f"ALTER TABLE {_quote(plain)} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(plain)
    return plain


def register_table(spark: SparkSession, table: LakeTable, schema: T.StructType | None = None,
                   written=None) -> str:
    """Register a lake table under `<schema>.<layer>_<table>` and bring its partitions up to date."""
    return register_path(spark, table.catalog_name, table.path, table.format, schema, dict(table.options),
                         table.partitions, written)


def ensure_table(spark: SparkSession, table: LakeTable, schema: T.StructType) -> bool:
    """Make the catalog entry of a lake table before it is written; returns whether it is new."""
    return _ensure_table(spark, table.catalog_name, table.path, table.format, schema, dict(table.options), table.partitions)[1]


def partition_values(spark: SparkSession, table: LakeTable) -> set[tuple]:
    """The partitions of a registered table as text, NULL as None; an unpartitioned table has the one `()`."""
    if not table.partitions:
        return {()}
    rows = spark.sql(f"SHOW PARTITIONS {table.catalog_name}").collect()
    return {tuple(partition_dir_value(part)[1] for part in row[0].split("/")) for row in rows}


def partition_location(spark: SparkSession, table: LakeTable, values: tuple) -> str:
    """The folder that a partition of a registered table is read from."""
    spec = _partition_spec(table.partitions, values) if values else ""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table.catalog_name} {spec}").collect()
    return next(row["data_type"] for row in rows if row["col_name"] == "Location")


def partition_folders(spark: SparkSession, table: LakeTable, names: Iterable[str], new: str | None = None) -> dict[tuple, tuple[str, str]]:
    """The path in a plain table (`dt_utc=2024-03-01`) and the folder of partitions, by their values.

    Those that a published table doesn't have yet are placed in the folder `new`.
    """
    known = partition_values(spark, table) if is_published(spark, table) else None
    values = {tuple(partition_dir_value(part)[1] for part in name.split("/")) if name else (): name for name in names}
    plain = (table.path if known is None or new is None else new).rstrip("/")
    return {key: (name, partition_location(spark, table, key) if key in (known or ()) else f"{plain}/{name}") for key, name in values.items()}


def _move(spark: SparkSession, table: LakeTable, folders: dict[tuple, str | None]) -> None:
    known = partition_values(spark, table)
    alter = f"ALTER TABLE {table.catalog_name}"
    new, gone = [], []
    for values, folder in folders.items():
        spec = _partition_spec(table.partitions, values) if values else ""
        if folder is None:
            gone += [spec] if values in known else []
        elif values in known:
            spark.sql(f"{alter} {spec} SET LOCATION {_sql_literal(folder)}")
        else:
            new.append(f"{spec} LOCATION {_sql_literal(folder)}")
    for i in range(0, len(new), 500):
        spark.sql(f"{alter} ADD IF NOT EXISTS {' '.join(new[i:i + 500])}")
    for i in range(0, len(gone), 500):
        spark.sql(f"{alter} DROP IF EXISTS {', '.join(gone[i:i + 500])}")
    spark.catalog.refreshTable(table.catalog_name)


def point_partitions(spark: SparkSession, table: LakeTable, folders: dict[tuple, str | None]) -> dict[tuple, str | None]:
    """Read partitions from other folders, or no longer (None); returns where each was read from before.

    No file is touched. If one partition can't be moved, all go back.
    """
    known = partition_values(spark, table)
    before = {values: partition_location(spark, table, values) if values in known else None for values in folders}
    try:
        _move(spark, table, folders)
    except BaseException:
        _move(spark, table, before)
        raise
    return before


def discover_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Create a catalog table from files alone, inferring schema and partitions."""
    return register_path(spark, name, path, fmt)


def read_window(spark: SparkSession, name: str, window: DayWindow, field: str = "dt_utc") -> DataFrame:
    """Rows of a registered table with `start <= field < end`; on a partition column the
    bound prunes partitions before any file is opened."""
    df = spark.table(name.replace("`", ""))
    return df.where(window_condition(df[field], column_type(df, field), window.start, window.end))
