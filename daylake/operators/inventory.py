"""Reports over a listing of lake objects (bucket inventory): partitions and stale leaves.

Object keys look like `results/<schema>/<layer>/<layer>_<table>/[<col>=<value>/...]<file>`.
Markers (`_SUCCESS`, `<dir>_$folder$`) and `_temporary/` leftovers are not data files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.functions.paths import decode_partition_value

# Spark's output files are named part-<task>-<write job id>[-c<nnn> or .c<nnn>].<ext>; the
# id is shared by every file of one write.
_WRITE_ID = r"^part-\d+-([0-9A-Za-z-]+?)(?:[.-]c\d{3,})?(?:\..*)?$"


def data_files(objects: DataFrame) -> DataFrame:
    """Data files of lake tables, with their table and partition path parsed from the key."""
    parts = F.split("object_key", "/")
    n = F.size(parts)
    folder = parts.getItem(3)
    layer = parts.getItem(2)
    inner = F.slice(parts, 5, F.greatest(n - 5, F.lit(0)))
    hidden = F.exists(parts, lambda p: p.startswith("_"))
    files = objects.where(
        F.col("object_key").startswith("results/")
        & (n >= 5)
        & ~hidden
        & ~F.col("object_key").endswith("_$folder$")
        & folder.startswith(F.concat(layer, F.lit("_")))
    )
    return files.select(
        parts.getItem(1).alias("schema_name"),
        layer.alias("data_layer"),
        folder.substr(F.length(layer) + 2, F.length(folder)).alias("table_name"),
        F.array_join(inner, "/").alias("partition_path"),
        inner.alias("segments"),
        F.element_at(parts, -1).alias("file_name"),
        "size_bytes",
        "last_modified",
    )


def decoded_values(segments):
    """`['dt_utc=2024-03-01', 'action=web%3Akr']` -> `['2024-03-01', 'web:kr']` (NULL for the default)."""
    return F.transform(segments, lambda s: decode_partition_value(F.regexp_extract(s, r"^[^=]*=(.*)$", 1)))


def partition_inventory(objects: DataFrame) -> DataFrame:
    """Files, bytes and last write per table partition, with decoded partition values.

    Grouping happens on the raw partition path, so the decoding runs once per partition,
    not once per file.
    """
    files = data_files(objects)
    grouped = files.groupBy("schema_name", "data_layer", "table_name", "partition_path").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("last_modified").alias("last_modified"),
    )
    segments = F.when(F.col("partition_path") == "", F.array().cast("array<string>")) \
        .otherwise(F.split("partition_path", "/"))
    return grouped.select(
        "schema_name", "data_layer", "table_name", "partition_path",
        decoded_values(segments).alias("partition_values"),
        "files", "bytes", "last_modified",
    )


def small_file_partitions(objects: DataFrame, target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Partitions that compaction to files of `target_file_bytes` would shrink, with the
    number of files they would keep."""
    inv = partition_inventory(objects)
    keep = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes))).cast("long")
    return inv.select(
        "schema_name", "data_layer", "table_name", "partition_path", "files", "bytes",
        (F.col("bytes") / F.col("files")).cast("long").alias("mean_file_bytes"),
        keep.alias("compacted_files"),
    ).where(F.col("files") > F.col("compacted_files"))


def stale_sub_partitions(objects: DataFrame) -> DataFrame:
    """Leaves under a first-level partition that its latest write did not produce.

    For tables with two or more partition levels, the latest write of a first-level
    partition (a day) is the write id of its most recently modified file (the larger id on
    a tie); a leaf that holds no file of that write was left behind by an earlier load
    and would survive a leaf-only replace. Files are first folded to one row per (leaf, write), so the join
    with the per-day latest write carries leaves x writes rows, not files, however many
    files one day holds.
    """
    files = data_files(objects).where(F.size("segments") >= 2).select(
        "schema_name", "data_layer", "table_name",
        F.col("segments").getItem(0).alias("day_path"),
        "partition_path", "size_bytes", "last_modified",
        F.regexp_extract("file_name", _WRITE_ID, 1).alias("write_id"),
    )
    day_key = ["schema_name", "data_layer", "table_name", "day_path"]
    per_write = files.groupBy(*day_key, "partition_path", "write_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("last_modified").alias("last_modified"),
    )
    latest = per_write.groupBy(*day_key).agg(
        F.max_by("write_id", F.when(F.col("last_modified").isNotNull(),
                                    F.struct("last_modified", "write_id"))).alias("latest_write"),
        F.max("last_modified").alias("day_last_modified"),
    )
    leaves = per_write.join(latest, day_key).groupBy(*day_key, "partition_path").agg(
        F.sum("files").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.max("last_modified").alias("last_modified"),
        F.max(F.col("write_id") == F.col("latest_write")).alias("in_latest"),
        F.max("day_last_modified").alias("day_last_modified"),
    )
    return leaves.where(~F.col("in_latest")).select(
        *day_key, "partition_path", "files", "bytes", "last_modified", "day_last_modified",
    )
