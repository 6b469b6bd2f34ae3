"""Compare the status ledger with the files of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.operators.inventory import data_files

_TABLE = ["schema_name", "table_name"]


def ledger_file_differences(outcomes: DataFrame, objects: DataFrame) -> DataFrame:
    """Days recorded as loaded that have no files, and days with files that no successful load covers.

    `outcomes` are typed ledger rows, `objects` a listing of the lake. Only tables that the ledger loads by
    day count; a table with files directly in its folder isn't kept by day and is left out. A file's day is
    the value of its first partition column; files whose value isn't a day are ignored. Files are counted
    per day before they meet the ledger, so neither side grows with the number of files.
    """
    files = data_files(objects).withColumn("column", F.get(F.filter("segments", lambda s: F.contains(s, F.lit("="))), F.lit(0)))
    by_day = outcomes.where("start_date IS NOT NULL")
    unpartitioned = files.where(F.size("segments") == 0).select(*_TABLE).distinct()
    tables = by_day.select(*_TABLE).distinct().join(unpartitioned, _TABLE, "left_anti")

    value = F.regexp_extract("column", r"^[^=]*=(\d{4}-\d{2}-\d{2})$", 1)
    held = files.select(*_TABLE, F.try_to_date(value, "yyyy-MM-dd").alias("day")).where("day IS NOT NULL") \
        .groupBy(*_TABLE, "day").agg(F.count("*").alias("files"))
    loaded = by_day.where("status = 1 AND start_date < end_date").select(*_TABLE, "start_date", "end_date").distinct() \
        .select(*_TABLE, F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("day")).distinct().withColumn("loaded", F.lit(True))
    differing = loaded.join(held, [*_TABLE, "day"], "full").where("loaded IS NULL OR files IS NULL")
    return differing.join(tables, _TABLE, "left_semi").select(
        *_TABLE, "day", F.when(F.col("files").isNull(), "no_files").otherwise("not_loaded").alias("problem"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"))
