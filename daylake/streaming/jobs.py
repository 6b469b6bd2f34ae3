"""Structured Streaming versions of the raw landing and the running daily totals.

* `land_stream` lands a stream of source rows in a raw table partitioned by UTC day,
  exactly once across restarts; late rows land under their own day. The table is made of
  plain files, so batch loads may replace its days between runs of the stream.
* `running_business_day_totals` keeps per (business day, zone) totals in the state
  store and rewrites only the updated (day, zone) partitions each micro-batch, so a
  replayed batch rewrites the same values.
* `latest_window_state` keeps a table of the latest outcome per ledger load window, into
  which each micro-batch merges the windows it updated; a replay merges the same values.

No watermark is used: state is one row per business day and zone (or per load window),
which grows with the calendar rather than with the data, and rows of any lateness
(even a device clock reset to 1970) must still count.
"""

from __future__ import annotations

import zlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.catalog import partition_folders, point_partitions, register_path
from daylake.model import LakeTable
from daylake.operators.days import both_zone_days, stamp
from daylake.operators.ledger import WINDOW_KEY
from daylake.sinks.fs import LakeFS
from daylake.sinks.writers import PUBLISHES, is_published, stage_files
from daylake.versions import LANDED

TOTALS = T.StructType([
    T.StructField("bdate", T.DateType()),
    T.StructField("timezone_type", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("purchase_amount", T.DecimalType(22, 2)),
])
LATEST = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("last_batch_ts", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.LongType()),
])


def source_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file source read as a stream: new files in the folder are picked up as they arrive.

    `path` is a folder, or a single file (then its folder is watched for that file name).
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if LakeFS(spark, path).is_file(path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).load(folder)
    return reader.load(path)


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


@contextmanager
def _adaptive_as_in(spark: SparkSession, batch: DataFrame):
    """Write a micro-batch with adaptive execution, if the session uses it.

    Spark turns it off for streams with state, whose partitions must stay as they are. What is written
    is dealt out after the state, and without it every partition of the state would write a file for every day.
    """
    conf, key = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(key)
    conf.set(key, spark.conf.get(key))
    try:
        yield
    finally:
        conf.set(key, before)


def _landing(spark: SparkSession, table: LakeTable, checkpoint: str):
    """Append each micro-batch to the table exactly once.

    A batch is first written whole under the checkpoint, then its files are moved into the table, to
    where the catalog reads each day from if days of it were published.
    A batch that is run again after a stop keeps what it had written, and moves only the files
    that are still there.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        staged = f"{checkpoint.rstrip('/')}/landed/{batch_id}"
        fs = LakeFS(spark, staged)
        if not fs.exists(f"{staged}/_SUCCESS"):
            with _adaptive_as_in(spark, batch):
                stage_files(batch, table, staged)
        names = list(fs.data_files(staged))
        landed = fs.qualify(f"{table.path}{PUBLISHES}/{LANDED}/{zlib.crc32(checkpoint.encode())}-{batch_id}")
        folders = partition_folders(spark, table, {name.rpartition("/")[0] for name in names}, landed)
        place = dict(folders.values())
        for name in names:
            folder, _, file = name.rpartition("/")
            fs.make_folder(place[folder])
            fs.rename(f"{staged}/{name}", f"{place[folder]}/{file}")
        if is_published(spark, table):
            point_partitions(spark, table, {values: folder for values, (_, folder) in folders.items()})
    return write


def land_stream(spark: SparkSession, rows: DataFrame, time_field: str, table: LakeTable,
                checkpoint: str, available_now: bool = True, register: bool = True):
    """Stamp each row with a time and append it under its own `dt_utc`, exactly once.

    The checkpoint has to be on the table's file system. Reload days of the table only while the
    stream is stopped, from the source rows that it has landed.
    """
    stamped = stamp(rows.where(F.col(time_field).isNotNull()), time_field)
    query = _run(stamped.writeStream.foreachBatch(_landing(spark, table, checkpoint)), checkpoint, available_now)
    if register and available_now and not is_published(spark, table):
        register_path(spark, table.catalog_name, table.path, table.format, stamped.schema,
                      partitions=table.partitions)
    return query


def land_once(spark: SparkSession, deliveries: DataFrame, time_field: str, key: str, table: LakeTable, late: LakeTable,
              checkpoint: str, hours: int = 24) -> None:
    """Land each key of a stream of repeated deliveries once, and report the copies that come late.

    A delivery (`delivered_at`) more than `hours` after its row arrived (`inserted_at`, both Unix seconds) is a late copy:
    it is appended to `late` and not landed. Keys are remembered for that long only, so the state is
    bounded by the deliveries of a few such spans. Deliveries have to come about in order, those of one batch in any.
    """
    is_late = F.col("delivered_at") > F.col("inserted_at") + hours * 3600
    timed = deliveries.where(F.col(time_field).isNotNull())
    columns = [name for name in deliveries.columns if name != "delivered_at"]
    first = (timed.where(~is_late).withColumn("delivered", F.timestamp_seconds("delivered_at"))
             .withWatermark("delivered", f"{hours} hours").dropDuplicatesWithinWatermark([key]).select(*columns))
    land_stream(spark, first, time_field, table, f"{checkpoint}/land")
    land_stream(spark, timed.where(is_late), time_field, late, f"{checkpoint}/late")


def business_day_totals(rows: DataFrame, time_field: str) -> DataFrame:
    """Streaming aggregate: events, purchases and purchase amount per business day and zone."""
    stamped = stamp(rows.where(F.col(time_field).isNotNull()).select(time_field, "amount"), time_field)
    zoned = both_zone_days(stamped.select("ts_utc", "amount"))
    return zoned.groupBy("bdate", "timezone_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("amount").alias("purchases"),
        F.sum("amount").cast(T.DecimalType(22, 2)).alias("purchase_amount"),
    )


def _replace_leaves(path: str, parts: tuple[str, ...]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*parts).parquet(path)
    return write


def running_business_day_totals(rows: DataFrame, time_field: str, path: str, checkpoint: str,
                                available_now: bool = True):
    """Keep the totals table at `path` (partitioned by bdate, timezone_type) current."""
    totals = business_day_totals(rows, time_field)
    writer = totals.writeStream.outputMode("update") \
        .foreachBatch(_replace_leaves(path, ("bdate", "timezone_type")))
    return _run(writer, checkpoint, available_now)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the business-day totals table that `running_business_day_totals` keeps."""
    return spark.read.schema(TOTALS).option("basePath", path).parquet(path).select(*TOTALS.fieldNames())


def window_state(ledger: DataFrame) -> DataFrame:
    """Streaming aggregate: latest attempt and attempt count per load window."""
    order = F.struct(F.col("batch_ts"), (F.col("status") == 0).alias("failed_last"), F.col("status"))
    return ledger.groupBy(*WINDOW_KEY).agg(
        F.max(order).alias("latest"), F.count(F.lit(1)).alias("attempts"),
    ).select(
        *WINDOW_KEY,
        F.col("latest.batch_ts").alias("last_batch_ts"),
        F.col("latest.status").cast("int").alias("status"),
        "attempts",
    )


def _newest(states: DataFrame) -> DataFrame:
    """The entry of each load window with the most attempts, which only grow (NULL start dates group together)."""
    value = F.struct(*[F.col(c) for c in LATEST.fieldNames()])
    newest = states.groupBy(*WINDOW_KEY).agg(F.max_by(value, "attempts").alias("v"))
    return newest.select(*[F.col(f"v.{c}").cast(LATEST[c].dataType).alias(c) for c in LATEST.fieldNames()])


def _merge_states(spark: SparkSession, path: str):
    """Merge each micro-batch's windows into the table, which has one row per load window and so stays small."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if LakeFS(spark, path).exists(path):
            batch = batch.unionByName(read_latest_state(batch.sparkSession, path))
        _newest(batch).repartition("schema_name").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("schema_name").parquet(path)
    return write


def latest_window_state(ledger: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep one row per load window with its latest outcome at `path`, by schema; see `read_latest_state`."""
    writer = window_state(ledger).writeStream.outputMode("update").foreachBatch(_merge_states(ledger.sparkSession, path))
    return _run(writer, checkpoint, available_now)


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    """The latest outcome of each load window."""
    return _newest(spark.read.schema(LATEST).option("basePath", path).parquet(path))
