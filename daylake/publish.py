"""Status ledger and audited publishing.

The ledger is an append-only, typed table of load outcomes partitioned by the run's
day. `publish` writes a new version of a table's days, checks it, lets the catalog read it and
then records one success row. On any failure the old rows are read again, one failure row is
recorded and the original error is re-raised, so a publish never records both outcomes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daylake.model import DayWindow, JobInfo, LakeTable, as_date, split_table_name
from daylake.sources.schemas import LEDGER
from daylake.versions import write_version


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Ledger:
    """The status ledger at `path` (Parquet, partitioned by `batch_bdate`)."""

    path: str

    @classmethod
    def under(cls, root: str) -> "Ledger":
        return cls(root.rstrip("/") + "/etl_status/")

    def outcome_frame(self, spark: SparkSession, jobs: JobInfo | list[JobInfo], status: int,
                      clock: dt.datetime | None = None) -> DataFrame:
        clock = clock or utc_now()
        rows = [(
            job.schema_name, split_table_name(job.table_name)[0], job.data_layer, clock.date(), clock,
            job.window.start, job.window.end, int(status),
        ) for job in (jobs if isinstance(jobs, list) else [jobs])]
        return spark.createDataFrame(rows, LEDGER).coalesce(1)

    def record(self, spark: SparkSession, jobs: JobInfo | list[JobInfo], status: int,
               clock: dt.datetime | None = None) -> None:
        """Append the outcome of one load, or of several that succeed or fail together: 1 success, 0 failure."""
        self.append(self.outcome_frame(spark, jobs, status, clock))

    def append(self, outcomes: DataFrame) -> None:
        """Append many outcome rows in one distributed write; earlier rows are never changed."""
        outcomes.select(*LEDGER.fieldNames()).write.mode("append").partitionBy("batch_bdate") \
            .parquet(self.path)

    def loaded_through(self, spark: SparkSession, schema_name: str, table_name: str):
        """Last day that a snapshot table holds (its end - 1) by its latest load; None if that failed.

        This is how far a snapshot table is loaded, whatever days its rows fall on.
        """
        loads = self.read(spark).where((F.col("schema_name") == schema_name) & (F.col("table_name") == table_name))
        latest = loads.agg(F.max_by(F.struct("status", "end_date"), F.struct("batch_ts", -F.col("status"))).alias("l")).first()["l"]
        return latest.end_date - dt.timedelta(days=1) if latest and latest.status == 1 else None

    def require_loaded_through(self, spark: SparkSession, schema_name: str, table_name: str, day) -> None:
        last = self.loaded_through(spark, schema_name, table_name)
        if last is None or last < as_date(day):
            raise RuntimeError(f"{schema_name}.{table_name} is loaded through {last}, not through {as_date(day)}")

    def loaded(self, spark: SparkSession, window: DayWindow) -> set[tuple[str, str, str]]:
        """Schema, layer and name of each table with a successful load of exactly this window."""
        ok = self.read(spark).where(F.col("start_date").eqNullSafe(F.lit(window.start)) & (F.col("end_date") == F.lit(window.end))
                                    & (F.col("status") == 1))
        return {tuple(row) for row in ok.select("schema_name", "data_layer", "table_name").distinct().collect()}

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LEDGER).option("basePath", self.path).parquet(self.path) \
            .select(*LEDGER.fieldNames())


def typed_outcomes(ledger_text: DataFrame) -> DataFrame:
    """Text ledger rows (`YYYY-MM-DD` days, `YYYY-MM-DD HH:MM:SS` run times) as typed outcomes.

    `batch_bdate` is the day of `batch_ts`; a NULL start (a snapshot load) stays NULL.
    """
    ts = F.to_timestamp_ntz(F.col("batch_ts"), F.lit("yyyy-MM-dd HH:mm:ss"))
    return ledger_text.select(
        F.col("schema_name"),
        F.col("table_name"),
        F.col("data_layer"),
        ts.cast(T.DateType()).alias("batch_bdate"),
        ts.alias("batch_ts"),
        F.to_date("start_date").alias("start_date"),
        F.to_date("end_date").alias("end_date"),
        F.col("status").cast(T.IntegerType()).alias("status"),
    )


@contextmanager
def recorded(spark: SparkSession, table: LakeTable, window: DayWindow | list[DayWindow], ledger: Ledger,
             clock: dt.datetime | None = None) -> Iterator[ExitStack]:
    """Record the work done inside as one ledger row a window: a success, or a failure that is raised again.

    Callbacks put on the yielded stack take the work back; they run if the work fails, or if its
    success can't be recorded.
    """
    jobs = [JobInfo(table.schema, table.layer, table.name, each) for each in (window if isinstance(window, list) else [window])]
    clock = clock or utc_now()
    undo = ExitStack()
    try:
        yield undo
        ledger.record(spark, jobs, 1, clock)
    except BaseException as error:
        for step, what in ((undo.close, "the old rows could not be brought back"),
                           (lambda: ledger.record(spark, jobs, 0, clock), "the failure could not be recorded either")):
            try:
                step()
            except Exception as second:
                error.add_note(f"{what}: {second}")
        raise


def publish(
    spark: SparkSession,
    df: DataFrame,
    table: LakeTable,
    window: DayWindow,
    ledger: Ledger,
    mode: str = "replace_days",
    clock: dt.datetime | None = None,
    schema: T.StructType | None = None,
    options: dict | None = None,
    before: Callable[[], None] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> None:
    """Write a new version of the frame's days or of the whole table, and record one ledger row.

    `before` checks what the load needs and `check` the written rows, which nobody reads yet: if
    either raises, the load has failed. After any failure the table reads as before.
    """
    with recorded(spark, table, window, ledger, clock) as undo:
        if before is not None:
            before()
        undo.callback(write_version(spark, df, table, mode, schema, options, check))
