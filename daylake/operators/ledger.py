"""Reports over the status ledger: current state of each load window, open failures,
uncovered days and contradictory runs.

All work on the typed ledger (see `daylake.publish.typed_outcomes` for text ledgers) and
are single aggregations keyed by the load window, with partial aggregation on each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.model import DayWindow

WINDOW_KEY = ["schema_name", "table_name", "start_date", "end_date"]


def _attempt_order():
    """Latest attempt: greatest `batch_ts`; on a tie a failure counts as later than a success
    (the failure row is written after the success of the same run)."""
    return F.struct(F.col("batch_ts"), (F.col("status") == 0).alias("failed_last"), F.col("status"))


def latest_status(ledger: DataFrame) -> DataFrame:
    """One row per load window: latest run time, its status and the number of attempts.

    A NULL `start_date` (a snapshot load) is a window value of its own; `data_layer` is
    ignored because older rows lack it.
    """
    agg = ledger.groupBy(*WINDOW_KEY).agg(
        F.max(_attempt_order()).alias("latest"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return agg.select(
        *WINDOW_KEY,
        F.col("latest.batch_ts").alias("last_batch_ts"),
        F.col("latest.status").cast("int").alias("status"),
        "attempts",
    )


def open_failures(ledger: DataFrame) -> DataFrame:
    """Windows whose latest attempt failed, with the number of failed attempts."""
    agg = ledger.groupBy(*WINDOW_KEY).agg(
        F.max(_attempt_order()).alias("latest"),
        F.count(F.when(F.col("status") == 0, 1)).alias("failures"),
    )
    return agg.where(F.col("latest.status") == 0).select(
        *WINDOW_KEY, F.col("latest.batch_ts").alias("last_batch_ts"), "failures"
    )


def coverage_gaps(ledger: DataFrame, window: DayWindow) -> DataFrame:
    """Days of `window` that no successful windowed load of a table covers.

    Tables are those with at least one windowed (non-snapshot) row. Successful windows
    are clipped to the range before being expanded to days, so the expansion is bounded
    by the range length per ledger row; candidate days are generated per table (not
    joined against a day list) and covered days are removed with an anti join.
    """
    start, end = F.lit(window.start), F.lit(window.end)
    windowed = ledger.where(F.col("start_date").isNotNull())
    tables = windowed.select("schema_name", "table_name").distinct()
    last = F.date_sub(end, 1)
    candidates = tables.select(
        "schema_name", "table_name", F.explode(F.sequence(start, last)).alias("gap_day")
    )
    ok = windowed.where(F.col("status") == 1).select(
        "schema_name", "table_name",
        F.greatest(F.col("start_date"), start).alias("lo"),
        F.least(F.date_sub(F.col("end_date"), 1), last).alias("hi"),
    ).where(F.col("lo") <= F.col("hi"))
    covered = ok.select(
        "schema_name", "table_name", F.explode(F.sequence("lo", "hi")).alias("gap_day")
    ).distinct()
    return candidates.join(covered, ["schema_name", "table_name", "gap_day"], "left_anti")


def conflicting_outcomes(ledger: DataFrame) -> DataFrame:
    """Runs (schema, table, batch_ts) recorded both as succeeded and as failed."""
    agg = ledger.groupBy("schema_name", "table_name", "batch_ts").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.max(F.col("status") == 1).alias("succeeded"),
        F.max(F.col("status") == 0).alias("failed"),
    )
    return agg.where(F.col("succeeded") & F.col("failed")).select(
        "schema_name", "table_name", "batch_ts", "ledger_rows"
    )


def _loads_by_day(ledger: DataFrame) -> DataFrame:
    """Latest successful load of each day of each table, from its windowed loads."""
    loads = ledger.where("status = 1 AND start_date < end_date") \
        .groupBy("schema_name", "table_name", "start_date", "end_date").agg(F.max("batch_ts").alias("loaded_at"))
    days = loads.select("schema_name", "table_name", "loaded_at",
                        F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("day"))
    return days.groupBy("schema_name", "table_name", "day").agg(F.max("loaded_at").alias("loaded_at"))


def outdated_days(dependencies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Business days of a table with an upstream that was loaded again after their last publish.

    `dependencies` has one row per table and upstream (`schema_name`, `table_name`, `upstream` as
    `<schema>.<layer>.<table>`). An upstream day feeds the same business day and, unless the
    upstream is itself a daily table, the next one, as a KST day begins on the UTC day before.
    """
    loads = _loads_by_day(ledger)
    published = loads.select("schema_name", "table_name", F.col("day").alias("bdate"), F.col("loaded_at").alias("published_at"))
    name = F.split("upstream", r"\.")
    upstream = dependencies.select("upstream", name[0].alias("schema_name"), name[2].alias("table_name")).distinct()
    fed = F.when(F.col("table_name").endswith("_d"), F.array("day")).otherwise(F.array("day", F.date_add("day", 1)))
    loaded = loads.join(upstream, ["schema_name", "table_name"]) \
        .select("upstream", "loaded_at", F.explode(fed).alias("bdate")) \
        .groupBy("upstream", "bdate").agg(F.max("loaded_at").alias("upstream_loaded_at"))
    return dependencies.distinct().join(published, ["schema_name", "table_name"]).join(loaded, ["upstream", "bdate"]) \
        .where("upstream_loaded_at > published_at") \
        .select("schema_name", "table_name", "upstream", "bdate", "published_at", "upstream_loaded_at")
