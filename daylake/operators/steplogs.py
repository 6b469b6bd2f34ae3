"""Where a stopped job resumes: the last step outcome recorded in each uploaded run log.

A job's run log has lines `<time> - Starting <step>`, `... - Completed <step>` and
`... - Failed <step>: <error>`. Reading from the last line up, the deciding line is the
first that says `Completed` or `Failed` and names one of the job's steps; the step is the
first of the job's steps (in run order) that the line contains. A restart begins at
that step (even a completed one, which is rerun), or at the first step when the log has
no outcome or ends with the final step completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def job_key(job_file):
    """`'mart_activity_d a.py'` -> `'mart_activity_d_a'`: the job's folder in the log keys."""
    return F.regexp_replace(F.regexp_replace(job_file, r"\.py$", ""), " ", "_")


def resume_points(step_logs: DataFrame, job_specs: DataFrame) -> DataFrame:
    """One row per log: its job, the deciding line, its step and status, and the resume step.

    Only outcome lines are joined with the job's steps (a handful per job); the join is
    on the job key, which adaptive execution broadcasts when the job list is small and
    otherwise splits if one job owns most logs. The per-log choice is a `max_by`
    aggregate, so no log's lines are gathered in one place.
    """
    jobs = job_specs.select(
        job_key(F.col("job_file")).alias("job"), "job_file", "steps",
    )
    logs = step_logs.select(
        "log_key", "line_no", "line", F.split("log_key", "/").getItem(2).alias("job"),
    )
    outcome = logs.where(F.col("line").contains("Completed") | F.col("line").contains("Failed"))
    steps = jobs.select("job", F.posexplode("steps").alias("pos", "step"))
    matches = (
        outcome.join(steps, "job")
        .where(F.col("line").contains(F.col("step")))
        .groupBy("log_key", "line_no", "line")
        .agg(F.min(F.struct("pos", "step")).alias("first"))
    )
    deciding = matches.groupBy("log_key").agg(
        F.max_by(
            F.struct(
                F.col("line_no"),
                F.col("first.step").alias("step"),
                F.when(F.col("line").contains("Completed"), F.lit("Completed"))
                .otherwise(F.lit("Failed")).alias("status"),
            ),
            F.col("line_no"),
        ).alias("d")
    )
    keys = logs.select("log_key", "job").distinct()
    result = keys.join(jobs, "job", "left").join(deciding, "log_key", "left")
    first_step = F.col("steps").getItem(0)
    final_step = F.element_at(F.col("steps"), -1)
    fresh = F.col("d").isNull() | ((F.col("d.step") == final_step) & (F.col("d.status") == "Completed"))
    return result.select(
        "log_key",
        "job_file",
        F.col("d.line_no").alias("last_line_no"),
        F.col("d.step").alias("last_step"),
        F.col("d.status").alias("last_status"),
        F.when(fresh, first_step).otherwise(F.col("d.step")).alias("resume_step"),
    )


_OUTCOME = r" - (Starting|Completed|Failed) ([^:]+?)(:.*)?$"


def step_outcome_counts(step_logs: DataFrame) -> DataFrame:
    """Per job and step: how often it started, completed and failed across all run logs.

    Each prefixed line names its step after the verb; continuation and blank lines carry
    no verb and are skipped. A plain aggregation per (job, step), so no log is gathered
    in one task.
    """
    verb = F.regexp_extract("line", _OUTCOME, 1)
    lines = step_logs.select(
        F.split("log_key", "/").getItem(1).alias("schema_name"),
        F.split("log_key", "/").getItem(2).alias("job"),
        verb.alias("verb"),
        F.regexp_extract("line", _OUTCOME, 2).alias("step"),
    ).where(F.col("verb") != "")
    return lines.groupBy("schema_name", "job", "step").agg(
        F.count(F.when(F.col("verb") == "Starting", 1)).alias("starts"),
        F.count(F.when(F.col("verb") == "Completed", 1)).alias("completions"),
        F.count(F.when(F.col("verb") == "Failed", 1)).alias("failures"),
    )


_TIMED = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - (Starting|Completed|Failed) ([^:]+?)(:.*)?$"


def step_events(step_logs: DataFrame) -> DataFrame:
    """The timed `Starting`, `Completed` and `Failed` lines of the run logs, parsed.

    The time is the line's UTC wall clock with milliseconds; lines without the prefix
    (error continuations, blanks) are dropped.
    """
    clock = F.concat(F.regexp_extract("line", _TIMED, 1), F.lit("."), F.regexp_extract("line", _TIMED, 2))
    return step_logs.select(
        "log_key", "line_no",
        F.regexp_extract("line", _TIMED, 3).alias("verb"),
        F.regexp_extract("line", _TIMED, 4).alias("step"),
        clock.try_cast("timestamp_ntz").alias("at"),
    ).where((F.col("verb") != "") & F.col("line_no").isNotNull())


def step_durations(step_logs: DataFrame, block_lines: int = 10_000) -> DataFrame:
    """Per `Starting` line of every run log: its outcome line, when each was written, seconds taken.

    A start is closed by the first later `Completed` or `Failed` line of the same step in
    the same log, unless another start of that step comes first (a second attempt); a
    start with no such line stays open (NULL outcome). The pairing is an as-of match of
    each outcome with the latest earlier start of its step, done without gathering a log
    in one task: lines are cut into blocks of `block_lines`. The latest start before a
    block is a running maximum over per-block maxima (one row per block), and the latest
    start inside a block comes from a window over that block's lines alone.
    """
    if block_lines < 1:
        raise ValueError("block_lines must be at least 1")
    events = step_events(step_logs).withColumn(
        "block", F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long"))
    start = F.when(F.col("verb") == "Starting", F.struct("line_no", "at"))
    group = ["log_key", "step"]
    blocks = events.groupBy(*group, "block").agg(F.max(start).alias("block_start"))
    before_block = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*group, "block", F.max("block_start").over(before_block).alias("carried"))
    before_line = Window.partitionBy(*group, "block").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    outcomes = (
        events.select("*", F.max(start).over(before_line).alias("in_block"))
        .where(F.col("verb") != "Starting")
        .join(carried, [*group, "block"])
        .select(*group, F.coalesce("in_block", "carried").alias("opened"), "line_no", "verb", "at")
        .where(F.col("opened").isNotNull())
        .groupBy(*group, F.col("opened.line_no").alias("start_line_no"))
        .agg(F.min(F.struct("line_no", "verb", "at")).alias("closed"))
    )
    starts = events.where(F.col("verb") == "Starting").select(
        *group, F.col("line_no").alias("start_line_no"), F.col("at").alias("started_at"))
    parts = F.split("log_key", "/")
    paired = starts.join(outcomes, [*group, "start_line_no"], "left")
    return paired.select(
        parts.getItem(1).alias("schema_name"),
        parts.getItem(2).alias("job"),
        parts.getItem(3).try_cast("date").alias("run_day"),
        "log_key", "step", "start_line_no", "started_at",
        F.col("closed.verb").alias("outcome"),
        F.col("closed.line_no").alias("outcome_line_no"),
        F.col("closed.at").alias("ended_at"),
        (F.expr("timestampdiff(MICROSECOND, started_at, closed.at)") / F.lit(1_000_000)).alias("seconds"),
    )
