"""Data-quality reports on the raw logs: action spellings and unparseable payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.model import DayWindow
from daylake.sources.files import extract_window

# The action values the log source documents, in its own spelling.
KNOWN_ACTIONS = ("view", "click", "search", "add_to_cart", "purchase", "login", "logout", "share")


def normalized_action(col: Column) -> Column:
    """Lower case without leading or trailing blanks or tabs."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def action_spelling_variants(app_logs: DataFrame) -> DataFrame:
    """Stored action values that are not a known action as written, with the known action
    they normalise to (NULL if none) and their row count. One aggregation per stored value."""
    known = F.array(*[F.lit(a) for a in KNOWN_ACTIONS])
    counts = app_logs.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    norm = normalized_action(F.col("action"))
    return counts.where(~F.array_contains(known, F.col("action"))).select(
        "action",
        F.when(F.array_contains(known, norm), norm).alias("canonical_action"),
        "rows",
    )


def invalid_payloads(app_logs: DataFrame, window: DayWindow) -> DataFrame:
    """Log rows of the window whose payload is present but is not valid JSON (cut off or
    garbled), set apart with their UTC day and payload length."""
    rows = extract_window(app_logs, "created_at", window)
    # As the only element of an array, a payload has to be one whole JSON value; keys may repeat.
    values = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<string>")
    bad = rows.where(F.col("payload").isNotNull() & ~F.coalesce(F.size(values) == 1, F.lit(False)))
    return bad.select(
        "log_id", "member_id", "action", "created_at", "dt_utc",
        F.length("payload").alias("payload_chars"), F.lit("invalid_json").alias("reason"),
    )
