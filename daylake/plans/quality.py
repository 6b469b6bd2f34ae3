"""Data-quality and housekeeping reports over the source tables and the lake listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylake.operators.inventory import small_file_partitions
from daylake.operators.quality import action_spelling_variants, invalid_payloads
from daylake.operators.steplogs import step_durations, step_outcome_counts
from daylake.plans.raw import DAILY_WINDOW
from daylake.sources.files import read_source


def action_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored action spellings that only normalise to a known action, with their row counts."""
    return action_spelling_variants(read_source(spark, sf_dir, "app_logs"))


def invalid_payload_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log rows of the three-day window whose payload is present but not valid JSON."""
    return invalid_payloads(read_source(spark, sf_dir, "app_logs"), DAILY_WINDOW)


def compaction_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lake partitions from the object listing that compaction to 128 MiB files would shrink."""
    return small_file_partitions(read_source(spark, sf_dir, "lake_objects"))


def step_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Starts, completions and failures per job and step across all uploaded run logs."""
    return step_outcome_counts(read_source(spark, sf_dir, "step_logs"))


def step_run_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seconds each started step of every uploaded run log took, with its outcome (NULL if none)."""
    return step_durations(read_source(spark, sf_dir, "step_logs"))
