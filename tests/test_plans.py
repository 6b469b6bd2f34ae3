"""Physical plans that keep the jobs cheap at scale: pruning, projection, bounded windows."""

import re

import pytest

from daylake.model import DayWindow
from daylake.plans import cuts
from daylake.operators.steplogs import step_durations
from daylake.plans.flagship import WINDOW, land_events, summarize_business_days
from daylake.plans.marts import member_activity_rows
from daylake.sinks.writers import read_table
from daylake.sources.files import extract_window, read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_business_day_summary_reads_only_its_days_and_columns(spark, sf001, lake_root):
    table = land_events(spark, read_source(spark, sf001, "events"), lake_root, WINDOW)
    plan = _plan(summarize_business_days(read_table(spark, table), WINDOW))
    pruning = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert re.search(r"dt_utc#\d+ >= 2024-01-09", pruning) and re.search(r"dt_utc#\d+ < 2024-01-13", pruning)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["ts_utc", "user_id", "value"]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_member_activity_is_aggregated_before_the_grade_lookup(spark, sf001):
    logs = extract_window(read_source(spark, sf001, "app_logs"), "created_at",
                          DayWindow.of("2024-02-29", "2024-03-04"))
    members = read_source(spark, sf001, "members")
    plan = _plan(member_activity_rows(logs, members, DayWindow.of("2024-03-01", "2024-03-04")))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:], "the per-member aggregate should sit below the join"


def test_step_duration_windows_are_bounded_by_blocks(spark, sf001):
    plan = _plan(step_durations(read_source(spark, sf001, "step_logs"), block_lines=100))
    windows = re.findall(r"Window \[[^\]]*\], \[([^\]]*)\]", plan)
    assert len(windows) == 2
    line_window = [w for w in windows if "block" in w]
    assert line_window and all("log_key" in w and "step" in w for w in windows)


@pytest.mark.parametrize("job, bounds", [
    (cuts.date_window_logs, (1709251200, 1709510400)), (cuts.business_day_window_logs, (1709251200 - 32400, 1709510400 - 32400)),
    (cuts.date_cutoff_logs, (1708387200,)), (cuts.business_day_cutoff_logs, (1708387200,))])
def test_day_cuts_reach_the_scan(spark, sf001, job, bounds):
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", job(spark, sf001)._jdf.queryExecution().toString()).group(1)
    assert all(f"(created_at,{bound})" in pushed for bound in bounds), pushed
