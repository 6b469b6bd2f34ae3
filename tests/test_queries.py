"""Every job and report, run over whole source tables, against its reference SQL."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from daylake.plans import cuts, described, flagship, lakeops, marts, quality, raw, settlement, streams, upkeep, visits
from daylake.operators.steplogs import step_durations

CASES = {
    "business_day_summary": flagship.flagship_business_day_summary,
    "orders_with_customers": cuts.orders_customer_joined,
    "collapsed_logs_window": raw.dl_app_logs_dedup,
    "stamped_logs_with_time": streams.stream_land_app_logs,
    "logs_business_day_totals": streams.stream_business_day_counts,
    "ledger_latest_attempts": streams.stream_ledger_latest,
    "stamped_logs_window": lakeops.catalog_table_scan,
    "stamped_payments_rebuilt": lakeops.sink_rebuild_table,
    "customer_segment_replaced": lakeops.sink_replace_table,
    "stamped_payments_appended": lakeops.sink_append,
    "stamped_payments_formats": lakeops.sink_formats,
    "payments_first_load_by_mode": lakeops.sink_guarded_modes,
    "typed_ledger": lakeops.status_ledger_append,
    "stamped_payments_window": lakeops.catalog_discover_table,
    "stamped_payments": cuts.stamp_from_timestamp_payments,
    "stamped_logs": cuts.stamp_from_epoch_logs,
    "logs_window_by_time_of_day": cuts.date_window_logs,
    "logs_before_day": cuts.date_cutoff_logs,
    "ledger_text_day_window": cuts.text_day_window_ledger,
    "logs_kst_business_days": cuts.business_day_window_logs,
    "logs_utc_business_days_before": cuts.business_day_cutoff_logs,
    "payments_pst_business_days": cuts.business_day_any_offset_payments,
    "payments_both_zones": cuts.union_by_name_zones,
    "log_partition_pairs": cuts.partition_values_logs,
    "freshness_cases": cuts.freshness_cases,
    "all_members": raw.dl_members_full,
    "members_kst_signup_days": raw.dl_members_d,
    "paid_payments_window": raw.dl_paid_payments,
    "payments_with_members": raw.dl_payment_members,
    "vip_members": raw.dl_vip_members,
    "stamped_payments_backfill": lakeops.backfill_days,
    "null_time_arrivals": raw.null_time_quarantine,
    "activity_by_business_day": marts.mart_activity_d,
    "payments_by_business_day": marts.mart_payments_by_zone_d,
    "member_activity_by_grade": marts.mart_member_activity_d,
    "signups_by_month": marts.mart_signups,
    "action_totals": marts.dw_action_totals,
    "raw_and_mart_maxima": marts.freshness_gate,
    "job_file_info": lakeops.job_info_from_file,
    "resume_steps": lakeops.resume_after_stop,
    "ledger_unrepaired_failures": lakeops.ledger_open_failures,
    "ledger_uncovered_days": lakeops.ledger_coverage_gaps,
    "ledger_conflicting_runs": lakeops.ledger_conflicting_outcomes,
    "late_rows_by_day": lakeops.late_arrival_rerun_days,
    "landed_rows_by_day": lakeops.extract_reconcile_counts,
    "lake_partitions": lakeops.lake_partition_inventory,
    "action_variants": quality.action_variants,
    "invalid_payloads": quality.invalid_payload_rows,
    "compaction_candidates": quality.compaction_candidates,
    "step_outcomes": quality.step_outcomes,
    "step_run_durations": quality.step_run_durations,
    "active_members_trailing": marts.mart_active_members_d,
    "member_totals": marts.dw_member_summary,
    "logs_without_withdrawn_members": upkeep.erase_withdrawn_members,
    "outdated_mart_days": lakeops.marts_to_republish,
    "ledger_file_differences": lakeops.lake_ledger_audit,
    "visits_by_business_day": visits.mart_visits_d,
    "settlement_by_currency": settlement.mart_settlement_d,
    "described_load_counts": described.load_all_extracts,
}
# Other jobs that share a reference result with one above.
SAME_AS = {
    "stamped_logs_window": [raw.dl_app_logs_daily, raw.dl_app_logs_by_action],
    "stamped_payments_window": [raw.dl_payments_daily],
    "ledger_latest_attempts": [lakeops.ledger_latest_status],
    "payments_by_business_day": [marts.mart_payments_d, marts.payment_report_export],
}


def test_approximate_members_within_five_percent(spark, sf01):
    approx = {(r["bdate"], r["timezone_type"]): r["approx_members"]
              for r in cuts.approx_daily_active_members(spark, sf01).collect()}
    _, exact_rows = duckdb_rows(
        """
        WITH s AS (SELECT member_id, TIMESTAMP '1970-01-01' + to_seconds(created_at) AS t FROM app_logs
                   WHERE created_at IS NOT NULL AND member_id IS NOT NULL),
        z AS (SELECT CAST(t AS DATE) AS d, 'utc' AS z, member_id FROM s
              UNION ALL SELECT CAST(t + INTERVAL 9 HOUR AS DATE), 'kst', member_id FROM s)
        SELECT d, z, count(DISTINCT member_id) FROM z
        WHERE d >= DATE '2024-02-15' AND d < DATE '2024-03-16' GROUP BY d, z
        """, sf01)
    exact = {(d, z): n for d, z, n in exact_rows}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


def test_stale_leaves_report_on_the_listing(spark, sf001):
    out = lakeops.stale_leaf_partitions(spark, sf001)
    assert out.where(F.size(F.split("partition_path", "/")) < 2).count() == 0
    assert out.where(~F.col("partition_path").startswith(F.col("day_path"))).count() == 0


def _stale_leaves_by_hand(listing_path: str) -> set:
    """Stale leaves worked out file by file in plain Python, for comparison."""
    import re

    import pyarrow.parquet as pq

    write_id = re.compile(r"^part-\d+-([0-9A-Za-z-]+?)(?:[.-]c\d{3,})?(?:\..*)?$")
    files = []
    for row in pq.read_table(listing_path, columns=["object_key", "last_modified"]).to_pylist():
        parts = row["object_key"].split("/")
        if (len(parts) < 7 or parts[0] != "results" or any(p.startswith("_") for p in parts)
                or row["object_key"].endswith("_$folder$") or not parts[3].startswith(parts[2] + "_")):
            continue
        match = write_id.match(parts[-1])
        table = (parts[1], parts[2], parts[3][len(parts[2]) + 1:])
        files.append((table, parts[4], "/".join(parts[4:-1]), match.group(1) if match else "",
                      row["last_modified"]))
    latest = {}
    for table, day, _, wid, modified in files:
        key = (table, day)
        if modified is not None and (key not in latest or (modified, wid) > latest[key]):
            latest[key] = (modified, wid)
    produced = {(table, leaf) for table, day, leaf, wid, _ in files
                if (table, day) in latest and wid == latest[(table, day)][1]}
    return {(*table, day, leaf) for table, day, leaf, _, _ in files
            if (table, day) in latest and (table, leaf) not in produced}


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_stale_leaves_match_a_file_by_file_count(spark, request, data):
    source = request.getfixturevalue(data)
    got = {(r["schema_name"], r["data_layer"], r["table_name"], r["day_path"], r["partition_path"])
           for r in lakeops.stale_leaf_partitions(spark, source).collect()}
    assert got == _stale_leaves_by_hand(f"{source}/lake_objects.parquet")


def _durations_by_hand(rows) -> set:
    """Start/outcome pairs worked out log by log in plain Python, for comparison."""
    import re

    timed = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) - (Starting|Completed|Failed) ([^:]+?)(:.*)?$")
    logs = {}
    for log_key, line_no, line in rows:
        match = timed.match(line or "")
        if match and line_no is not None:
            logs.setdefault(log_key, []).append((line_no, match.group(3), match.group(4)))
    pairs = set()
    for log_key, events in logs.items():
        open_start = {}
        for line_no, verb, step in sorted(events):
            if verb == "Starting":
                if step in open_start:
                    pairs.add((log_key, step, open_start[step], None, None))
                open_start[step] = line_no
            elif step in open_start:
                pairs.add((log_key, step, open_start.pop(step), verb, line_no))
        pairs.update((log_key, step, start, None, None) for step, start in open_start.items())
    return pairs


def _pairs(df) -> set:
    return {(r["log_key"], r["step"], r["start_line_no"], r["outcome"], r["outcome_line_no"])
            for r in df.collect()}


def test_step_durations_match_a_log_by_log_walk(spark):
    # Made-up run logs: a retried step, a start left open, an outcome with no start,
    # an error with a continuation line, and a log that ends after a start.
    lines = [
        ("logs/shop/mart_a/2024-03-07/run-1.log", 1, "2024-03-06 16:51:11,827 - Starting cut_days"),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 2, "2024-03-06 16:52:01,277 - Failed cut_days: boom"),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 3, "Traceback: boom"),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 4, ""),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 5, "2024-03-06 17:00:00,000 - Starting cut_days"),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 6, "2024-03-06 17:00:30,500 - Starting publish"),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 7, "2024-03-06 17:01:00,000 - Starting cut_days"),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 8, "2024-03-06 17:02:00,250 - Completed cut_days"),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 9, "2024-03-06 17:03:00,000 - Completed publish"),
        ("logs/shop/mart_a/2024-03-07/run-1.log", 10, "2024-03-06 17:04:00,000 - Completed publish"),
        ("logs/shop/mart_b/2024-03-08/run-2.log", 1, "2024-03-07 01:00:00,000 - Completed load"),
        ("logs/shop/mart_b/2024-03-08/run-2.log", 2, "2024-03-07 01:00:01,000 - Starting load"),
    ]
    df = spark.createDataFrame(lines, "log_key string, line_no int, line string")
    expected = _durations_by_hand(lines)
    for block in (1, 2, 3, 10_000):
        assert _pairs(step_durations(df, block_lines=block)) == expected, block
    seconds = {(r["start_line_no"], r["step"]): r["seconds"] for r in step_durations(df, 2).collect()}
    assert seconds[(7, "cut_days")] == 60.25
    assert seconds[(6, "publish")] == 149.5
    assert seconds[(1, "cut_days")] == pytest.approx(49.45)
    assert seconds[(5, "cut_days")] is None
    with pytest.raises(ValueError):
        step_durations(df, block_lines=0)


@pytest.mark.parametrize("data", ["sf001", "odd_dir"])
def test_step_durations_on_the_uploaded_logs(spark, request, data):
    source = request.getfixturevalue(data)
    logs = spark.read.parquet(f"{source}/step_logs.parquet")
    expected = _durations_by_hand([tuple(r) for r in logs.select("log_key", "line_no", "line").collect()])
    assert expected
    for block in (2, 10_000):
        assert _pairs(step_durations(logs, block_lines=block)) == expected, block
