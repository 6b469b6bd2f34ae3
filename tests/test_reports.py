"""Ledger, run-log, inventory and job reports on small made-up tables, checked by brute force."""

import datetime as dt
import itertools
import random
from urllib.parse import unquote

from daylake.model import DayWindow
from daylake.operators.arrivals import late_arrival_days
from daylake.operators.inventory import partition_inventory, stale_sub_partitions
from daylake.operators.ledger import conflicting_outcomes, coverage_gaps, latest_status, open_failures
from daylake.operators.steplogs import resume_points
from daylake.plans.jobs import job_info
from daylake.sources.schemas import LEDGER

T0 = dt.datetime(2024, 3, 1, 1, 0, 0)


def made_up_ledger(seed=7, n=300):
    """Random ledger rows with ties, repeated rows, NULL starts and backfills (made up for the test)."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        table = rnd.choice(["a", "b", "c"])
        start = None if rnd.random() < 0.15 else dt.date(2024, 3, 1) + dt.timedelta(days=rnd.randint(-3, 8))
        length = rnd.choice([1, 1, 1, 3])
        end = (start or dt.date(2024, 3, 5)) + dt.timedelta(days=length)
        ts = T0 + dt.timedelta(hours=rnd.randint(0, 30))
        row = ("shop", table, None, ts.date(), ts, start, end, rnd.choice([0, 1, 1]))
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row[:7] + (1 - row[7],))
    return rows


def test_latest_status_and_open_failures_match_brute_force(spark):
    rows = made_up_ledger()
    df = spark.createDataFrame(rows, LEDGER)
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1], r[5], r[6]), []).append(r)
    expected_latest, expected_open = set(), set()
    for key, rs in groups.items():
        last = max(rs, key=lambda r: (r[4], r[7] == 0))
        expected_latest.add(key + (last[4], last[7], len(rs)))
        if last[7] == 0:
            expected_open.add(key + (last[4], sum(1 for r in rs if r[7] == 0)))
    assert {tuple(r) for r in latest_status(df).collect()} == expected_latest
    assert {tuple(r) for r in open_failures(df).collect()} == expected_open


def test_coverage_gaps_match_brute_force(spark):
    rows = made_up_ledger(seed=11, n=60)
    df = spark.createDataFrame(rows, LEDGER)
    window = DayWindow.of("2024-02-28", "2024-03-12")
    tables = {(r[0], r[1]) for r in rows if r[5] is not None}
    expected = set()
    for t, day in itertools.product(tables, window.days()):
        if not any((r[0], r[1]) == t and r[7] == 1 and r[5] is not None and r[5] <= day < r[6] for r in rows):
            expected.add(t + (day,))
    assert {tuple(r) for r in coverage_gaps(df, window).collect()} == expected


def test_conflicting_outcomes(spark):
    rows = made_up_ledger(seed=3)
    df = spark.createDataFrame(rows, LEDGER)
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1], r[4]), []).append(r[7])
    expected = {k + (len(v),) for k, v in groups.items() if 0 in v and 1 in v}
    assert {tuple(r) for r in conflicting_outcomes(df).collect()} == expected


JOBS = [("dl_app_logs.py", "shop", ["extract", "extract_join", "publish"], None),
        ("mart_activity_d a.py", "shop", ["check_fresh", "cut_days", "publish"], None),
        ("mart_signups.py", "growth", ["load", "publish"], []),
        ("dl_by_action.py", "shop", ["extract", "publish"], ["dt_utc", "action"])]


def test_job_info(spark):
    df = spark.createDataFrame([(f, s, p, st) for f, s, st, p in JOBS],
                               "job_file string, schema_name string, partition_cols array<string>, steps array<string>")
    got = {r["job_file"]: r for r in job_info(df).collect()}
    a = got["mart_activity_d a.py"]
    assert (a["data_layer"], a["table_name"], a["table_alias"], a["lake_path"], a["partition_cols"], a["is_daily"]) == \
        ("mart", "activity_d", "a", "results/shop/mart/mart_activity_d/", ["bdate"], True)
    assert got["dl_app_logs.py"]["partition_cols"] == ["dt_utc"] and got["dl_app_logs.py"]["table_alias"] is None
    assert got["mart_signups.py"]["partition_cols"] == []
    assert got["dl_by_action.py"]["partition_cols"] == ["dt_utc", "action"]


def test_resume_points(spark):
    jobs = spark.createDataFrame([(f, st) for f, _, st, _ in JOBS], "job_file string, steps array<string>")
    # Made-up run logs of the jobs above.
    logs = {
        "logs/shop/dl_app_logs/2024-03-02/run-1.log": [
            "2024-03-01 16:00:00,001 - Starting extract", "2024-03-01 16:01:00,001 - Completed extract_join",
            "2024-03-01 16:02:00,001 - Starting publish", ""],
        "logs/shop/mart_activity_d_a/2024-03-02/run-2.log": [
            "2024-03-01 16:00:00,001 - Completed check_fresh", "2024-03-01 16:01:00,001 - Completed cut_days",
            "2024-03-01 16:02:00,001 - Completed publish"],
        "logs/growth/mart_signups/2024-03-02/run-3.log": [
            "2024-03-01 16:00:00,001 - Starting load", "2024-03-01 16:00:01,001 - Failed load: boom",
            "caused by: Completed nothing"],
        "logs/growth/mart_signups/2024-03-03/run-4.log": ["2024-03-02 16:00:00,001 - Starting load"],
    }
    rows = [(k, i + 1, line) for k, lines in logs.items() for i, line in enumerate(lines)]
    out = {r["log_key"]: r for r in resume_points(spark.createDataFrame(rows, "log_key string, line_no int, line string"), jobs).collect()}
    a = out["logs/shop/dl_app_logs/2024-03-02/run-1.log"]
    assert (a["last_step"], a["last_status"], a["last_line_no"], a["resume_step"]) == ("extract", "Completed", 2, "extract")
    b = out["logs/shop/mart_activity_d_a/2024-03-02/run-2.log"]
    assert (b["job_file"], b["last_step"], b["resume_step"]) == ("mart_activity_d a.py", "publish", "check_fresh")
    c = out["logs/growth/mart_signups/2024-03-02/run-3.log"]
    assert (c["last_step"], c["last_status"], c["last_line_no"], c["resume_step"]) == ("load", "Failed", 2, "load")
    d = out["logs/growth/mart_signups/2024-03-03/run-4.log"]
    assert (d["last_step"], d["last_status"], d["resume_step"]) == (None, None, "load")


OBJECTS = [
    "results/shop/dl/dl_app_logs/dt_utc=2024-03-01/part-00000-aaaa.c000.snappy.parquet",
    "results/shop/dl/dl_app_logs/dt_utc=2024-03-01/part-00001-aaaa.c000.snappy.parquet",
    "results/shop/dl/dl_app_logs/dt_utc=2024-03-01/_SUCCESS",
    "results/shop/dl/dl_app_logs/dt_utc=2024-03-01_$folder$",
    "results/shop/dl/dl_app_logs/_temporary/0/part-00000-bbbb.c000.snappy.parquet",
    "results/shop/dl/dl_by_action/dt_utc=2024-03-01/action=web%3Akr/part-00000-cccc.c000.snappy.parquet",
    "results/shop/dl/dl_by_action/dt_utc=2024-03-01/action=a%2Bb+c/part-00000-cccc.c000.snappy.parquet",
    "results/shop/dl/dl_by_action/dt_utc=2024-03-01/action=%EA%B0%80/part-00000-oldd.c000.snappy.parquet",
    "results/shop/dl/dl_by_action/dt_utc=__HIVE_DEFAULT_PARTITION__/action=x/part-00000-eeee.c000.snappy.parquet",
    "results/crm/dl/dl_members/part-00000-ffff.c000.snappy.parquet",
]


def test_inventory_and_stale_leaves(spark):
    base = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(k, "lake", 10 * (i + 1), base + dt.timedelta(minutes=i if "oldd" not in k else -600), "0" * 32, "STANDARD")
            for i, k in enumerate(OBJECTS)]
    df = spark.createDataFrame(rows, "object_key string, bucket string, size_bytes bigint, last_modified timestamp, "
                                     "etag string, storage_class string")
    inv = {(r["table_name"], r["partition_path"]): r for r in partition_inventory(df).collect()}
    assert inv[("app_logs", "dt_utc=2024-03-01")]["files"] == 2
    assert inv[("by_action", "dt_utc=2024-03-01/action=web%3Akr")]["partition_values"] == ["2024-03-01", "web:kr"]
    assert inv[("by_action", "dt_utc=2024-03-01/action=a%2Bb+c")]["partition_values"] == ["2024-03-01", "a+b+c"]
    assert inv[("by_action", "dt_utc=2024-03-01/action=%EA%B0%80")]["partition_values"][1] == unquote("%EA%B0%80")
    assert inv[("by_action", "dt_utc=__HIVE_DEFAULT_PARTITION__/action=x")]["partition_values"] == [None, "x"]
    assert inv[("members", "")]["partition_values"] == []
    assert len(inv) == 6
    stale = [(r["table_name"], r["partition_path"]) for r in stale_sub_partitions(df).collect()]
    assert stale == [("by_action", "dt_utc=2024-03-01/action=%EA%B0%80")]


def test_late_arrivals(spark):
    day = 86400
    start = 1709596800
    rows = [(1, start - day, start + 10), (2, start - 20 * day, start + 20), (3, 0, start + 30),
            (4, start + 5, start + 40), (5, None, start + 50), (6, start - day, start - 1), (1, start - day, start + 10)]
    df = spark.createDataFrame(rows, "log_id bigint, created_at bigint, inserted_at bigint")
    got = {r["dt_utc"]: r["late_rows"] for r in late_arrival_days(df, dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6)).collect()}
    assert got == {dt.date(2024, 3, 4): 2, dt.date(2024, 2, 14): 1, dt.date(1970, 1, 1): 1}
