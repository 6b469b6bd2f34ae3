"""Marts that carry state from night to night end as one run over everything does."""

import datetime as dt

from daylake.model import DayWindow
from daylake.plans.raw import run_lake
from daylake.plans.settlement import SETTLEMENT, publish_settlement
from daylake.plans.visits import VISITS, publish_visits, visit_day_rows
from daylake.sinks.writers import read_table
from daylake.sources.files import read_source

NIGHTS = DayWindow.of("2024-03-01", "2024-03-05")


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def test_settling_day_by_day_equals_one_run(spark, sf001):
    payments, lake = read_source(spark, sf001, "payments"), run_lake(spark, "test")
    publish_settlement(spark, lake, payments, DayWindow.cutoff(NIGHTS.start))
    for night in NIGHTS.days():
        table = publish_settlement(spark, lake, payments, DayWindow.day(night))
    nightly = _rows(read_table(spark, table, SETTLEMENT))
    table = publish_settlement(spark, run_lake(spark, "test"), payments, DayWindow.cutoff(NIGHTS.end))
    assert nightly == _rows(read_table(spark, table, SETTLEMENT)) and nightly


def test_visits_published_nightly_equal_one_run(spark):
    midnight = int(dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc).timestamp()) - 9 * 3600
    # Made-up rows: member 1 is busy for two days without a pause, 2 pauses for exactly and for just over half an hour.
    times = [(1, midnight - 7000 + 1700 * i) for i in range(110)] + [(2, midnight + 10 + t) for t in (0, 1800, 3601)]
    logs = spark.createDataFrame([(i, m, t, " Add_To_Cart\t" if i % 50 == 0 else "view") for i, (m, t) in enumerate(times)] * 2,
                                 "log_id long, member_id long, created_at long, action string")
    whole = _rows(visit_day_rows(logs, NIGHTS))
    assert whole == [(dt.date(2024, 3, 1), 1, 1, 110, 1, 0, 1700 * 109), (dt.date(2024, 3, 2), 2, 1, 3, 0, 0, 1800)]
    lake = run_lake(spark, "test")
    for night in NIGHTS.days():
        end = midnight + 86400 * (night - dt.date(2024, 3, 1)).days
        table = publish_visits(spark, lake, logs.where(f"created_at < {end}"), NIGHTS, changed_since=night)
    assert _rows(read_table(spark, table, VISITS)) == whole
