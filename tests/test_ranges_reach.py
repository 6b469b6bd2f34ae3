"""Balanced ranges, stored sketches and row reconciliation on small made-up rows and against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from daylake.operators.reconcile import differing_rows
from daylake.plans.reach import member_reach_spans
from daylake.sources.ranges import balanced_borders, range_predicates, range_sizes


@pytest.mark.parametrize("values", [
    [*range(1000)], [5] * 1000, [0] * 3 + [10**9 + i * i for i in range(1000)], [1] * 300 + [2] * 90 + [*range(3, 500)] + [None] * 400, [None, None], [], [7]])
def test_ranges_hold_every_row_once_and_none_too_many(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "at long")
    found = range_sizes(df, "at", 16).collect()
    timed = sorted(v for v in values if v is not None)
    ranges = [r for r in found if r.range_no]
    assert [r.range_no for r in ranges] == list(range(1, len(ranges) + 1)) and len(ranges) <= 16
    assert [r.rows for r in found if r.range_no == 0] == ([values.count(None)] if None in values else [])
    at = 0
    for r in ranges:
        part = timed[at:at + r.rows]
        assert (part[0], part[-1]) == (r.first_at, r.last_at) and (at == 0 or timed[at - 1] < part[0])
        assert r.rows <= max(1, 2 * len(timed) / 16) or part[0] == part[-1]
        at += r.rows
    assert at == len(timed)
    predicates = range_predicates("at", balanced_borders(df, "at", 16))
    assert sum(df.where(p).count() for p in predicates) == len(timed)


def test_reach_is_within_five_percent(spark, sf01):
    exact = {row[:3]: row[3] for row in duckdb_rows("""
        WITH a AS (SELECT DISTINCT z.z AS zone, CAST(TIMESTAMP '1970-01-01' + to_seconds(created_at + z.s) AS DATE) AS d, member_id
                   FROM app_logs, (VALUES ('utc', 0), ('kst', 32400)) z(z, s) WHERE created_at IS NOT NULL AND member_id IS NOT NULL),
        days AS (SELECT CAST(range AS DATE) AS d FROM range(TIMESTAMP '2024-02-15', TIMESTAMP '2024-03-16', INTERVAL 1 DAY))
        SELECT zone, f.d, l.d, count(DISTINCT member_id) FROM days f JOIN days l ON f.d <= l.d JOIN a ON a.d BETWEEN f.d AND l.d GROUP BY ALL""", sf01)[1]}
    found = member_reach_spans(spark, sf01).collect()
    assert len(found) == 930
    for zone, first, last, members in found:
        assert abs(members - exact.get((zone, first, last), 0)) <= 0.05 * exact.get((zone, first, last), 0)


def test_reconciliation_finds_single_differences(spark):
    schema = "id long, day date, a string, b string"
    day = dt.date(2024, 3, 1)
    rows = [(i, day + dt.timedelta(days=i % 3), f"v{i}", None) for i in range(500)] + [(500, None, None, "x"), (7, day + dt.timedelta(days=1), "v7", None)]
    lake = [r for r in rows if r[0] != 3] + [(600, day, "new", None), (9, day, "v9", None)]
    # NULL and text that change places are a change, though both hash alike.
    lake = [(r[0], r[1], r[3], r[2]) if r[0] in (11, 500) else r for r in lake]
    found = differing_rows(spark.createDataFrame(rows, schema), spark.createDataFrame(lake[::-1], schema), "id", lambda df: df["day"], ["id", "a", "b"])
    assert sorted(map(tuple, found.select("id", "source_rows", "lake_rows", "difference").collect())) == [
        (3, 1, 0, "missing"), (9, 1, 2, "copies"), (11, 1, 1, "changed"), (500, 1, 1, "changed"), (600, 0, 1, "extra")]
    assert found.where(F.col("id") == 3).first().dt_utc == day
